"""Infer fallback CSS selectors from stored pages after the site's layout changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, explode, expr, when

from buzzledger.functions.text import is_digits, parse_integer
from buzzledger.operators.extract import explode_page_records
from buzzledger.operators.markup import parse_selector
from buzzledger.operators.records import POSITION_COLUMNS, filter_page_range
from buzzledger.operators.skew import top_n_per_key
from buzzledger.profiles import Profile

CELL_TAG = "td"
# Matches HH:mm, MM.dd or yy.MM.dd.
POSTED_TIME_PATTERN = r"\A[0-9]{2}(:[0-9]{2}|(\.[0-9]{2}){1,2})\z"


def score_fallback_selectors(pages: DataFrame, profile: Profile) -> DataFrame:
    """Score each cell class unused by the layout as a fallback for the post number, time and views fields.

    For each ``field`` and ``selector``, ``records`` counts the titled records that are missing only that field and
    contain a matching cell, ``runs`` counts their runs, and ``fitting`` counts those where the cell text is valid
    for the field. ``in_complete`` counts the complete records that contain the class, where it coexists with the field
    instead of replacing it. A selector is ``suggested`` if ``fitting`` exceeds both ``in_complete`` and half of
    ``records``.
    """
    field_checks = _build_field_checks("text")
    used_classes = {
        name
        for field in profile.layout.fields
        for name in _extract_cell_classes(field.selector)
    }
    records = explode_page_records(
        filter_page_range(pages, profile), profile.layout, cell_tag=CELL_TAG
    ).filter("title IS NOT NULL")
    missing_fields = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in field_checks)
    )
    cells = records.select(
        *POSITION_COLUMNS,
        missing_fields.alias("lacking"),
        explode("cells").alias("class", "text"),
    )
    is_valid = coalesce(
        *(when(col("lacking") == name, check) for name, check in field_checks.items())
    )
    checked_cells = cells.filter(~col("class").isin(*used_classes)).select(
        *POSITION_COLUMNS, "lacking", "class", is_valid.alias("fits")
    )

    by_run = checked_cells.distinct().groupBy("class", "lacking", "run_id")
    by_run = by_run.agg(expr("count(*) AS records"), expr("count_if(fits) AS fitting"))
    metric_exprs = (
        f"""struct('{name}' AS field, sum(if(lacking = '{name}', records, 0)) AS records,
                   count_if(lacking = '{name}') AS runs, sum(if(lacking = '{name}', fitting, 0)) AS fitting)"""
        for name in field_checks
    )
    class_stats = by_run.groupBy("class").agg(
        expr(f"array({', '.join(metric_exprs)}) AS figures"),
        expr("sum(if(lacking = '', records, 0)) AS in_complete"),
    )
    return class_stats.selectExpr(
        f"'{CELL_TAG}.' || class AS selector", "inline(figures)", "in_complete"
    ).selectExpr(
        *("field", "selector", "records", "runs", "fitting", "in_complete"),
        "fitting > in_complete AND 2 * fitting > records AS suggested",
    )


def suggest_fallback_selectors(
    candidates: DataFrame, per_field: int = 8
) -> dict[str, list[str]]:
    """Return the top suggested selectors per field, best first, in the format :meth:`Layout.with_fallbacks` expects."""
    eligible = candidates.filter(
        col("suggested") & col("selector").rlike(r"\A\w+\.[\p{L}\p{N}_-]+\z")
    )
    fallbacks: dict[str, list[str]] = {}
    for row in (
        top_n_per_key(eligible, ["field"], [desc("fitting"), "selector"], per_field)
        .orderBy("place")
        .collect()
    ):
        fallbacks.setdefault(row.field, []).append(row.selector)
    return fallbacks


def _build_field_checks(text_col: str) -> dict[str, Column]:
    return {
        "post_no": is_digits(text_col),
        "posted_text": col(text_col).rlike(POSTED_TIME_PATTERN),
        "views_text": parse_integer(f"replace({text_col}, ',')").isNotNull(),
    }


def _extract_cell_classes(selector: str) -> set[str]:
    return {
        name
        for tag, classes in parse_selector(selector)
        if tag in ("", CELL_TAG)
        for name in classes
    }
