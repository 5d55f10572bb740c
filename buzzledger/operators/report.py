"""Render mentions as a report: rows in display order, one section per brand, one document per run."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    octet_length,
    raise_error,
    struct,
    when,
)

from buzzledger.functions.text import escape_html, truncate_text, to_sql_literal
from buzzledger.operators.ordering import plan_listing_order
from buzzledger.operators.skew import fits_broadcast, find_hot_keys, lookup_join
from buzzledger.profiles import MAX_CELL_BYTES, ReportTemplate

TITLE_LENGTH = 50
ROWS_PER_MAIL = 5000
MAIL_SCHEMA = (
    "run_id bigint, part int, report_date string, as_of string, subject string, "
    "mentions bigint, shown bigint, brands string, html string"
)
# The rows of a very large run are first concatenated in blocks of this many positions within a page.
BLOCK_POSITIONS = 1024
# The column headers of a section, and the text of each row's link.
TABLE_HEADERS = ("글번호", "제목", "댓글수", "조회수", "감성", "작성시간", "링크")
LINK_TEXT = "바로가기"


def order_mentions(
    mentions: DataFrame, display_ranks: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    """Return the mentions of displayed brands, with their ``display_rank`` and ``row_no`` in the run's report.

    ``probe`` is a cheaper DataFrame with at least as many rows per run, sampled to detect oversized runs.
    """
    report_order = plan_listing_order(
        mentions if probe is None else probe, "display_rank", "brand"
    )
    return report_order.number(_with_display_rank(mentions, display_ranks), "row_no")


def report_rows(ordered_df: DataFrame, title_length: int = TITLE_LENGTH) -> DataFrame:
    """Return the report in tabular form. Unlike the HTML outputs, no value grows with the size of a run."""
    return ordered_df.withColumn(
        "short_title", truncate_text("title", title_length)
    ).selectExpr(
        *"run_id row_no brand display_rank post_no short_title replies views sentiment posted_text link".split()
    )


def render_brand_sections(
    mentions: DataFrame,
    display_ranks: DataFrame,
    template: ReportTemplate,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Render a heading and HTML table per run and displayed brand with mentions. For ``probe``, see :func:`order_mentions`."""
    fragments = _pieces(
        _with_display_rank(mentions, display_ranks),
        ["run_id", "brand"],
        mentions if probe is None else probe,
    )
    return _render_sections(fragments, ["run_id"], template)


def run_reports(
    mentions: DataFrame,
    report_dates: DataFrame,
    display_ranks: DataFrame,
    template: ReportTemplate,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Render one HTML document per run in ``report_dates``. For runs too large for one cell, use :func:`render_report_mails`."""
    bodies = _render_full_bodies(
        mentions, display_ranks, template, mentions if probe is None else probe
    )
    reports = _render_documents(report_dates.join(bodies, "run_id", "left"), template)
    return reports.selectExpr(
        "run_id", "report_date", "as_of", "mentions", "shown", "brands", "html"
    )


def render_report_mails(
    mentions: DataFrame,
    report_dates: DataFrame,
    display_ranks: DataFrame,
    template: ReportTemplate,
    rows_per_mail: int | str | None = ROWS_PER_MAIL,
) -> DataFrame:
    """Render the report and subject of each run in ``report_dates``, starting a new ``part`` every ``rows_per_mail`` rows.

    ``mentions`` counts the whole run; ``shown`` and ``brands`` describe the part. A run that fits in one part gets
    the same document as from :func:`run_reports`, and no task ever holds more than one part. With no limit,
    every run has a single part. The limit may also be the name of a mentions column that is constant within each run.
    """
    if rows_per_mail is None:
        bodies = _render_full_bodies(
            mentions, display_ranks, template, mentions
        ).withColumn("part", lit(1))
    else:
        ordered_df = order_mentions(mentions, display_ranks).selectExpr(
            "*", f"int((row_no - 1) DIV {rows_per_mail}) + 1 AS part"
        )
        mention_counts = mentions.groupBy("run_id").agg(expr("count(*) AS mentions"))
        parts = _render_bodies(
            _render_rows(ordered_df), ["run_id", "part"], template
        ).drop("mentions")
        bodies = mention_counts.join(parts, "run_id", "left")
    mails = _render_documents(report_dates.join(bodies, "run_id", "left"), template)
    subject = concat(
        _fill_placeholders(template.subject),
        expr("if(part > 1, ' (' || part || ')', '')"),
    )
    return mails.withColumn("subject", subject).selectExpr(
        "run_id",
        "coalesce(part, 1) AS part",
        "report_date",
        "as_of",
        "subject",
        "mentions",
        "shown",
        "brands",
        "html",
    )


def compute_section_sizes(
    mentions: DataFrame, display_ranks: DataFrame, template: ReportTemplate
) -> DataFrame:
    """Return the ``mentions`` count per run and brand and, for displayed brands, the section's UTF-8 byte sizes.

    The sizes are ``rows_bytes`` for all rows, ``longest_row``, and ``frame_bytes`` for the surrounding markup. Rows are
    measured before the shuffle, so this also works for a section that is too large to render.
    """
    row_bytes = octet_length(_row_html()).cast("bigint")
    section_stats = (
        _with_short_title(mentions)
        .groupBy("run_id", "brand")
        .agg(
            expr("count(*) AS mentions"),
            F.sum(row_bytes).alias("rows_bytes"),
            F.max(row_bytes).alias("longest_row"),
        )
    )
    frame_bytes = octet_length(_section_html(lit(""), template)).alias("frame_bytes")
    sizes = when(
        expr("display_rank IS NOT NULL"),
        struct("rows_bytes", "longest_row", frame_bytes),
    )
    return section_stats.join(display_ranks, "brand", "left").select(
        "run_id", "brand", "mentions", inline(array(sizes))
    )


def compute_header_sizes(
    report_dates: DataFrame, template: ReportTemplate
) -> DataFrame:
    """Return each run's ``header_bytes``, the size of the header that starts its report and every part of it."""
    return report_dates.select(
        "run_id",
        octet_length(_fill_placeholders(template.header)).alias("header_bytes"),
    )


def _with_display_rank(
    mentions: DataFrame, display_ranks: DataFrame, how: str = "inner"
) -> DataFrame:
    if fits_broadcast(display_ranks):
        return mentions.join(broadcast(display_ranks), "brand", how)
    return lookup_join(mentions, display_ranks, "brand", how)


def render_row_blocks(df: DataFrame) -> DataFrame:
    """Render each brand's table rows, sorted and concatenated in small blocks to distribute a run across all tasks."""
    block = expr(f"place DIV {BLOCK_POSITIONS} AS place")
    return (
        _render_rows(df)
        .groupBy("run_id", "brand", "display_rank", "page_no", block)
        .agg(*_ordered_concat_aggs())
    )


def _render_rows(df: DataFrame) -> DataFrame:
    """Render each mention as a ``rows_html`` fragment (null without a display rank), with its page position as ``place``."""
    row_html = when(expr("display_rank IS NOT NULL"), _row_html())
    return _with_short_title(df).withColumns(
        {"rows_html": row_html, "place": col("row_pos"), "mentions": lit(1)}
    )


def _with_short_title(df: DataFrame) -> DataFrame:
    return df.withColumn("short_title", truncate_text("title", TITLE_LENGTH))


def _row_html() -> Column:
    link = concat(lit('<a href="'), escape_html("link"), lit(f'">{LINK_TEXT}</a>'))
    cell_exprs = (
        "post_no",
        "short_title",
        "string(replies)",
        "string(views)",
        "sentiment",
        "posted_text",
    )
    return concat(
        lit("<tr><td>"),
        concat_ws("</td><td>", *map(escape_html, cell_exprs), link),
        lit("</td></tr>"),
    )


def _section_html(rows_html: Column, template: ReportTemplate) -> Column:
    header_cells = "".join(f"<th>{header}</th>" for header in TABLE_HEADERS)
    table_prefix = lit(f"</h3>{template.table_start}<tr>{header_cells}</tr>")
    return concat(
        lit("<h3>"), escape_html("brand"), table_prefix, rows_html, lit("</table>")
    )


def _ordered_concat_aggs() -> list[Column]:
    concat_expr = (
        "listagg(rows_html) WITHIN GROUP (ORDER BY page_no, place) AS rows_html"
    )
    return [expr("sum(mentions) AS mentions"), expr(concat_expr)]


def _pieces(df: DataFrame, cell_keys: Sequence[str], probe: DataFrame) -> DataFrame:
    """Render one HTML fragment per row, or per block if a run is too large to sort in a single task.

    Fragments with the same ``cell_keys`` end up in one string, so the blocks' total size is checked before concatenation.
    """
    if not find_hot_keys(probe, ["run_id"]):
        return _render_rows(df)
    cell_bytes = F.sum(octet_length("rows_html")).over(Window.partitionBy(*cell_keys))
    size_error = raise_error(
        expr(
            "'The report of run ' || run_id || ' cannot fit one cell; write it in parts'"
        )
    )
    validated_html = when(cell_bytes > MAX_CELL_BYTES, size_error).otherwise(
        col("rows_html")
    )
    return render_row_blocks(df).withColumn("rows_html", validated_html)


def _render_sections(
    fragments: DataFrame, keys: Sequence[str], template: ReportTemplate
) -> DataFrame:
    """Concatenate fragments into brand sections. Mentions without a display rank are counted, but their HTML is null."""
    sections = fragments.groupBy(*keys, "brand", "display_rank").agg(
        *_ordered_concat_aggs()
    )
    return sections.withColumn("html", _section_html(col("rows_html"), template))


def _render_full_bodies(
    mentions: DataFrame,
    display_ranks: DataFrame,
    template: ReportTemplate,
    probe: DataFrame,
) -> DataFrame:
    return _render_bodies(
        _pieces(_with_display_rank(mentions, display_ranks, "left"), ["run_id"], probe),
        ["run_id"],
        template,
    )


def _render_bodies(
    fragments: DataFrame, keys: Sequence[str], template: ReportTemplate
) -> DataFrame:
    order_clause = "WITHIN GROUP (ORDER BY display_rank, brand)"
    sections = _render_sections(fragments, keys, template)
    return sections.groupBy(*keys).agg(
        expr("sum(mentions) AS mentions"),
        expr("sum(if(display_rank IS NULL, 0, mentions)) AS shown"),
        expr(
            f"listagg(if(display_rank IS NULL, NULL, brand), ',') {order_clause} AS brands"
        ),
        expr(f"listagg(html) {order_clause} AS body"),
    )


def _render_documents(dated_bodies: DataFrame, template: ReportTemplate) -> DataFrame:
    html = when(
        expr("mentions > 0"), concat(_fill_placeholders(template.header), "body")
    ).otherwise(template.no_mentions)
    return dated_bodies.fillna(
        {"mentions": 0, "shown": 0, "brands": "", "body": ""}
    ).withColumn("html", html)


def _fill_placeholders(text: str) -> Column:
    return expr(
        f"replace(replace({to_sql_literal(text)}, '{{report_date}}', report_date), '{{as_of}}', as_of)"
    )
