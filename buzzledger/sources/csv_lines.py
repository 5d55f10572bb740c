"""Reassemble CSV records from lines read in parallel, for files of any size, including malformed ones.

Quote counts cannot locate record boundaries in a hand-edited file, because a quote in the middle of a field is a
literal. But a line starts either inside or outside a quoted field, so it is parsed for both cases. Each line preserves,
toggles or *resets* the quote state, where a reset means it ends in the same state however it started. The state after
any line is therefore a running total since the last reset, and no task has to scan a whole file sequentially.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, octet_length

from buzzledger.functions.csv_text import has_unclosed_quote
from buzzledger.functions.text import decode_utf8
from buzzledger.operators.ordering import plan_ordering
from buzzledger.sources.drop_folder import read_lines
from buzzledger.sources.tables import materialize

LINE_ORDER = ["split", "line"]


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``record`` of the non-hidden files under the folder, keyed by ``path`` and ``record_no`` (header is 0).

    The result matches ``split_records`` on the whole file, but no cell holds more than one record. Empty lines and
    empty files produce no records, and an unclosed quote turns the rest of its file into a single record.
    """
    lines = materialize(_with_quote_transitions(read_lines(spark, folder)))
    file_ordering = plan_ordering(lines, ["path"], LINE_ORDER, block=col("split"))
    segment_ordering = replace(file_ordering, keys=["path", "settled"])

    flagged_lines = lines.join(
        _find_unterminated_lines(lines), ["path", *LINE_ORDER], "left"
    )
    flagged_lines = file_ordering.running_total(
        flagged_lines, expr("int(opens = stays_open)"), "settled"
    )
    fragments = segment_ordering.running_total(
        flagged_lines, expr("int(opens)"), "turns"
    ).selectExpr(
        "path",
        *LINE_ORDER,
        "turns % 2 = 1 AS is_open",
        r"CASE WHEN is_cut_off THEN text WHEN is_open THEN text || '\n' "
        r"ELSE regexp_replace(text, '\r\\z', '') END AS piece",
    )
    fragments = fragments.filter("piece != ''").withColumn(
        "ends", expr("int(NOT is_open)")
    )
    numbered_fragments = file_ordering.running_total(fragments, col("ends"), "ended")
    return numbered_fragments.groupBy("path", expr("ended - ends AS record_no")).agg(
        expr(
            "array_join(sort_array(collect_list(struct(split, line, piece))).piece, '') AS record"
        )
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``opens``) or inside them (``stays_open``)."""
    decoded = lines.withColumns(
        {"text": decode_utf8("value"), "bytes": octet_length("value")}
    ).drop("value")
    quote_prefixed = concat(lit('"'), "text")
    return decoded.withColumns(
        {
            "opens": has_unclosed_quote(col("text")),
            "stays_open": has_unclosed_quote(quote_prefixed),
        }
    )


def _find_unterminated_lines(lines: DataFrame) -> DataFrame:
    """Return the last line of each file that has no trailing newline.

    The scan does not report this, so it is inferred from sizes. Counting one newline per line, such a file's lines
    total one byte more than the file size, or two bytes less if the scan also stripped a three-byte byte order mark.
    """
    file_stats = lines.groupBy("path", "file_size").agg(
        expr("max(struct(split, line)) AS last"), expr("sum(bytes + 1L) AS bytes")
    )
    return file_stats.filter("bytes - file_size IN (1, -2)").selectExpr(
        "path", "last.*", "true AS is_cut_off"
    )
