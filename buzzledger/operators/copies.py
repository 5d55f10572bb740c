"""Deduplicate records without shuffling those that have no duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from buzzledger.operators.skew import fits_broadcast
from buzzledger.sources.tables import materialize

# Buckets up to 64 consecutive rows of a page, so that each position maps to one bit of a bigint.
POSITION_BUCKET_EXPR = "xxhash64(run_id, page_no, shiftright(row_pos, 6))"


def deduplicate_records(df: DataFrame, probe: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df``.

    ``probe`` is a cheaper DataFrame that contains each row position at least as many times as ``df`` does. Duplicates
    share a position, so ``probe`` is scanned first for buckets with more rows than distinct positions, and only those
    buckets are deduplicated. Hash collisions only add candidates. Falls back to a full ``distinct`` if there are too
    many such buckets to broadcast.
    """
    has_duplicates = expr(
        "count(*) > bit_count(bit_or(shiftleft(1L, zeroifnull(row_pos) & 63))) AS has_repeat"
    )
    buckets_df = probe.groupBy(expr(f"{POSITION_BUCKET_EXPR} AS _stretch")).agg(
        has_duplicates
    )
    duplicate_buckets_df = materialize(
        buckets_df.filter("has_repeat").select("_stretch")
    )
    if not fits_broadcast(duplicate_buckets_df):
        return df.distinct()
    join_condition = expr(f"{POSITION_BUCKET_EXPR} = _stretch")
    unique_df, candidates_df = (
        df.join(broadcast(duplicate_buckets_df), join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df.unionByName(candidates_df.distinct())
