"""Stratified sharding: shards have equal row counts and preserve the source distribution of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from buzzledger.llm.frames import null_safe_key, unpack_rows
from buzzledger.llm.prefix_sums import (
    get_block_bits,
    add_cell_offsets,
    pack_with_shuffle_keys,
    exclusive_prefix_sum,
)
from buzzledger.sources.tables import materialize

PHASE_BITS = 20


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's contiguous zero-based position within its shard.

    Rows within each source are ordered by a seeded hash of their ids. The row with rank r out of n gets the fractional
    rank (r + u) / n, where u is a seeded per-source offset that keeps small sources from clustering in the middle. All
    rows are then sorted by that fraction and split into shards whose row counts differ by at most one. Each shard, and
    each range of slots within it, therefore matches the source mixture. The result is independent of the input's
    partitioning.

    Null is treated as a regular source. Rows with duplicate or null ids are ordered by content, and duplicate rows
    each get their own slot. If there are fewer rows than shards, some shards are empty. No text column is required.

    Both rankings are computed in blocks, so a source of any size is distributed across all tasks. Rows go through two
    shuffles with all of their input columns.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    bits = get_block_bits(docs.sparkSession)
    packed_df = pack_with_shuffle_keys(
        docs, id_col, seed, stratum=null_safe_key(source_col)
    )
    counts_df = packed_df.groupBy("stratum", "block").agg(count("*").alias("amount"))
    phase = shiftrightunsigned(xxhash64(lit(seed), "stratum"), 64 - PHASE_BITS)
    blocks_df = materialize(
        add_cell_offsets(counts_df, ["stratum"], ["block"]).withColumn("phase", phase)
    )

    packed_df = packed_df.join(blocks_df, ["stratum", "block"])
    ranked_df = packed_df.withColumn(
        "rank",
        col("before")
        + exclusive_prefix_sum(lit(1), ["stratum", "block"], ["draw", "content"]),
    )
    banded_df = ranked_df.selectExpr(
        "row",
        "stratum",
        f"(rank + phase / {1 << PHASE_BITS}) / total AS fraction",
        f"{_band_index_sql('rank', bits)} AS band",
    )

    band_offsets_df = add_cell_offsets(
        _compute_band_sizes(blocks_df.filter("before = 0"), bits), [], ["band"]
    )
    position = col("before") + exclusive_prefix_sum(
        lit(1), ["band"], ["fraction", "stratum"]
    )
    # Safe to broadcast: there are at most 2 ** bits bands, regardless of the row count.
    ordered_df = banded_df.join(broadcast(band_offsets_df), "band").withColumn(
        "position", position
    )
    sharded_df = ordered_df.withColumn(
        "shard", expr(f"position * {num_shards} div total")
    )
    slot = expr(f"position - (shard * total + {num_shards - 1}) div {num_shards}")
    return unpack_rows(sharded_df, shard=col("shard").cast("int"), slot=slot)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard`` to a new directory. Reading a shard's files by name gives slot order."""
    sharded_df.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")


def _band_index_sql(rank_expr: str, bits: int) -> str:
    """Return SQL that maps a rank to its band, one of 2 ** bits equal-width buckets of the fractional rank."""
    return f"(shiftleft({rank_expr}, {bits}) + shiftright(phase, {PHASE_BITS - bits})) div total"


def _compute_band_sizes(sources_df: DataFrame, bits: int) -> DataFrame:
    """Compute the row count of each band from each source's ``total`` and ``phase``, without scanning the rows."""

    def count_ranks_below_sql(band_expr: str) -> str:
        return f"shiftright({band_expr} * total - shiftright(phase, {PHASE_BITS - bits}) + {(1 << bits) - 1}, {bits})"

    # Explode each source by rank or by band, whichever produces fewer rows.
    steps_df = sources_df.selectExpr(
        "total",
        "phase",
        f"explode(sequence(0L, least(total, {1 << bits}) - 1)) AS step",
    )
    partial_counts_df = steps_df.selectExpr(
        f"if(total <= {1 << bits}, {_band_index_sql('step', bits)}, step) AS band",
        f"if(total <= {1 << bits}, 1, {count_ranks_below_sql('(step + 1)')} - {count_ranks_below_sql('step')}) AS amount",
    )
    return partial_counts_df.groupBy("band").agg(F.sum("amount").alias("amount"))
