"""Mix sources to target weights by systematic sampling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from buzzledger.llm.frames import null_safe_key, pack_rows, unpack_rows, to_valid_utf8
from buzzledger.llm.prefix_sums import (
    add_rank,
    add_cell_offsets,
    pack_with_shuffle_keys,
    exclusive_prefix_sum,
)
from buzzledger.operators.skew import lookup_join
from buzzledger.sources.tables import materialize

# Expected copies are summed in fixed point with this many fractional bits, so the sum does not depend on addition order.
FRACTION_BITS = 24


def count_words(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. A null text has zero words."""
    return regexp_count(to_valid_utf8(text_col), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up each source's weight by name. The key None matches the null source."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(float(default)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources, sorted by name with nulls last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def add_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` to a DataFrame that has one row per source with its ``source_size`` and ``weight``.

    A budget of ``volume`` times the total size is allocated by weight. Each target is capped at ``max_epochs`` times its
    source's size, and the excess is redistributed until no target exceeds its cap (water-filling). A source without a
    positive weight gets a target of zero.

    Each iteration is a single aggregation over the materialized sources, so this scales to any number of sources.
    """
    weighted = materialize(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    cap = float(max_epochs) * col("source_size")
    # The level is the allocation per unit of weight. It never decreases, and a source is capped from its cap level on.
    level = 0.0
    cap_level = try_divide(cap, "weight")
    while True:
        total_size, capped_size, uncapped_weight, next_cap_level = weighted.select(
            F.sum("source_size"),
            zeroifnull(F.sum(when(cap_level <= level, col("source_size")))),
            # Sum as decimals so the result does not depend on row order.
            F.sum(when(cap_level > level, col("weight").cast("decimal(38, 18)"))),
            F.min(when(cap_level > level, cap_level)),
        ).first()
        if uncapped_weight:
            level = max(
                level,
                (volume * total_size - max_epochs * capped_size)
                / float(uncapped_weight),
            )
        if not uncapped_weight or level <= next_cap_level:
            return weighted.withColumn("target", least(cap, level * col("weight")))


def plan_mixture(
    docs: DataFrame,
    weights: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    size: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``weights`` is an expression evaluated once per source, such as :func:`weights_by_source`. It may reference
    ``source``, ``source_size`` and ``source_rank``, the zero-based rank by name with nulls last. ``size`` is an integer
    per row and defaults to :func:`count_words`. Targets are computed by :func:`add_source_targets`.

    A document's expected number of copies is target / source_size. These values are summed cumulatively within each
    source, starting from a seeded per-source offset, and the document is sampled once for each integer the sum crosses.
    Documents are ordered by size and then by a seeded hash. As a result, a source's sampled size differs from its target
    by less than its largest document, and every size range is sampled at the same rate. The result does not depend on
    the input's partitioning.

    Null is treated as a regular source. A null or empty text has size 0 and is sampled at its source's rate; a source
    with only such texts is not sampled. Rows with equal or null ids are ordered by content, and duplicate rows count as
    separate documents. The cumulative sums are split into blocks, so a source of any size is distributed across all
    tasks. The input is read twice and shuffled once.
    """
    cell_keys = ["stratum", "size", "block"]
    size = zeroifnull(count_words() if size is None else size).cast("long")
    rows = pack_with_shuffle_keys(
        docs,
        id_col,
        seed,
        source=col(source_col),
        stratum=null_safe_key(source_col),
        size=size,
    )
    counts = materialize(rows.groupBy("source", *cell_keys).count())
    sources = counts.groupBy("source", "stratum").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = add_rank(sources, col("source").asc_nulls_last(), "source_rank")
    rates = add_source_targets(
        sources.withColumn("weight", weights), volume, max_epochs
    ).select(
        "stratum",
        "source_size",
        "target",
        F.round(zeroifnull(try_divide("target", "source_size")) * 2**FRACTION_BITS)
        .cast("long")
        .alias("expected"),
    )
    cells = lookup_join(counts.drop("source"), rates, "stratum")
    cell_offsets = add_cell_offsets(
        cells.withColumn("amount", expr("count * expected")),
        ["stratum"],
        ["size", "block"],
    )

    rows = rows.join(materialize(cell_offsets), cell_keys)
    random_offset = shiftrightunsigned(
        xxhash64(lit(seed), "stratum"), 64 - FRACTION_BITS
    )
    start = (
        random_offset
        + col("before")
        + exclusive_prefix_sum(col("expected"), cell_keys, ["draw", "content"])
    )
    num_copies = shiftright(expr("start + expected"), FRACTION_BITS) - shiftright(
        "start", FRACTION_BITS
    )
    output_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(
        rows.withColumn("start", start), **output_cols, copies=num_copies.cast("int")
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each :func:`plan_mixture` row ``copies`` times, with a zero-based ``copy``."""
    exploded = pack_rows(
        plan.filter("copies > 0"), copy=explode(sequence(lit(0), col("copies") - 1))
    )
    return unpack_rows(exploded, copy=col("copy"))
