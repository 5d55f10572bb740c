"""Deterministic, size-bounded sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from buzzledger.sources.tables import materialize

# Each label's keys are downsampled to about this multiple of its row quota, then collected to apply the exact limits.
OVERSAMPLING = 4
# Texts larger than this fraction of their label's byte budget are selected last, so they cannot crowd out the others.
LONG_TEXT_FRACTION = 1 / 8


def compute_text_keys(docs: DataFrame, *cols: str) -> DataFrame:
    """Select ``cols`` plus ``text_key`` and ``text_bytes``, the hash and size that replace ``text`` in shuffles."""
    return docs.select(
        *cols,
        xxhash64("text").alias("text_key"),
        octet_length("text").alias("text_bytes"),
    )


def sample_texts(
    docs: DataFrame, labelled_keys: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample at most ``max_rows`` untruncated texts totalling at most ``max_bytes``, as ``text`` and ``label``.

    ``labelled_keys`` is :func:`compute_text_keys` of ``docs`` plus a non-null ``label``. Both limits are split evenly
    across labels. Texts are deduplicated and selected in hash order, so the sample is independent of partitioning.
    Very long texts are selected last, and any text that exceeds its label's byte budget on its own is skipped. Only
    selected texts are shuffled, and each broadcast of labels or keys has at most ``max_rows`` rows.
    """
    keys_df = materialize(
        labelled_keys.select("label", "text_key", "text_bytes").distinct()
    )
    counts_df = keys_df.groupBy("label").count()
    n_labels = max(counts_df.count(), 1)
    if n_labels > max_rows:
        raise ValueError(f"A sample of {max_rows} rows cannot show {n_labels} labels")
    rows_per_label = max_rows // n_labels
    bytes_per_label = max_bytes // n_labels
    is_sampled = col("text_key") / 2.0**64 + 0.5 <= OVERSAMPLING * (
        rows_per_label + 10
    ) / col("count")
    sampled_df = keys_df.join(broadcast(counts_df), "label").where(
        is_sampled & (col("text_bytes") <= bytes_per_label)
    )

    candidates = sampled_df.withColumn(
        "is_long", col("text_bytes") > LONG_TEXT_FRACTION * bytes_per_label
    ).toArrow()
    sorted_keys = candidates.sort_by(
        [("is_long", "ascending"), ("text_key", "ascending")]
    ).select(keys_df.columns)
    sizes_by_label = (
        sorted_keys.to_pandas()
        .astype({"text_bytes": "int64"})
        .groupby("label")["text_bytes"]
    )
    within_budget = (sizes_by_label.cumcount() < rows_per_label) & (
        sizes_by_label.cumsum() <= bytes_per_label
    )
    selected_df = docs.sparkSession.createDataFrame(
        sorted_keys.filter(within_budget.to_numpy())
    )
    texts_df = (
        compute_text_keys(docs, "text")
        .join(broadcast(selected_df), ["text_key", "text_bytes"])
        .distinct()
    )
    return (
        texts_df.toArrow()
        .sort_by([("text_key", "ascending"), ("label", "ascending")])
        .select(["text", "label"])
    )
