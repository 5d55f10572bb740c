"""Near-duplicate detection using SimHash fingerprints of word shingles."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from buzzledger.llm.anchors import link_fingerprints
from buzzledger.llm.frames import (
    make_sliced_arrow_udf,
    null_safe_key,
    pack_rows,
    to_valid_utf8,
)
from buzzledger.operators.graphs import connected_components_by_joins
from buzzledger.operators.skew import lookup_join, top_n_per_key
from buzzledger.sources.tables import materialize

HASH_SEED = 42
SLICE_BYTES = 1 << 20
SHINGLES_PER_STEP = 1 << 15


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a signed long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle is ``shingle_words`` words
    joined by spaces; a shorter text forms a single shingle. A bit is set if it is set in the XXH64 hash of more than
    half of the shingles, including duplicates. Null, empty and blank texts have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_sliced_arrow_udf(compute_fingerprints, "long", SLICE_BYTES)(
        to_valid_utf8(text_col).cast("binary")
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning only the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and ``component_id`` is the smallest
    id in the connected component. Texts without words all have fingerprint 0 and are linked like any other text. Rows
    with a null id are linked too, but ``component_id`` is null only if every id in the component is null.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any number of exact
    duplicates costs one row. Connected components are always computed with joins, regardless of input size.
    """
    hashed_df, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    labelled_df = lookup_join(
        hashed_df.select("id", "fingerprint"), clusters_df, "fingerprint"
    )
    return labelled_df.select(
        col("id").alias(id_col), "fingerprint", col("leader.id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per component of :func:`near_duplicate_classes`.

    Null ids sort last, and ties between equal ids are broken by row content.
    """
    _, clusters_df = _cluster_fingerprints(
        docs, shingle_words, max_distance, id_col, text_col
    )
    keys_df = clusters_df.filter("fingerprint = root").select(
        null_safe_key("leader.id").alias("id_key"), "leader.text_key"
    )
    packed_df = pack_rows(
        docs, id_key=null_safe_key(id_col), text_key=xxhash64(to_valid_utf8(text_col))
    )
    matched_df = packed_df.join(keys_df, keys_df.columns, "left_semi")
    return top_n_per_key(
        matched_df, keys_df.columns, [xxhash64(col("row").cast("string"))], 1
    ).select("row.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
):
    """Return the fingerprint of each row, and a lookup table from each distinct fingerprint to its cluster.

    A cluster is described by its ``root`` fingerprint and its representative row, ``leader``.
    """
    text_key = xxhash64(to_valid_utf8(text_col))
    fingerprint = simhash(text_col, shingle_words)
    hashed_df = materialize(
        docs.select(col(id_col), text_key, fingerprint).toDF(
            "id", "text_key", "fingerprint"
        )
    )
    first_row = expr("min(struct(id IS NULL AS lacks_id, id, text_key)) AS first")
    distinct_df = materialize(hashed_df.groupBy("fingerprint").agg(first_row))

    components_df = connected_components_by_joins(
        link_fingerprints(distinct_df.select("fingerprint"), max_distance)
    )
    joined_df = distinct_df.join(
        components_df, col("fingerprint") == col("high"), "left"
    )
    with_root_df = joined_df.select(
        "fingerprint", "first", coalesce("low", "fingerprint").alias("root")
    )
    leaders_df = with_root_df.groupBy("root").agg(F.min("first").alias("leader"))
    probe_df = components_df.select(col("low").alias("root"))
    return hashed_df, lookup_join(
        with_root_df.drop("first"), leaders_df, "root", probe=probe_df
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(), signed=True
    )
