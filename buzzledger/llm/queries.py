"""Queries that run each corpus operator on a full table and return one summary row per document or page."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from buzzledger.llm import rank_array_bpe, recipe
from buzzledger.llm.byte_bpe import decode_tokens, encode_texts
from buzzledger.llm.frames import make_sliced_arrow_udf, to_valid_utf8
from buzzledger.llm.language_id import fit_language_model, identify_language
from buzzledger.llm.mixing import count_words
from buzzledger.llm.recipe import is_in_fold, read_table
from buzzledger.llm.repetition import apply_quality_rules
from buzzledger.llm.secret_scan import RULES, list_secrets
from buzzledger.llm.sharding import assign_shards
from buzzledger.llm.simhash import near_duplicate_classes
from buzzledger.llm.toxicity import score_toxicity
from buzzledger.llm.warc import read_archives, resolve_revisits, write_archives
from buzzledger.sources import folders
from buzzledger.sources.tables import materialize

NUM_SHARDS = 24


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the secrets found in each document.

    Returns a count per high-confidence (``certain``) kind, a digest of those findings' spans, and the lists of all,
    live and example spans. A high-confidence span covers the full match, so for an assignment it runs from the name
    to the end of the value.
    """
    scanned_df = list_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    certain_kinds = [rule.kind for rule in RULES if rule.certain]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda finding: finding[field].isin(*values))

    def to_sortable_span(finding: Column) -> Column:
        start = when(finding.kind.isin(*certain_kinds), finding.match_start).otherwise(
            finding.start
        )
        rank = array_position(lit([rule.kind for rule in RULES]), finding.kind)
        text = concat_ws(":", finding.kind, start, finding.end)
        return struct(start.alias("start"), rank.alias("rank"), text.alias("text"))

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["text"], ","
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(filter_findings("kind", *certain_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        format_spans(filter_findings("verdict", "live")).alias("live_spans"),
        format_spans(filter_findings("verdict", "example")).alias("example_spans"),
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, quality filter result and duplicate coverage ratios."""
    quality_df = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    coverage_cols = [name for name in quality_df.columns if name.endswith("_coverage")]
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", *coverage_cols
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 of its token ids (little-endian uint32) and decoded bytes."""
    vocabulary = recipe.load_multilingual_vocabulary(tokenizer_dir)
    encoded_df = encode_texts(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    )
    return decode_tokens(encoded_df, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        make_sliced_arrow_udf(_hash_token_ids, "string", 1 << 20)("token_ids").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def merge_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the columns of :func:`token_round_trip`, using a tokenizer file's ordered merges and special tokens."""
    tokenizer = recipe.load_english_tokenizer(tokenizer_dir)
    encoded_df = rank_array_bpe.encode_texts(
        read_table(spark, data_dir, "documents"), tokenizer
    )
    return rank_array_bpe.decode_tokens(encoded_df, tokenizer).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        make_sliced_arrow_udf(_hash_token_ids, "string", 1 << 20)("token_ids").alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = score_toxicity(docs, recipe.train_toxicity_model(spark, docs, data_dir))
    return scored_df.select(
        "doc_id",
        is_in_fold(*recipe.TOXICITY_FOLD).alias("held_out"),
        "score",
        "predicted",
        "witness",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``pages`` as WARC archives, read them back and return each page's record metadata.

    The ``archives`` directory and the ``gaps`` quarantine log are written under ``output``, which defaults to a
    scratch directory. Any gap in the newly written archives means pages are missing and raises ``OSError``.
    """
    output = output or folders.create_scratch_folder(spark)
    write_archives(read_table(spark, data_dir, "pages"), f"{output}/archives")
    read_result = read_archives(spark, f"{output}/archives", payloads=False).stored()
    read_result.gaps.write.parquet(f"{output}/gaps")
    if not spark.read.parquet(f"{output}/gaps").isEmpty():
        raise OSError(f"The new archives are damaged; see {output}/gaps")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return resolve_revisits(read_result.records).select(columns)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and stored size (text plus an 8-byte id), balancing shards by row count."""
    text_bytes = to_valid_utf8("text").cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and its words in the standard mixture."""
    sizes_df = materialize(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", count_words().alias("size")
        )
    )
    mixture_df = recipe.plan_standard_mixture(sizes_df, col("size"))
    return mixture_df.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether the document was held out from training."""
    held_out = is_in_fold(*recipe.LANGUAGE_FOLD).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 3.
    """
    components_df = near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
