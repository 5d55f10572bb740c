"""From raw documents to token ids: drop toxic texts and near duplicates, redact secrets, mix sources, tokenize.

A stage takes the session, the documents that the stage before it kept, and the folder of tables. All but the last
return the columns that they were given. Every stage takes texts of any length whole, and gives no rows for none.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, length, when

from buzzledger.llm import recipe
from buzzledger.llm.byte_bpe import encode_texts
from buzzledger.llm.frames import pack_rows
from buzzledger.llm.mixing import explode_copies, count_words
from buzzledger.llm.secret_scan import redact_secrets, scan_secrets
from buzzledger.llm.simhash import drop_near_duplicates
from buzzledger.llm.toxicity import score_toxicity
from buzzledger.sources.folders import scratch_scope
from buzzledger.sources.tables import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    scored = score_toxicity(
        pack_rows(docs), recipe.train_toxicity_model(spark, docs, sf_dir), "row.text"
    )
    return scored.filter("predicted = 0").select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, that with the smallest id, of each group of near duplicates.

    Null, empty and blank texts are one group, and so are repeated rows. A null id is the largest, and of rows with the
    same id the hash of their content decides.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials that appear to be live and update ``n_chars``. No rows are dropped.

    Widely copied example credentials and null or empty texts are left unchanged. Duplicate rows count as one document
    containing a value and are redacted identically.
    """
    scanned = scan_secrets(pack_rows(docs), "row.text", "row.doc_id", "row.source")
    redacted = redact_secrets(scanned.withColumn("text", col("row.text")))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = when(col("text") != col("row.text"), updated_row).otherwise(col("row"))
    return redacted.select(inline(array(row)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights. Copies keep their original id.

    Null is treated as its own source, and duplicate rows as separate documents. Null or empty texts have zero weight
    and are sampled at their source's rate; a source containing only such texts is dropped.
    """
    packed = pack_rows(docs, doc_id=col("doc_id"), source=col("source"))
    return explode_copies(
        recipe.plan_standard_mixture(packed, count_words("row.text"))
    ).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to the original text. Null or empty texts have no tokens."""
    encoded = encode_texts(
        docs.select("doc_id", "source", "text"),
        recipe.load_multilingual_vocabulary(),
        verify=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "source",
        "token_ids",
        "bigint(size(token_ids)) AS n_tokens",
        "round_trips",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_live_secrets),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Intermediate results are materialized as Parquet in the shared folder, so losing an executor reruns only its tasks
    in the current stage. Once a stage's output is written, the previous intermediate result and the stage's scratch
    tables are deleted, so no unredacted secrets are left behind.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = recipe.read_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for _, stage in preprocessing_stages:
        with cleanup_stack.pop_all(), scratch_scope(spark):
            stage_output = stage(spark, docs, sf_dir)
            with scratch_scope(spark, keep_until=cleanup_stack):
                docs = materialize(stage_output)
    return final_stage(spark, docs, sf_dir)
