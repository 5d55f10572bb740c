"""Corpus table loading and settings shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from buzzledger.llm.bpe_vocabulary import Vocabulary
from buzzledger.llm.frames import configure_arrow_batch_size
from buzzledger.llm.mixing import cyclic_weights, plan_mixture
from buzzledger.llm.rank_array_bpe import MergeTokenizer
from buzzledger.llm.toxicity import ToxicityModel, fit_toxicity_model

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MERGE_FILE = "byte_bpe_50k.json"
# (number of folds, index of the holdout fold)
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table and configure the session for long texts; see :func:`configure_arrow_batch_size`."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row is in ``fold``, based on the CRC-32 of ``doc_id`` as a string. Null ids match any fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(True))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and the ``labels`` table, excluding the holdout fold."""
    return fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_in_fold(*TOXICITY_FOLD))
    )


def plan_standard_mixture(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Plan a mixture of 150% of the corpus word count, with cyclic source weights 5, 2, 1 and at most two epochs."""
    return plan_mixture(
        docs, cyclic_weights((5, 2, 1)), volume=1.5, max_epochs=2.0, size=size
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the rank file from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def load_english_tokenizer(tokenizer_dir: str | None = None) -> MergeTokenizer:
    """Load the merge file from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return MergeTokenizer.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MERGE_FILE)
    )
