"""Feature hashing for token counts, which bounds model size regardless of vocabulary size."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

NUM_HASH_BUCKETS = 1 << 18


def bucket_of(token: Column) -> Column:
    return pmod(xxhash64(token), lit(NUM_HASH_BUCKETS)).cast("string")


def build_count_vectorizer(**options) -> CountVectorizer:
    """Build a vectorizer from ``buckets`` to ``features``. ``vocabSize`` covers every bucket, so it drops none."""
    return CountVectorizer(
        inputCol="buckets", outputCol="features", vocabSize=NUM_HASH_BUCKETS, **options
    )
