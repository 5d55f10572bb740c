"""Topic modeling of branded post titles with latent Dirichlet allocation (LDA)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get, lit, transform

from buzzledger.functions.text import distinct_words
from buzzledger.learning.features import build_count_vectorizer, bucket_of
from buzzledger.learning.lda import LDA
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.skew import ensure_min_parallelism
from buzzledger.sources.tables import materialize

TOPIC_SCHEMA = (
    "brand string, topic int, posts bigint, share double, leading_words string"
)
MIN_WORD_POSTS = 3
# Words in more than this fraction of titles are treated as stop words, since they would dominate every topic.
MAX_WORD_SHARE = 0.1
# Each iteration samples as many titles as the corpus holds, regardless of its size. Spark samples with replacement, so
# the probability that a title is never sampled is e ** -20, or two in a billion.
ITERATIONS = 20


def compute_brand_topics(
    posts: DataFrame,
    brands: Lexicon,
    topics: int = 8,
    num_top_words: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Compute each brand's topic distribution from posts with ``post_no``, ``brand`` and ``title`` columns.

    ``share`` is the topic's mean weight in the brand's titles, and ``posts`` counts the titles where it is dominant.
    Brand aliases are excluded so that the topics do not simply reproduce the brands. Titles with no in-vocabulary
    words are not assigned a topic.
    """
    hashed_df = _extract_topic_words(posts, brands).withColumn(
        "buckets", transform("words", bucket_of)
    )
    titles_df = ensure_min_parallelism(materialize(hashed_df))
    max_doc_freq = max(MIN_WORD_POSTS, int(MAX_WORD_SHARE * titles_df.count()))
    vectorizer_model = build_count_vectorizer(
        minDF=MIN_WORD_POSTS, maxDF=max_doc_freq
    ).fit(titles_df)
    vocabulary = vectorizer_model.vocabulary
    if not vocabulary:
        return posts.sparkSession.createDataFrame([], TOPIC_SCHEMA)

    documents_df = vectorizer_model.transform(titles_df)
    model = LDA(
        k=topics, maxIter=ITERATIONS, subsamplingRate=1.0, learningOffset=1.0, seed=seed
    ).fit(documents_df)

    distributions_df = model.mixes(documents_df.select("brand", "features"))
    weights_df = distributions_df.selectExpr(
        "brand",
        "array_position(mix, array_max(mix)) - 1 AS dominant",
        "posexplode(mix) AS (topic, weight)",
    )
    by_topic = weights_df.filter("weight > 0").groupBy("brand", "topic")
    shares_df = by_topic.agg(
        expr("count_if(topic = dominant) AS posts"), expr("avg(weight) AS share")
    )
    topic_labels = _get_top_topic_words(
        titles_df, model.counts.T, vocabulary, num_top_words
    )
    return shares_df.withColumn("leading_words", get(lit(topic_labels), "topic"))


def _get_top_topic_words(
    titles_df: DataFrame, counts: np.ndarray, buckets: list[str], num_top_words: int
) -> list[str]:
    """Return each topic's top words by relevance, which balances frequency and lift (Sievert and Shirley, 2014).

    Each hash bucket is represented by its most frequent word.
    """
    relevance = counts / np.sqrt(counts.sum(axis=1, keepdims=True))
    top_buckets = [
        [buckets[index] for index in np.argsort(-scores)[:num_top_words]]
        for scores in relevance.T
    ]
    words_df = titles_df.select(explode("words").alias("word")).withColumn(
        "bucket", bucket_of(col("word"))
    )
    word_counts_df = (
        words_df.filter(col("bucket").isin(sum(top_buckets, [])))
        .groupBy("bucket", "word")
        .count()
    )
    word_by_bucket = dict(
        word_counts_df.groupBy("bucket")
        .agg(expr("max_by(word, struct(count, word))"))
        .collect()
    )
    return [
        ", ".join(word_by_bucket[bucket] for bucket in topic_buckets)
        for topic_buckets in top_buckets
    ]


def _extract_topic_words(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Tokenize each title, dropping numbers and the words of any brand aliases it matches."""
    is_alias = "exists(matches.keyword, alias -> contains(word, alias) OR array_contains(split(alias, ' '), word))"
    matched_df = brands.match(posts).withColumn("words", distinct_words("title"))
    return matched_df.selectExpr(
        "brand",
        f"filter(words, word -> word RLIKE '[^0-9]' AND NOT {is_alias}) AS words",
    )
