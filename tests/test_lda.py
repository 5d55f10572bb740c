"""Parity tests for the short-document LDA implementation against Spark ML's estimator."""

import random

import numpy as np
import pytest
from pyspark.ml import clustering
from pyspark.ml.linalg import Vectors

from buzzledger.learning import lda, topics
from buzzledger.operators.lexicon import Lexicon
from buzzledger.sources import schemas
from tests.helpers import fail

# Spark's digamma function has an error of up to 3e-9, which compounds across iterations.
TOLERANCE = 1e-5


@pytest.mark.parametrize(
    "lengths, rate", [([0, 1, 3, 4, 5, 6, 9, 70] * 60, 1.0), ([0, 2, 0], 0.5)]
)
def test_topics_and_distributions_match_spark_lda(spark, monkeypatch, lengths, rate):
    monkeypatch.setattr(lda, "TERMS_PER_BATCH", 500)
    monkeypatch.setattr(lda, "TERMS_PER_STEP", 64)
    rng = random.Random(2)
    bags_of_words = [
        {term: rng.choice([1, 1, 2]) for term in rng.sample(range(90), length)}
        for length in lengths
    ]
    docs_df = spark.createDataFrame(
        enumerate(Vectors.sparse(90, bag) for bag in bags_of_words), ["id", "features"]
    )
    params = {
        "k": 3,
        "maxIter": 6,
        "subsamplingRate": rate,
        "learningOffset": 1.0,
        "seed": 5,
    }
    reference_model = clustering.LDA(**params, optimizeDocConcentration=False).fit(
        docs_df
    )

    model = lda.LDA(**params).fit(docs_df)
    np.testing.assert_allclose(
        model.counts.T, reference_model.topicsMatrix().toArray(), rtol=TOLERANCE
    )
    topic_distributions = dict(model.mixes(docs_df).collect())
    assert len(topic_distributions) == len(lengths)
    for row in reference_model.transform(docs_df).collect():
        np.testing.assert_allclose(
            topic_distributions[row.id], row.topicDistribution.toArray(), rtol=TOLERANCE
        )


def test_brand_topics_does_not_use_spark_lda_for_titles(spark, monkeypatch):
    monkeypatch.setattr(topics, "ITERATIONS", 2)
    monkeypatch.setattr(clustering.LDA, "_fit_java", fail)
    posts_df = spark.range(200).selectExpr(
        "string(id) AS post_no", "'가람' AS brand", "'word' || id % 20 AS title"
    )
    topic_rows = topics.compute_brand_topics(
        posts_df, Lexicon(spark.createDataFrame([], schemas.KEYWORD_RULES)), topics=2
    ).collect()
    assert sum(row.posts for row in topic_rows) == 200
