"""Latent Dirichlet allocation by online variational Bayes (Hoffman et al., 2010), for many short documents.

Spark's estimator runs inference one document at a time, which is mostly overhead for documents of a few words. Here
each task vectorizes inference over thousands of documents with NumPy, and Spark aggregates the results per term.
"""

import json
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.ml import clustering
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, unwrap_udt

# A document has converged when the mean absolute change in its topic weights is at most this value.
CONVERGENCE_TOLERANCE = 1e-3
# Initial weights are sampled from a gamma distribution with this shape and mean 1.
INIT_GAMMA_SHAPE = 100.0
# Spark's fitted models sample every document's initial weights with this seed, regardless of the training seed.
INFERENCE_SEED = 1421925485
# Approximate number of terms that a task holds in memory, and that it updates per step (sized for the CPU cache).
TERMS_PER_BATCH = 1 << 20
TERMS_PER_STEP = 1 << 13
# Coefficients of x ** -2, x ** -4 and so on in the asymptotic expansion of the digamma function.
_DIGAMMA_SERIES = (-1 / 12, 1 / 120, -1 / 252, 1 / 240, -1 / 132, 691 / 32760, -1 / 12)

# Serialize the helpers with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model. ``counts`` has one row per topic and one column per term."""

    counts: np.ndarray

    def mixes(self, documents: DataFrame, features_col: str = "features") -> DataFrame:
        """Replace ``features_col`` with the topic distribution ``mix``, which is all zeros for an empty document."""
        spark = documents.sparkSession
        broadcast_weights = spark.sparkContext.broadcast(
            _compute_term_weights(self.counts)
        )
        (initial_weights,) = _sample_initial_weights(
            spark, [INFERENCE_SEED], len(self.counts)
        )

        def infer_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                distributions = np.zeros((table.num_rows, len(initial_weights)))
                for row_indices, terms, counts in _bucket_by_length(table):
                    weights = _infer_topic_weights(
                        broadcast_weights.value, terms, counts, initial_weights
                    )
                    distributions[row_indices] = (weights / weights.sum(axis=0)).T
                column = pa.FixedSizeListArray.from_arrays(
                    distributions.ravel(), len(initial_weights)
                ).cast(pa.list_(pa.float64()))
                yield from table.drop_columns(["_terms", "_counts"]).append_column(
                    "mix", column
                ).to_batches()

        passthrough = documents.drop(features_col)
        schema = passthrough.withColumn("mix", lit(None).cast("array<double>")).schema
        return documents.select(
            *passthrough.columns, *_unpack_sparse_vector(features_col)
        ).mapInArrow(infer_partition, schema)


class LDA(clustering.LDA):
    """Fits a :class:`TopicModel` to sparse count vectors, with both priors fixed at ``1 / k``.

    The updates and random sampling match Spark's online optimizer, so the same seed produces the same topics.
    """

    def _fit(self, dataset: DataFrame) -> TopicModel:
        spark = dataset.sparkSession
        num_topics = self.getK()
        features_col = self.getFeaturesCol()
        rng = spark._jvm.java.util.Random(self.getSeed())
        seeds = [rng.nextLong() for _ in range(1 + 2 * self.getMaxIter())]
        size_col = unwrap_udt(features_col)["size"].alias("_size")
        documents = dataset.select(
            monotonically_increasing_id().alias("_id"),
            size_col,
            *_unpack_sparse_vector(features_col),
        )
        try:
            corpus_size, sample_rate, iteration = (
                documents.persist().count(),
                self.getSubsamplingRate(),
                0,
            )
            vocab_size = documents.first()["_size"]
            partition_ids = range(documents.rdd.getNumPartitions())
            counts = _sample_initial_weights(
                spark, [seeds.pop(0)], num_topics * vocab_size
            ).reshape(num_topics, vocab_size)
            for _ in range(self.getMaxIter()):
                minibatch = documents.sample(True, sample_rate, seeds.pop(0))
                initial_weights = _sample_initial_weights(
                    spark,
                    [seeds[0] + partition_id for partition_id in partition_ids],
                    num_topics,
                )
                expected_counts = _compute_expected_counts(
                    minibatch, _compute_term_weights(counts), initial_weights
                )
                # A mini-batch from a tiny corpus may be empty or contain only empty documents.
                if expected_counts.size:
                    seeds, iteration = seeds[1:], iteration + 1
                if expected_counts.any():
                    step_size = (
                        self.getLearningOffset() + iteration
                    ) ** -self.getLearningDecay()
                    counts = (1 - step_size) * counts + step_size * (
                        expected_counts
                        * (corpus_size / np.ceil(sample_rate * corpus_size))
                        + 1 / num_topics
                    )
            return TopicModel(counts)
        finally:
            documents.unpersist()


def _unpack_sparse_vector(features_col: str) -> list[Column]:
    vector = unwrap_udt(features_col)
    return [vector["indices"].alias("_terms"), vector["values"].alias("_counts")]


def _sample_initial_weights(
    spark: SparkSession, seeds: list[int], count: int
) -> np.ndarray:
    """Sample a row of ``count`` weights per seed, using the same random generator as Spark's estimator."""
    jvm = spark._jvm
    seed_ints = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    mersenne_twister = getattr(jvm, "org.apache.commons.math3.random.MersenneTwister")
    to_string = jvm.java.util.Arrays.toString
    gamma, rand_basis = (
        getattr(jvm, f"breeze.stats.distributions.{name}")
        for name in ("Gamma", "RandBasis")
    )
    double_tag = getattr(jvm, "scala.reflect.ClassTag").Double()
    rows = []
    for seed in seeds:
        seed_ints[0], seed_ints[1] = np.array([seed], ">i8").view(">i4").tolist()
        samples = gamma(
            INIT_GAMMA_SHAPE,
            1 / INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_ints)),
        ).samplesVector(count, double_tag)
        rows.append(json.loads(to_string(samples.toArray(double_tag))))
    return np.array(rows)


def _compute_expected_counts(
    minibatch: DataFrame, term_weights: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Compute the mini-batch's expected topic-term counts. ``initial_weights`` has one row per partition."""
    broadcast_weights = minibatch.sparkSession.sparkContext.broadcast(term_weights)
    topic_cols = [f"topic_{topic}" for topic in range(len(term_weights))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topic_term_weights = broadcast_weights.value
        initial = initial_weights[TaskContext.get().partitionId()]
        table = None
        expected_counts = np.zeros_like(topic_term_weights)
        for table in _coalesce_batches(batches):
            # Sampling is with replacement, so deduplicate to run inference once per document.
            _, first_indices, multiplicity = np.unique(
                table["_id"].to_numpy(), return_index=True, return_counts=True
            )
            for row_indices, terms, counts in _bucket_by_length(
                table.take(first_indices)
            ):
                doc_weights = _exp_digamma(
                    _infer_topic_weights(topic_term_weights, terms, counts, initial)
                )
                phi = topic_term_weights.take(terms, axis=1) * doc_weights[:, None]
                phi *= counts * multiplicity[row_indices] / (phi.sum(axis=0) + 1e-100)
                expected_counts += [
                    np.bincount(
                        terms.ravel(), topic_phi.ravel(), expected_counts.shape[1]
                    )
                    for topic_phi in phi
                ]
        if table is not None:
            yield pa.record_batch(
                [np.arange(expected_counts.shape[1]), *expected_counts],
                ["term", *topic_cols],
            )

    partial_counts = minibatch.drop("_size").mapInArrow(
        count_partition,
        ", ".join(["term bigint", *(f"{name} double" for name in topic_cols)]),
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in topic_cols))
        .toArrow()
        .sort_by("term")
    )
    broadcast_weights.destroy()
    return np.array([totals[name].to_numpy() for name in topic_cols])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Merge batches into larger tables to amortize the many iterations spent on a few slow-converging documents."""
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.num_rows + len(batch["_terms"].flatten())
        if size >= TERMS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def _bucket_by_length(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bucket non-empty documents by length, yielding row indices, terms and zero-padded counts (a column each)."""
    terms, counts = (table[name].combine_chunks() for name in ("_terms", "_counts"))
    lengths = terms.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    buckets = np.ceil(np.log2(np.maximum(lengths, 4)))
    terms = terms.flatten().to_numpy()
    counts = counts.flatten().to_numpy()
    for bucket in np.unique(buckets[lengths > 0]):
        row_indices = np.flatnonzero((buckets == bucket) & (lengths > 0))
        positions = np.arange(lengths[row_indices].max())[:, None]
        flat_indices = offsets[row_indices] + np.minimum(
            positions, lengths[row_indices] - 1
        )
        yield row_indices, terms[flat_indices], counts[flat_indices] * (
            positions < lengths[row_indices]
        )


def _infer_topic_weights(
    term_weights: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    initial_weights: np.ndarray,
) -> np.ndarray:
    """Return one column of topic weights per document, taken at the iteration where it first converges.

    Each group of documents iterates until half of them have converged. The rest are regrouped and continue.
    """
    weights = np.repeat(initial_weights[:, None], terms.shape[1], axis=1)
    pending = np.arange(terms.shape[1])
    while pending.size:
        remaining = []
        for group in np.array_split(
            pending, min(pending.size, 1 + pending.size * len(terms) // TERMS_PER_STEP)
        ):
            group_term_weights = term_weights.take(terms.take(group, axis=1), axis=1)
            group_counts = counts.take(group, axis=1)
            current = weights.take(group, axis=1)
            is_active = np.ones(group.size, bool)
            while 2 * np.count_nonzero(is_active) > group.size:
                doc_weights = _exp_digamma(current)
                previous = current
                scaled_counts = group_counts / (
                    np.einsum("kwd,kd->wd", group_term_weights, doc_weights) + 1e-100
                )
                current = doc_weights * np.einsum(
                    "kwd,wd->kd", group_term_weights, scaled_counts
                ) + 1 / len(initial_weights)
                (converged,) = (
                    is_active
                    & (
                        np.abs(current - previous).sum(axis=0) / len(initial_weights)
                        <= CONVERGENCE_TOLERANCE
                    )
                ).nonzero()
                if converged.size:
                    weights[:, group[converged]], is_active[converged] = (
                        current[:, converged],
                        False,
                    )
            weights[:, group[is_active]] = current[:, is_active]
            remaining.append(group[is_active])
        pending = np.concatenate(remaining)
    return weights


def _compute_term_weights(counts: np.ndarray) -> np.ndarray:
    """Compute exp(E[log beta]), the geometric mean of each term's probability in each topic."""
    return _exp_digamma(counts) / _exp_digamma(counts.sum(axis=1, keepdims=True))


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) from the asymptotic expansion at x + 6.

    The recurrence subtracts 1 / x + ... + 1 / (x + 5), whose terms are summed in pairs from both ends.
    """
    shifted, product = x + 6, x * (x + 5)
    inverse = 1 / shifted
    inverse_squared = inverse * inverse
    exponent = inverse_squared * _DIGAMMA_SERIES[-1]
    for coefficient in _DIGAMMA_SERIES[-2::-1]:
        exponent += coefficient
        exponent *= inverse_squared
    exponent -= 0.5 * inverse
    exponent -= (2 * x + 5) * (1 / product + 1 / (product + 4) + 1 / (product + 6))
    return shifted * np.exp(exponent, out=exponent)
