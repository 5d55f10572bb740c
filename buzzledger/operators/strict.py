"""Identify failed runs in strict mode, where a single unparseable record with an unseen id fails the whole run.

A failed run adds nothing to the ledger, so each run's outcome depends on the runs before it. That dependency
only involves the ids of rejected records, which are a small fraction of the input.
"""

import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from buzzledger import limits
from buzzledger.operators.ledger import mark_seen, filter_unseen
from buzzledger.operators.skew import find_hot_keys, lookup_join
from buzzledger.sources.tables import materialize


def find_failed_runs(
    rejects: DataFrame, sightings: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return the ``run_id`` of each run with a rejected id that is in neither ``seen`` nor an earlier successful run.

    A run *depends on* the ids of its rejects and *provides* the ids of its sightings. Runs with a dependency that
    no earlier run provides fail immediately. The rest are range-partitioned by ``run_id`` and replayed in parallel.
    Successful runs in one partition then resolve dependencies in later ones, iterating to a fixed point. A run too
    large for one partition (a hot key) is never replayed: only the joins between iterations resolve its dependencies.
    """
    dependencies = lookup_join(
        rejects.select("run_id", "post_no").distinct(),
        seen,
        "post_no",
        "left_anti",
        probe=rejects,
    )
    rejected_ids = rejects.select("post_no").filter("post_no != ''").distinct()
    providers = materialize(
        lookup_join(
            sightings.select("run_id", "post_no"), rejected_ids, "post_no", "left_semi"
        ).distinct()
    )

    flagged_dependencies = materialize(
        mark_seen(dependencies, _find_earliest_offers(providers))
    )
    unresolvable_runs = (
        flagged_dependencies.filter("NOT is_seen").select("run_id").distinct()
    )
    providers = lookup_join(providers, unresolvable_runs, "run_id", "left_anti")
    dependencies = lookup_join(
        flagged_dependencies.drop("is_seen"), unresolvable_runs, "run_id", "left_anti"
    )

    previous_count = None
    while True:
        events = materialize(_find_unresolved_events(dependencies, providers))
        event_count = events.count()
        num_partitions = max(
            1, math.ceil(event_count / limits.get_max_group_rows(seen.sparkSession))
        )
        hot_run_ids = (
            [row.run_id for row in find_hot_keys(events, ["run_id"])]
            if num_partitions > 1
            else []
        )
        is_hot_run = col("run_id").isin(hot_run_ids)
        replayed = _replay(
            events.filter(~is_hot_run).repartitionByRange(num_partitions, "run_id")
        )
        dependencies = materialize(
            replayed.unionByName(
                events.filter(is_hot_run & col("is_need")).drop("is_need")
            )
        )
        if num_partitions == 1 or event_count == previous_count:
            return dependencies.select("run_id").union(unresolvable_runs).distinct()
        previous_count = event_count


def compute_run_outcomes(
    runs: DataFrame, rejects: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Return each run's reject count, mention count and ``status``, which is 'failed' if it has any rejects."""
    events = runs.selectExpr("run_id", "0 AS rejects", "0 AS mentions")
    events = events.union(rejects.selectExpr("run_id", "1", "0")).union(
        mentions.selectExpr("run_id", "0", "1")
    )
    return events.groupBy("run_id").agg(
        expr("if(sum(rejects) > 0, 'failed', 'ok') AS status"),
        expr("sum(rejects) AS rejects"),
        expr("sum(mentions) AS mentions"),
    )


def _find_earliest_offers(providers: DataFrame) -> DataFrame:
    return providers.groupBy("post_no").agg(expr("min(run_id) AS run_id"))


def _find_unresolved_events(dependencies: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the dependencies not resolved by known successful runs, plus the ids provided by pending runs."""
    pending_runs = dependencies.select("run_id").distinct()
    unresolved = filter_unseen(
        dependencies,
        _find_earliest_offers(
            lookup_join(providers, pending_runs, "run_id", "left_anti")
        ),
    )
    pending_providers = lookup_join(providers, pending_runs, "run_id", "left_semi")
    return unresolved.selectExpr("*", "true AS is_need").unionByName(
        pending_providers.selectExpr("*", "false AS is_need")
    )


def _replay(events: DataFrame) -> DataFrame:
    """Replay each partition's runs in order and return the dependencies that remain unresolved."""

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids = set()
        rows = (row for batch in batches for row in batch.to_pylist())
        for run_id, run_events in itertools.groupby(
            rows, key=lambda row: row["run_id"]
        ):
            unresolved = []
            for row in run_events:
                if row["is_need"] and row["post_no"] not in seen_ids:
                    unresolved.append(row["post_no"])
                elif not unresolved:
                    seen_ids.add(row["post_no"])
            if unresolved:
                yield pa.record_batch(
                    {"run_id": [run_id] * len(unresolved), "post_no": unresolved}
                )

    sorted_events = events.sortWithinPartitions("run_id", desc("is_need"))
    return sorted_events.mapInArrow(replay_partition, "run_id bigint, post_no string")
