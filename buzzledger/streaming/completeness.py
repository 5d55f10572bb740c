"""Check whether all pages of each run were stored on time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buzzledger.profiles import Profile
from buzzledger.sources import schemas
from buzzledger.sources.state import UpsertTable
from buzzledger.streaming.inbox import process_available_batches, read_inbox

STATUS_SCHEMA = "run_id bigint, pages bigint, on_time bigint, last_stored_at timestamp_ntz, status string"


def track_completeness(
    spark: SparkSession,
    page_inbox: str,
    run_inbox: str,
    output: str,
    profile: Profile,
    deadline_minutes: int = 60,
) -> DataFrame:
    """Update the ``run_status`` table from incoming pages and run registrations, and return it.

    Both streams feed one aggregation whose state is a timestamp per page and one for the run. Unlike a stream-stream
    join, it needs no time bound to report an unregistered run, and it is unaffected by duplicates.
    """
    pages = read_inbox(spark, page_inbox, schemas.LISTING_PAGES).selectExpr(
        "run_id", "page_no", "stored_at"
    )
    runs = read_inbox(spark, run_inbox, schemas.CRAWL_RUNS).selectExpr(
        "run_id", "run_ts"
    )
    page_times_sql = ", ".join(
        f"max(if(page_no = {page}, stored_at, NULL))" for page in profile.pages
    )
    events_by_run = pages.unionByName(runs, allowMissingColumns=True).groupBy("run_id")
    run_state = events_by_run.agg(
        expr(f"max(run_ts) + INTERVAL {deadline_minutes} MINUTES AS deadline"),
        expr("any(page_no IS NOT NULL) AS has_pages"),
        expr(f"array_compact(array({page_times_sql})) AS times"),
    )
    statuses = run_state.filter("has_pages").selectExpr(
        "run_id",
        "bigint(size(times)) AS pages",
        "if(deadline IS NULL, NULL, bigint(size(filter(times, stored -> stored <= deadline)))) AS on_time",
        "array_max(times) AS last_stored_at",
        f"""CASE WHEN deadline IS NULL THEN 'unregistered'
                 WHEN pages < {len(profile.pages)} THEN 'incomplete'
                 WHEN on_time < pages THEN 'late'
                 ELSE 'complete' END AS status""",
    )
    status_table = UpsertTable(spark, f"{output}/run_status", STATUS_SCHEMA, ["run_id"])
    process_available_batches(statuses, status_table.apply, output, mode="update")
    return status_table.read()
