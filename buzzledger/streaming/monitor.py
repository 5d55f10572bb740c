"""Run the incremental monitor on a stream of listing pages."""

from pyspark.sql import DataFrame, SparkSession

from buzzledger.jobs.monitor import Watch, export_ledger, process_new_runs
from buzzledger.jobs.reporting_state import ReportingState
from buzzledger.sources import schemas
from buzzledger.sources.ledger_text import load_seen
from buzzledger.streaming.inbox import process_available_batches, read_inbox


def run_continuous(
    spark: SparkSession,
    inbox: str,
    ledger: str,
    output: str,
    config: Watch,
    save_text_ledger: bool = False,
) -> DataFrame:
    """Report the runs whose pages have arrived since the last call, and return the mention table.

    Each run must arrive atomically, as one file or folder moved into the inbox. Pages that arrive after their run was
    reported are recorded in ``refused_pages``. The text ledger only seeds the stored ledger, whose ids never expire.
    ``save_text_ledger`` also exports the stored ledger at the end, the only step that rewrites the full history.

    Streaming deduplication is unsuitable here: it would keep one arbitrary row per post, whereas the monitor
    keeps all rows from the post's first run.
    """
    state = ReportingState(spark, output)

    def load_seed_ids() -> DataFrame | None:
        return None if state.has_started() else load_seen(spark, ledger)

    def process_batch(pages: DataFrame, _batch_id: int) -> None:
        process_new_runs(pages, load_seed_ids(), output, config)

    process_available_batches(
        read_inbox(spark, inbox, schemas.LISTING_PAGES), process_batch, output
    )
    if save_text_ledger:
        export_ledger(spark, output, load_seed_ids())
    return state.mentions()
