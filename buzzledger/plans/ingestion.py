"""Ingestion queries that transform files and pages into records, mentions and post tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buzzledger.jobs.ingest import PageStore, import_export_folder, import_exports
from buzzledger.jobs.post_tables import (
    PostState,
    find_brand_changes,
    open_mention_table,
    merge_brand_changes,
)
from buzzledger.operators import extract
from buzzledger.operators.copies import deduplicate_records
from buzzledger.operators.mentions import tag_brand, tag_sentiment
from buzzledger.operators.records import (
    POSITION_COLUMNS,
    TYPED_COLUMNS,
    to_typed_records,
)
from buzzledger.plans.archive import Archive
from buzzledger.profiles import BOARD_LAYOUT, LINK_LIST_LAYOUT, SNAPSHOT, Layout
from buzzledger.sources import schemas
from buzzledger.sources.drop_folder import read_files
from buzzledger.sources.folders import resolve_output_folder
from buzzledger.sources.run_tables import replace_runs
from buzzledger.sources.tables import publish
from buzzledger.streaming.inbox import split_into_batches

ARRIVAL_BATCHES = 3


def ingest_page_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load the uploads table or a directory of files, and summarize each page's latest upload, decoded leniently."""
    archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "pages")
    store = PageStore(spark, output)
    store.load(
        read_files(spark, files or archive.path("page_files"), schemas.PAGE_FILES),
        archive.profile,
    )
    publish(store.stray_files(), output, "stray_files")
    return store.summary()


def import_csv_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Import typed records from the CSV exports table or a directory, flagging and quarantining malformed ones."""
    output = resolve_output_folder(spark, output, "exports")
    if files:
        return import_export_folder(spark, files, output)
    return import_exports(Archive(spark, data_dir).table("export_files"), output)


def extract_records(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    layout: Layout = BOARD_LAYOUT,
) -> DataFrame:
    """Extract and write one untyped record per table row in the stored listing pages."""
    pages = Archive(spark, data_dir).table("listing_pages")
    output = resolve_output_folder(spark, output, "extract")
    return replace_runs(
        extract.extract_records(pages, layout), pages, f"{output}/records"
    )


def extract_list_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first link of each list item in a table of web pages, reusing the extractor with different selectors."""
    return extract.explode_page_records(
        Archive(spark, data_dir).table("pages"), LINK_LIST_LAYOUT, key=["page_id"]
    )


def type_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete records, deduplicated, with their parsed link and counts or a reject reason."""
    archive = Archive(spark, data_dir)
    return deduplicate_records(
        archive.typed.selectExpr(*TYPED_COLUMNS), probe=archive.listed
    )


def tag_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct title with its sighting count, brand and sentiment."""
    archive = Archive(spark, data_dir)
    positions = (
        archive.records.filter("title IS NOT NULL")
        .selectExpr(*POSITION_COLUMNS, "title")
        .distinct()
    )
    titles = positions.groupBy("title").agg(expr("count(*) AS sightings"))
    return tag_sentiment(tag_brand(titles, archive.brands), archive.sentiments)


def select_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention table: every valid record that matches a tracked brand, with its sentiment."""
    return Archive(spark, data_dir).mentions


def upsert_post_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert record batches in arrival order and return each post's current title, brand and counts."""
    archive = Archive(spark, data_dir)
    state = PostState(spark, resolve_output_folder(spark, output, "posts"))
    for batch in split_into_batches(archive.records, "stored_at", ARRIVAL_BATCHES):
        state.upsert(
            to_typed_records(batch, archive.profile), archive.brands, archive.sentiments
        )
    return state.read()


def retag_after_alias_change(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Migrate a stored table from snapshot to incremental aliases and return the added, removed or reassigned mentions."""
    old_archive = Archive(spark, data_dir, SNAPSHOT)
    new_archive = Archive(spark, data_dir)
    output = resolve_output_folder(spark, output, "retag")
    table = open_mention_table(spark, output)
    if table.next_batch() == 0:
        table.apply(old_archive.mentions, batch=0)
    changes = publish(
        find_brand_changes(new_archive.typed, old_archive.brands, new_archive.brands),
        output,
        "brand_changes",
    )
    merge_brand_changes(table, changes, old_archive.sentiments)
    return changes.selectExpr(
        *POSITION_COLUMNS, "post_no", "old_brand", "new_brand", "change"
    )
