"""Post tables that are updated incrementally as records arrive or keyword lists change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import (
    MENTION_COLUMNS,
    MENTION_SCHEMA,
    tag_brand,
    tag_sentiment,
)
from buzzledger.operators.records import (
    POSITION_COLUMNS,
    TYPED_COLUMNS,
    filter_numbered_posts,
    filter_valid,
)
from buzzledger.sources.state import UpsertTable

POST_STATE_SCHEMA = (
    "post_no string, first_run_id bigint, max_views bigint, brand string, sentiment string, latest struct<"
    "run_id bigint, page_no bigint, row_pos int, title string, link string, views bigint, replies bigint>"
)


class PostState:
    """Tracks the current title, brand and counts of each post.

    Each row holds only min and max aggregates over the post's sightings, so upserts are idempotent and independent
    of arrival order and batching.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = UpsertTable(
            spark, f"{folder}/post_state", POST_STATE_SCHEMA, ["post_no"]
        )

    def upsert(
        self, typed_records: DataFrame, brands: Lexicon, sentiments: Lexicon
    ) -> None:
        """Upsert a batch of typed records. Only new or changed posts are tagged and written."""
        grouped = filter_numbered_posts(filter_valid(typed_records)).groupBy("post_no")
        incoming = grouped.agg(
            expr("min(run_id) AS first_run_id"),
            expr("max(views) AS max_views"),
            expr(
                "max(struct(run_id, page_no, row_pos, title, link, views, replies)) AS latest"
            ),
        )
        existing = self.table.read().selectExpr(
            "post_no", "struct(first_run_id, max_views, latest) AS stored"
        )
        merged = incoming.join(existing, "post_no", "left").selectExpr(
            "post_no",
            "least(first_run_id, stored.first_run_id) AS first_run_id",
            "greatest(max_views, stored.max_views) AS max_views",
            "greatest(latest, stored.latest) AS latest",
            "stored",
        )
        changed = merged.filter(
            "stored IS DISTINCT FROM struct(first_run_id, max_views, latest)"
        )
        tagged = tag_sentiment(
            tag_brand(changed.selectExpr("*", "latest.title"), brands), sentiments
        )
        self.table.apply(tagged.drop("stored", "title"), self.table.next_batch())

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "post_no",
            "first_run_id",
            "latest.run_id AS last_run_id",
            *(f"latest.{name}" for name in ("title", "link", "views", "replies")),
            "max_views",
            "brand",
            "sentiment",
        )


def open_mention_table(spark: SparkSession, folder: str) -> UpsertTable:
    """Open a mention table that supports row-level updates."""
    return UpsertTable(spark, f"{folder}/mentions", MENTION_SCHEMA, POSITION_COLUMNS)


def find_brand_changes(
    typed_records: DataFrame, old_brands: Lexicon, new_brands: Lexicon
) -> DataFrame:
    """Return the valid records whose brand differs between two lexicons, with both brands and the ``change`` type."""
    # A title's brand can change only if it matches a rule in the symmetric difference of the two lexicons.
    diff_lexicon = Lexicon(
        old_brands.rules.subtract(new_brands.rules).union(
            new_brands.rules.subtract(old_brands.rules)
        )
    )
    candidates = (
        filter_valid(diff_lexicon.matching(typed_records))
        .selectExpr(*TYPED_COLUMNS)
        .distinct()
    )
    changed = new_brands.tag(
        old_brands.tag(candidates, "old_brand"), "new_brand"
    ).filter("old_brand IS DISTINCT FROM new_brand")
    change_type_sql = "CASE WHEN old_brand IS NULL THEN 'insert' WHEN new_brand IS NULL THEN 'delete' ELSE 'update' END"
    return changed.withColumn("change", expr(change_type_sql))


def merge_brand_changes(
    table: UpsertTable, changes: DataFrame, sentiments: Lexicon
) -> None:
    """Merge the output of :func:`find_brand_changes` into a stored mention table. The merge is idempotent."""
    upserts = changes.filter("new_brand IS NOT NULL").withColumnRenamed(
        "new_brand", "brand"
    )
    table.apply(
        tag_sentiment(upserts, sentiments).selectExpr(*MENTION_COLUMNS),
        table.next_batch(),
        replacing=changes,
    )
