"""Discover brand nicknames that are missing from the alias lexicon.

Titles that name a brand define its *context*: words, mostly product lines, that rarely occur with any other brand.
A nickname co-occurs with the same context words but rarely with the brand name, which it replaces.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from buzzledger.functions.text import distinct_words
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import tag_brand
from buzzledger.operators.skew import lookup_join
from buzzledger.sources.tables import materialize

MIN_POSTS = 3
# Minimum share of a word's posts that must be tagged with one brand for it to be a context word.
MIN_CONTEXT_SHARE = 0.4
# Maximum share of a nickname's posts that may already be tagged with the brand it refers to.
MAX_ALIAS_COOCCURRENCE = 0.2
MIN_SCORE = 0.25
# Shares are estimated by their Wilson lower bound at this z-score, so rare words need stronger evidence.
WILSON_Z_SCORE = 2.5


def suggest_nicknames(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Return all qualifying alias candidates, ranked within each brand by ``place``.

    ``posts`` counts the unbranded posts that the alias would match, and ``context_posts`` those that also contain one
    of the brand's context words. ``score`` is near 0 if the word co-occurs with the context by chance, and near 1 if
    it does so as often as the listed aliases. ``kind`` distinguishes new nicknames from spelling variants of an alias.
    Single characters are excluded because they would match inside too many words.
    """
    titles = tag_brand(posts, brands).select(
        "post_no", "brand", distinct_words("title").alias("words")
    )
    post_words = materialize(titles).selectExpr(
        "post_no", "brand", "explode(words) AS word"
    )
    counts = brands.not_matching(
        post_words.groupBy("brand", "word").count(), text="word"
    )
    counts = materialize(
        counts.selectExpr("*", "sum(count) OVER (PARTITION BY word) AS all_posts")
    )
    context_words = counts.filter(
        f"brand IS NOT NULL AND {_wilson_lower_bound_sql('count', 'all_posts')} >= {MIN_CONTEXT_SHARE}"
    )

    context_matches = lookup_join(
        post_words, context_words.selectExpr("word", "brand AS hinted"), "word"
    )
    context_matches = materialize(
        context_matches.select("post_no", "brand", "hinted").distinct()
    )
    cooccurrences = post_words.filter("brand IS NULL").join(
        context_matches.filter("brand IS NULL").drop("brand"), "post_no"
    )
    context_counts = cooccurrences.groupBy(expr("hinted AS brand"), "word").agg(
        expr("count(*) AS context_posts")
    )

    candidates = (
        context_counts.filter(f"context_posts >= {MIN_POSTS} AND length(word) > 1")
        .join(
            counts.filter("brand IS NULL").selectExpr(
                "word", "count AS posts", "all_posts"
            ),
            "word",
        )
        .join(
            counts.selectExpr("brand", "word", "count AS beside_alias"),
            ["brand", "word"],
            "left",
        )
        .filter(f"coalesce(beside_alias, 0) <= {MAX_ALIAS_COOCCURRENCE} * all_posts")
        .join(_compute_context_rates(post_words, context_matches), "brand")
    )
    score_expr = f"least(try_divide({_wilson_lower_bound_sql('context_posts', 'posts')} - by_chance, with_alias - by_chance), 1D) AS score"
    qualified = (
        candidates.filter("with_alias > by_chance")
        .selectExpr("*", score_expr)
        .filter(f"score >= {MIN_SCORE}")
    )
    rank_expr = "row_number() OVER (PARTITION BY brand ORDER BY score DESC, posts DESC, word) AS place"
    return _add_candidate_kind(qualified, brands).selectExpr(
        "brand", rank_expr, "word", "kind", "posts", "context_posts", "score"
    )


def _add_candidate_kind(candidates: DataFrame, brands: Lexicon) -> DataFrame:
    aliases = brands.rules.selectExpr("label AS brand", "lower(keyword) AS alias")
    is_variant = "levenshtein(lower(word), alias) <= 1 OR contains(alias, lower(word))"
    kind = expr(f"if(any({is_variant}), 'spelling', 'nickname') AS kind")
    return candidates.join(aliases, "brand").groupBy(*candidates.columns).agg(kind)


def _compute_context_rates(
    post_words: DataFrame, context_matches: DataFrame
) -> DataFrame:
    """Compute how often each brand's context words appear in its own posts and in unbranded posts."""
    post_counts = post_words.groupBy("brand").agg(
        expr("count(DISTINCT post_no) AS brand_posts")
    )
    match_counts = context_matches.groupBy("hinted").agg(
        expr("count_if(brand = hinted) AS own"),
        expr("count_if(brand IS NULL) AS other"),
    )
    baseline_rate = (
        col("other")
        / post_counts.filter("brand IS NULL").select("brand_posts").scalar()
    )
    brand_counts = match_counts.withColumnRenamed("hinted", "brand").join(
        post_counts, "brand"
    )
    return brand_counts.select(
        "brand",
        expr("own / brand_posts AS with_alias"),
        baseline_rate.alias("by_chance"),
    )


def _wilson_lower_bound_sql(successes: str, trials: str) -> str:
    """Return SQL for the lower bound of the Wilson score interval of ``successes / trials``."""
    z_squared = f"{WILSON_Z_SCORE**2}D"
    margin = f"{WILSON_Z_SCORE}D * sqrt({successes} * (1 - {successes} / {trials}) + {z_squared} / 4)"
    return f"(({successes} + {z_squared} / 2 - {margin}) / ({trials} + {z_squared}))"
