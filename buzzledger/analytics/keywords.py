"""Audits of the keyword lists. ``posts`` has one row per ``post_no``, with its ``title``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from buzzledger.functions.text import distinct_words, normalize_text
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import tag_sentiment
from buzzledger.profiles import NEGATIVE, POSITIVE

NO_BRAND = "none"
MIN_ALIAS_LENGTH = 3


def find_winning_aliases(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Return each post's brand, its highest-priority matching alias, and the number of brands that matched."""
    return brands.match(posts).selectExpr(
        "post_no",
        "get(matches, 0).label AS brand",
        "get(matches, 0).keyword AS keyword",
        "bigint(size(array_distinct(matches.label))) AS brands_matched",
    )


def compute_keyword_usage(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count the posts that match each keyword, including keywords with no matches.

    ``matched`` counts all matching posts, ``won`` those that were assigned the keyword's label, and ``sole`` those
    in ``won`` where no other keyword of that label matched.
    """
    match_sets = _count_posts_by_match_set(posts, lexicon).selectExpr(
        "posts",
        "array_distinct(transform(matches, rule -> struct(rule.label, rule.keyword))) AS pairs",
    )
    hits = match_sets.selectExpr(
        "posts",
        "pairs[0].label AS winner",
        "size(filter(pairs, pair -> pair.label = pairs[0].label)) AS winning_keywords",
        "inline(pairs)",
    )
    with_unused = hits.unionByName(
        lexicon.rules.selectExpr("label", "keyword", "0 AS posts"),
        allowMissingColumns=True,
    )
    return with_unused.groupBy("label", "keyword").agg(
        expr("sum(posts) AS matched"),
        expr("sum(if(label = winner, posts, 0)) AS won"),
        expr("sum(if(label = winner AND winning_keywords = 1, posts, 0)) AS sole"),
    )


def count_priority_conflicts(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Count the posts that mention one brand (``loser``) but are assigned to a higher-priority one (``winner``)."""
    mentions = _count_posts_by_match_set(posts, brands).selectExpr(
        "get(matches, 0).label AS winner",
        "explode(array_distinct(matches.label)) AS loser",
        "posts",
    )
    return (
        mentions.groupBy("winner", "loser")
        .agg(expr("sum(posts) AS posts"))
        .selectExpr("*", "sum(posts) OVER (PARTITION BY loser) AS loser_posts")
        .filter("winner != loser")
        .selectExpr("*", "posts / loser_posts AS lost_share")
    )


def find_sentiment_conflicts(posts: DataFrame, sentiments: Lexicon) -> DataFrame:
    """Find posts that contain both positive and negative terms.

    ``only_embedded`` is true if every occurrence of a positive term lies inside a negative term.
    """

    def terms_expr(label: str) -> str:
        return f"array_distinct(filter(matches, rule -> rule.label = '{label}' AND rule.keyword != '').keyword)"

    # A negative term encloses the positive term at position `at` if and only if it occurs within this substring.
    start = "greatest(1, at + length(praise) - length(complaint))"
    is_enclosed = f"contains(substring(title, {start}, at + length(complaint) - {start}), complaint)"
    only_embedded = f"""forall(positive, praise ->
        exists(negative, complaint -> contains(complaint, praise)) AND forall(sequence(1, length(title)), at ->
            substring(title, at, length(praise)) != praise OR exists(negative, complaint -> {is_enclosed})))"""

    negative_posts = Lexicon(
        sentiments.rules.filter(col("label") == NEGATIVE)
    ).matching(posts)
    with_terms = sentiments.match(negative_posts).selectExpr(
        "*", f"{terms_expr(POSITIVE)} positive", f"{terms_expr(NEGATIVE)} negative"
    )
    conflicts = with_terms.filter("size(positive) > 0 AND size(negative) > 0")
    return conflicts.selectExpr(
        *posts.drop("title").columns,
        "bigint(size(positive)) AS positive_terms",
        "bigint(size(negative)) AS negative_terms",
        f"{only_embedded} AS only_embedded",
    )


def find_normalization_misses(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Find posts whose brand would change after normalizing case, whitespace, width and Unicode composition."""
    normalized_brands = Lexicon(
        brands.rules.withColumn("keyword", normalize_text("keyword")).filter(
            "keyword != ''"
        )
    )
    normalized_posts = posts.withColumn("folded", normalize_text("title"))
    tagged = normalized_brands.tag(
        brands.tag(normalized_posts, "exact_brand"), "folded_brand", text="folded"
    )
    return tagged.filter("exact_brand IS DISTINCT FROM folded_brand").drop("folded")


def find_words_containing_aliases(posts: DataFrame, brands: Lexicon) -> DataFrame:
    """Find longer words that contain an alias as a substring, with the post count of each word."""
    hits = brands.match(count_posts_by_word(posts), text="word").selectExpr(
        "word", "posts", "inline(matches)"
    )
    known_aliases = brands.rules.selectExpr("label", "keyword AS word")
    return (
        hits.filter("keyword != ''")
        .selectExpr("label", "keyword", "word", "posts")
        .distinct()
        .join(known_aliases, ["label", "word"], "left_anti")
        .selectExpr(
            "label", "keyword", "word", "posts", "startswith(word, keyword) AS at_start"
        )
    )


def find_alias_misspellings(
    posts: DataFrame, brands: Lexicon, min_posts: int = 2
) -> DataFrame:
    """Find unmatched words at Levenshtein distance 1 from an alias.

    Uses the symmetric delete algorithm: two such strings are equal after deleting at most one character from each,
    so joining on the deletion variants finds every pair without a cross join of words and aliases.
    """

    def variants_expr(column: str) -> str:
        deletions = f"transform(sequence(0, length({column})), at -> left({column}, at) || substring({column}, at + 2))"
        return f"explode(array_distinct({deletions})) AS variant"

    length_filter = (
        f"length(word) BETWEEN {MIN_ALIAS_LENGTH} AND {brands.longest_keyword + 1}"
    )
    words = (
        count_posts_by_word(posts)
        .filter(f"posts >= {min_posts} AND {length_filter}")
        .selectExpr("*", variants_expr("word"))
    )
    aliases = brands.rules.filter(f"length(keyword) >= {MIN_ALIAS_LENGTH}").selectExpr(
        "*", variants_expr("keyword")
    )
    pairs = (
        words.join(aliases, "variant")
        .filter("levenshtein(word, keyword) = 1")
        .groupBy("word", "label", "posts")
        .agg(expr("min(keyword) AS keyword"))
    )
    return (
        brands.match(pairs, text="word")
        .filter("size(matches) = 0")
        .selectExpr("word", "label", "keyword", "posts")
    )


def build_confusion_matrix(
    labelled: DataFrame, brands: Lexicon, sentiments: Lexicon
) -> DataFrame:
    """Build confusion matrices of manual labels against rule-based predictions for brand and sentiment.

    On the diagonal, ``share_of_actual`` is recall and ``share_of_predicted`` is precision.
    """
    tagged = tag_sentiment(
        brands.tag(labelled.filter("title IS NOT NULL"), "brand", default=NO_BRAND),
        sentiments,
    )
    predictions = tagged.selectExpr(
        "stack(2, 'brand', true_brand, brand, 'sentiment', true_sentiment, sentiment) AS (task, actual, predicted)"
    )
    counts = (
        predictions.filter("actual IS NOT NULL")
        .groupBy(*predictions.columns)
        .agg(expr("count(*) AS reviews"))
    )
    return counts.selectExpr(
        "*",
        "reviews / sum(reviews) OVER (PARTITION BY task, actual) AS share_of_actual",
        "reviews / sum(reviews) OVER (PARTITION BY task, predicted) AS share_of_predicted",
    )


def count_posts_by_word(posts: DataFrame) -> DataFrame:
    """Count the ``posts`` whose title contains each ``word`` (document frequency)."""
    occurrences = posts.select(explode(distinct_words("title")).alias("word"))
    return occurrences.groupBy("word").agg(expr("count(*) AS posts"))


def _count_posts_by_match_set(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Count posts by their set of matching rules, excluding posts with no match."""
    counts = (
        lexicon.match(posts)
        .groupBy("matches")
        .agg(expr("count_if(size(matches) > 0) AS posts"))
    )
    return counts.filter("posts > 0")
