"""Label text by substring matching against prioritized keyword rules."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, expr

from buzzledger import limits
from buzzledger.functions.columns import with_columns_no_pushdown
from buzzledger.functions.text import to_sql_literal
from buzzledger.operators.skew import fits_broadcast, lookup_join
from buzzledger.sources.schemas import KEYWORD_RULES

# Codegen emits one method per rule group, and the JVM does not JIT-compile methods larger than 8,000 bytes.
RULES_PER_STEP = 28
MAX_ANCHOR_BYTES = 8


class Lexicon:
    """A set of (priority, label, keyword) rules. A rule matches text that contains its keyword as an exact substring.

    The lowest priority value wins, with ties broken by the smallest label. Keyword position and frequency are ignored,
    and matching uses no word boundaries, case folding or normalization.

    Small rule sets are inlined as SQL expressions and need no shuffle. Larger ones are joined
    on keyword prefix against every candidate start position in the text.
    """

    def __init__(self, rules: DataFrame):
        rules = rules.selectExpr("priority", "label", "keyword")
        limit = limits.get_max_inline_keywords(rules.sparkSession)
        head = rules.take(limit + 1)
        self.rules = rules.distinct()
        self._inline = sorted(set(head)) if len(head) <= limit else None

    def tag(
        self,
        df: DataFrame,
        output_col: str,
        *,
        text: str = "title",
        default: str | None = None,
    ) -> DataFrame:
        """Add ``output_col`` with the label of the top-ranked matching rule, or ``default`` if no rule matches."""
        if self._inline is None:
            tagged_df = self._tag_by_join(df, text)
        else:
            tagged_df = _apply_rule_groups(
                df,
                text,
                _drop_shadowed_rules(self._inline),
                "CAST(NULL AS STRING)",
                _first_label_sql,
            )
        label_sql = (
            "_found"
            if default is None
            else f"coalesce(_found, {to_sql_literal(default)})"
        )
        return tagged_df.selectExpr("* EXCEPT (_found)", f"{label_sql} AS {output_col}")

    def matching(self, df: DataFrame, *, text: str = "title") -> DataFrame:
        """Return the rows whose text contains at least one keyword."""
        return (
            self.tag(df, "_label", text=text)
            .filter("_label IS NOT NULL")
            .drop("_label")
        )

    def not_matching(self, df: DataFrame, *, text: str = "title") -> DataFrame:
        """Return the rows whose text contains no keyword."""
        return self.tag(df, "_label", text=text).filter("_label IS NULL").drop("_label")

    def match(self, df: DataFrame, *, text: str = "title") -> DataFrame:
        """Add ``matches``, the distinct matching rules in rank order. Rows must be distinct and have non-null text."""
        if self._inline is None:
            return self._match_by_join(df, text)
        empty_array_sql = f"CAST(array() AS ARRAY<STRUCT<{KEYWORD_RULES}>>)"
        return _apply_rule_groups(
            df, text, self._inline, empty_array_sql, _all_matches_sql
        ).withColumnRenamed("_found", "matches")

    @property
    def longest_keyword(self) -> int:
        return self._measures.longest

    @cached_property
    def _measures(self) -> Row:
        return self.rules.selectExpr(
            "coalesce(max(length(keyword)), 0) AS longest",
            "coalesce(min(nullif(octet_length(keyword), 0)), 1) AS fewest_bytes",
            "greatest(max(octet_length(keyword)), 1) AS most_bytes",
        ).first()

    def _tag_by_join(self, df: DataFrame, text: str) -> DataFrame:
        matched_df = self._match_by_join(df.select(text).dropna().distinct(), text)
        labels_df = matched_df.filter("size(matches) > 0").selectExpr(
            text, "matches[0].label AS _found"
        )
        return lookup_join(df, labels_df, text, "left").selectExpr(
            *df.columns, "_found"
        )

    def _match_by_join(self, df: DataFrame, text: str) -> DataFrame:
        """Match rules with a prefix join on UTF-8 bytes, which unlike characters can be sliced in constant time."""
        anchor_bytes = min(self._measures.fewest_bytes, MAX_ANCHOR_BYTES)
        max_keyword_bytes = self._measures.most_bytes
        rules = self.rules.selectExpr(
            "struct(*) AS _rule",
            "binary(keyword) AS _keyword",
            f"left(_keyword, {anchor_bytes}) AS _anchor",
        )
        # Emit one substring per character position, plus an empty one at the end to retain texts with no match.
        substrings_df = (
            df.selectExpr("*", f"binary({text}) AS _utf8")
            .selectExpr("*", "explode(sequence(1, length(_utf8) + 1)) AS _at")
            .selectExpr(
                *df.columns, f"substring(_utf8, _at, {max_keyword_bytes}) AS _stretch"
            )
            .filter("_stretch < X'80' OR _stretch >= X'C0'")
            .selectExpr("*", f"left(_stretch, {anchor_bytes}) AS _anchor")
        )
        if fits_broadcast(rules):
            joined_df = substrings_df.join(broadcast(rules), "_anchor", "left")
        else:
            # The join is skewed: the empty anchor and anchors of common syllables are hot keys.
            joined_df = lookup_join(substrings_df, rules, "_anchor", "left")
        return (
            joined_df.filter("startswith(_stretch, _keyword) OR length(_stretch) = 0")
            .groupBy(*df.columns)
            .agg(expr("sort_array(array_distinct(collect_list(_rule))) AS matches"))
        )


def _drop_shadowed_rules(rules: Sequence[Row]) -> list[Row]:
    """Drop rules that can never match first because their keyword contains the keyword of an earlier rule."""
    reachable_rules: list[Row] = []
    for rule in sorted(
        rules, key=lambda rule: (rule.priority, rule.label, len(rule.keyword))
    ):
        if not any(earlier.keyword in rule.keyword for earlier in reachable_rules):
            reachable_rules.append(rule)
    return reachable_rules


def _apply_rule_groups(
    df: DataFrame,
    text: str,
    rules: Sequence[Row],
    initial_sql: str,
    build_sql: Callable[..., str],
) -> DataFrame:
    """Add ``_found``, initialized to ``initial_sql`` and updated by the ``build_sql`` expression for each rule group."""
    # Predicates on a non-nullable column generate half as much code.
    df = df.selectExpr(
        "*",
        f"coalesce({text}, '') AS _text",
        "binary(_text) AS _utf8",
        f"{initial_sql} AS _found",
    )
    for offset in range(0, len(rules), RULES_PER_STEP):
        result_expr = expr(
            f"if({text} IS NULL, _earlier, {build_sql(rules[offset : offset + RULES_PER_STEP])})"
        )
        df = with_columns_no_pushdown(
            df.withColumnRenamed("_found", "_earlier"), _found=result_expr
        ).drop("_earlier")
    return df.drop("_text", "_utf8")


def _first_label_sql(rules: Sequence[Row]) -> str:
    branches = " ".join(
        f"WHEN {_contains_keyword_sql(rule.keyword)} THEN {to_sql_literal(rule.label)}"
        for rule in rules
    )
    return f"coalesce(_earlier, CASE {branches} END)"


def _all_matches_sql(rules: Sequence[Row]) -> str:
    match_exprs = (
        f"if({_contains_keyword_sql(keyword)}, array(struct({priority} AS priority, {to_sql_literal(label)} AS label, "
        f"{to_sql_literal(keyword)} AS keyword)), array())"
        for priority, label, keyword in rules
    )
    return f"concat(_earlier, {', '.join(match_exprs)})"


def _contains_keyword_sql(keyword: str) -> str:
    """Build a SQL predicate that checks whether the text contains the keyword.

    Substring search does a comparison at every occurrence of the first byte, and in UTF-8 all Hangul syllables start
    with one of four bytes. Prefiltering on the keyword's remaining bytes rejects most titles twice as fast.
    """
    contains_sql = f"contains(_text, {to_sql_literal(keyword)})"
    return (
        contains_sql
        if keyword[:1].isascii()
        else f"contains(_utf8, X'{keyword.encode()[1:].hex()}') AND {contains_sql}"
    )
