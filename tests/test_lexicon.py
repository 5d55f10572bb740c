import string
import unicodedata
from collections import Counter

import pytest

from buzzledger import limits
from buzzledger.operators.lexicon import Lexicon
from buzzledger.operators.mentions import tag_brand, tag_sentiment
from buzzledger.plans import keywords
from buzzledger.sources import cosmetics, schemas
from tests import brute_force
from tests.helpers import assert_same_rows, settings, fetch_sql_rows

COSMETICS_TITLES = [
    ("샤넬 vs 나스 블러셔", "나스", "중립"),
    ("맥주 마시고 후회", "맥", "부정"),
    ("플로라 향수", "로라메르시에", "중립"),
    ("MAC 립 최고", "맥", "긍정"),
    ("mac 립", None, "중립"),
    ("메이크업포에버 파데", None, "중립"),
    ("메컵포에버 파데", "메이크업포에버", "중립"),
    ("입생로랑 틴트", "입생로랑", "중립"),
    ("디올 비추", "디올", "부정"),
    ("디올 비추천", "디올", "긍정"),
    ("디올 불만족", "디올", "긍정"),
    ("샤넬 최악인데 예뻐", "샤넬", "긍정"),
    ("선크림 추천", None, "긍정"),
    ("긴 글 " * 2000 + "디올 실망", "디올", "부정"),
    (None, None, "중립"),
]
MATCH_STRATEGY_CONFS = {
    "compiled": {},
    "joined": {limits.MAX_INLINE_KEYWORDS: 0},
    "salted": {
        limits.MAX_INLINE_KEYWORDS: 0,
        limits.MAX_BROADCAST_BYTES: -1,
        limits.MAX_GROUP_ROWS: 3,
    },
}


@pytest.fixture(params=MATCH_STRATEGY_CONFS)
def either_way(spark, request):
    with settings(spark, MATCH_STRATEGY_CONFS[request.param]):
        yield


def test_cosmetics_rules_tag_brand_and_sentiment(spark, either_way):
    titles_df = spark.createDataFrame(
        [row[:1] for row in COSMETICS_TITLES], "title string"
    )
    tagged_df = tag_brand(
        titles_df, Lexicon(cosmetics.build_brand_rules(spark, "incremental"))
    )
    assert_same_rows(
        tag_sentiment(tagged_df, Lexicon(cosmetics.build_sentiment_rules(spark))),
        COSMETICS_TITLES,
    )


def test_snapshot_rules_exclude_incremental_only_aliases(spark):
    titles_df = spark.createDataFrame(
        [("메컵포에버",), ("아워글래스",)], "title string"
    )
    tagged_df = tag_brand(
        titles_df, Lexicon(cosmetics.build_brand_rules(spark, "snapshot"))
    )
    assert_same_rows(tagged_df, [("메컵포에버", None), ("아워글래스", "아워글래스")])


@pytest.mark.parametrize(
    "rules",
    [
        [],
        [(2, "any", ""), (1, "quote", "'); --"), (1, "line", "a\nb")],
        [(3, "x", "abab"), (2, "y", "baba"), (2, "y", "baba"), (-1, "z", "💄💄💄💄💄")],
    ],
    ids=["no rules", "empty and unusual keywords", "long overlapping keywords"],
)
def test_match_returns_each_matching_rule_once(spark, either_way, rules):
    texts = ["", "ababab", "a\nb", "'); --", "💄" * 6, "💄" * 4]
    lexicon = Lexicon(spark.createDataFrame(rules, schemas.KEYWORD_RULES))
    matched_df = lexicon.tag(
        lexicon.match(
            spark.createDataFrame([(text,) for text in texts], "title string")
        ),
        "label",
    )
    actual = {
        row.title: (list(map(tuple, row.matches)), row.label)
        for row in matched_df.collect()
    }
    sorted_rules = sorted(set(rules))
    assert actual == {
        text: (
            [rule for rule in sorted_rules if rule[2] in text],
            brute_force.label(text, sorted_rules),
        )
        for text in texts
    }


def test_spelling_variant_misses(spark, data_dir):
    def normalize(text: str) -> str:
        chars = (
            c
            for c in unicodedata.normalize("NFKC", text)
            if not c.isspace() and c != "\N{ZERO WIDTH SPACE}"
        )
        return "".join(c.lower() if c in string.ascii_uppercase else c for c in chars)

    rules = brute_force.rules(data_dir, "incremental")
    normalized_rules = [
        (priority, label, normalize(keyword))
        for priority, label, keyword in rules
        if normalize(keyword)
    ]
    tagged = [
        (
            post_no,
            title,
            brute_force.label(title, rules),
            brute_force.label(normalize(title), normalized_rules),
        )
        for post_no, title in fetch_sql_rows(data_dir, "SELECT * FROM titled_posts")
    ]
    expected = [row for row in tagged if row[2] != row[3]]
    assert expected
    assert_same_rows(keywords.spelling_variant_misses(spark, data_dir), expected)


def test_misspelled_alias_candidates(spark, data_dir):
    def is_edit_distance_one(a: str, b: str) -> bool:
        short, long = sorted((a, b), key=len)
        if len(short) == len(long):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(long) == len(short) + 1 and any(
            long[:i] + long[i + 1 :] == short for i in range(len(long))
        )

    rules = sorted(
        brute_force.rules(data_dir, "market"), key=lambda rule: rule[2], reverse=True
    )
    titles = fetch_sql_rows(data_dir, "SELECT title FROM titled_posts")
    post_counts = Counter(
        word for (title,) in titles for word in set(brute_force.words(title))
    )
    min_keywords = {
        (word, label): keyword
        for word in post_counts
        if len(word) >= 3
        and post_counts[word] >= 2
        and not brute_force.label(word, rules)
        for _, label, keyword in rules
        if len(keyword) >= 3
        and (word[0] == keyword[0] or word[-1] == keyword[-1])
        and is_edit_distance_one(word, keyword)
    }
    assert min_keywords
    expected = [
        (word, label, keyword, post_counts[word])
        for (word, label), keyword in min_keywords.items()
    ]
    assert_same_rows(keywords.misspelled_alias_candidates(spark, data_dir), expected)
