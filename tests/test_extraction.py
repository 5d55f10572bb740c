"""HTML extraction tests. The malformed markup is synthetic."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from buzzledger.operators.markup import row_reader
from buzzledger.plans import audits, ingestion
from buzzledger.profiles import BOARD_LAYOUT, LINK_LIST_LAYOUT, Field, Layout
from tests import brute_force
from tests.helpers import assert_same_rows, read_rows

NESTED_LAYOUT = Layout(
    "table .title",
    (Field("deep", "tr td.no.hot a"), Field("alt", "img", attribute="alt")),
)
FALLBACK_LAYOUT = BOARD_LAYOUT.with_fallbacks(
    {"post_no": ["td.no_ad", "td b"], "href": ["img", "a"]}
)
LAYOUTS = [BOARD_LAYOUT, NESTED_LAYOUT, FALLBACK_LAYOUT]
HTML_FRAGMENTS = [
    *"<tr> <TR> </tr> <table> </table> <td> </td> </TD> <a> </a> <b> </b> </span> <br> </br> <a/> <p>".split(),
    *[
        "<td class=no>",
        '<td class="hot no">',
        "<td class=no_ad>",
        "<td class='title'>",
        '<tr class="title">',
    ],
    *[
        "<td class=Title>",
        '<td CLASS = "time">',
        "<td class=m_no>",
        "<a class=replyNum href=#c>",
        "<a href>",
    ],
    *[
        '<a title="1 > 0" href=" /x?a=1&amp;b ">',
        "<a href=/y/>",
        "<img alt='a > b'>",
        "<!-- <tr> </a> -->",
    ],
    *[
        "<script>'</a><tr>'</script>",
        "<STYLE>a>b{}</STYLE>",
        "<!DOCTYPE html>",
        "<?x y?>",
    ],
    *[
        "글",
        " a ",
        "&nbsp;",
        "&amp;amp;",
        "&#x1F484;",
        "&#0;",
        "\N{IDEOGRAPHIC SPACE}",
        "\n",
        ">",
    ],
]


def read(html: str, layout: Layout = BOARD_LAYOUT) -> list[tuple]:
    return row_reader(
        layout.row,
        [
            (field.selector, field.attribute, *field.fallbacks)
            for field in layout.fields
        ],
    )(html)


@pytest.mark.parametrize(
    ("cell", "title", "href"),
    [
        ('<a href="/1">디올 <b>립</b> &amp; 밤</a>', "디올립& 밤", "/1"),
        ("<a href=/tag>잡담</a> <a href=/1>글</a>", "잡담", "/tag"),
        ("<a>a <!-- </a> --> b</a>", "ab", None),
        ('<a href=""></a>', "", ""),
        ("<a>1 < 2 <3</a>", "1 < 2 <3", None),
        ("<a>open <i>to the end", "opento the end", None),
        ('<a>cut in a tag<b class="x', "cut in a tag", None),
        ("<a>cut in a comment<!-- <tr>", "cut in a comment", None),
        ("<a>&#" + "9" * 5000 + ";&#000000000065;", "\N{REPLACEMENT CHARACTER}A", None),
        ("no link", None, None),
    ],
)
def test_title_cell(cell, title, href):
    assert read(f"<tr><td class=title>{cell}") == [
        (None, title, href, None, None, None)
    ]


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=60),
    st.sampled_from(LAYOUTS),
)
def test_single_pass_parser_matches_full_tree_search(fragments, layout):
    html = "<table><tr>" + "".join(fragments)
    assert read(html, layout) == brute_force.extract_page_rows(html, layout)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*HTML_FRAGMENTS, *"<>/=\"'!-&#; ", "<![", "<script", "<td class="]
        ),
        max_size=40,
    )
)
def test_arbitrary_markup_does_not_raise(fragments):
    assert all(len(row) == len(BOARD_LAYOUT.fields) for row in read("".join(fragments)))


@pytest.mark.parametrize(
    ("cells", "post_no"),
    [
        ("<td><b>3</b></td><td class=no_ad>2</td><td class=no>1</td>", "1"),
        ("<td><b>3</b></td><td class=no_ad>2</td>", "2"),
        ("<td><b>3</b></td>", "3"),
        ("<td class=no_ad>2</td><td class=no></td>", ""),
        ("<td>4</td>", None),
    ],
)
def test_fallback_selectors_are_tried_in_order_only_when_nothing_matches(
    cells, post_no
):
    assert read(f"<tr>{cells}</tr>", FALLBACK_LAYOUT)[0][0] == post_no


def test_fallback_for_unknown_field_raises():
    with pytest.raises(ValueError, match="no field 'views'"):
        BOARD_LAYOUT.with_fallbacks({"views": ["td.hits"]})


def test_nesting_depth_is_not_limited():
    assert (
        read("<tr></b>" * 50_000 + "<td class=no>1")
        == [("1", None, None, None, None, None)] * 50_000
    )


@pytest.mark.parametrize("selector", ["", "td > a", "#id", "a[href]"])
def test_unsupported_selector_raises(selector):
    with pytest.raises(ValueError, match="Unsupported selector"):
        row_reader("tr", [(selector, None)])


def test_extract_records(spark, data_dir):
    assert_same_rows(
        ingestion.extract_records(spark, data_dir), brute_force.page_records(data_dir)
    )


def test_extract_list_links(spark, data_dir):
    expected = [
        (page["page_id"], row_pos, *row)
        for page in read_rows(data_dir, "pages")
        for row_pos, row in enumerate(
            brute_force.extract_page_rows(page["html"], LINK_LIST_LAYOUT)
        )
    ]
    assert_same_rows(ingestion.extract_list_links(spark, data_dir), expected)


def test_crawl_health(spark, data_dir):
    pages = {
        (page["run_id"], page["page_no"]): page["html"]
        for page in read_rows(data_dir, "listing_pages")
    }
    expected = []
    for run_id in {run_id for run_id, _ in pages}:
        counts = Counter()
        for page_no in range(1, 21):
            html = pages.get((run_id, page_no))
            rows = brute_force.extract_page_rows(html)
            num_complete_rows = sum(
                None not in (row[0], row[1], row[3], row[4]) for row in rows
            )
            page_status = (
                "good"
                if num_complete_rows
                else "drifted" if rows else "rowless" if html else "blank"
            )
            counts.update(
                {
                    page_status if (run_id, page_no) in pages else "missing": 1,
                    "complete": num_complete_rows,
                }
            )
        metric_names = ("missing", "blank", "rowless", "drifted", "good", "complete")
        expected.append(
            (run_id, *(counts[name] for name in metric_names), counts["good"] == 20)
        )
    assert_same_rows(audits.crawl_health(spark, data_dir), expected)
