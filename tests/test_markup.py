"""Tests for the HTML parser's fast paths for plain elements and recurring tags. The malformed markup is synthetic."""

import random

import pytest

from buzzledger.operators import markup


def test_only_cells_with_entities_or_nested_tags_are_decoded(monkeypatch):
    decode_calls = []
    original_decode = markup.decode_entities
    monkeypatch.setattr(
        markup,
        "decode_entities",
        lambda text: decode_calls.append(text) or original_decode(text),
    )
    cells = [
        "<td> plain </td>",
        "<td></td>",
        "<td>a&amp;b</td>",
        "<td>c <b>d</b></td>",
        "<td/>after</td>",
        "</td>",
    ]
    page = (
        "<td>outside</td>" + "".join(f"<tr>{cell}</tr>" for cell in cells) + "<tr><td>"
    )
    rows = markup.row_reader("tr", [("td", None), ("td b", None)])(page)
    assert rows == [
        ("plain", None),
        ("", None),
        ("a&b", None),
        ("cd", "d"),
        ("", None),
        (None, None),
        ("", None),
    ]
    assert decode_calls == ["a&amp;b", "c ", "d"]


def test_pages_with_recurring_tags_skip_tokenization(monkeypatch):
    def build_page(number: int) -> str:
        row = f'<tr><td class=no> {number} </td><td><a href=" /{number}&amp;">a <b>&lt;{number}</b></a></td></tr>'
        return f"<script>'<tr>{number}'</script><table>{row}\n{row}<!-- {number} --></table>"

    read_rows = markup.row_reader(
        "table tr", [("td.no", None), ("a", None), ("a", "href"), ("i", None)]
    )
    for number in range(20):
        read_rows(build_page(number))
    monkeypatch.delattr(markup, "_MARKUP")
    assert read_rows(build_page(99)) == [("99", "a<99", " /99&", None)] * 2


@pytest.mark.parametrize("row", ["tr", "table tr", "a"])
def test_pattern_fast_path_matches_tokenizer(monkeypatch, row):
    templates = [
        *"<tr> <tr> </tr> </tr> <table> </table> <td>@</td> </td> <b>@ </b> </a> <br> <a/> @ <!--@--> <?@>".split(),
        *[
            "<td class=no>@",
            '<td class="@">',
            '<a href="@">@',
            "<A HREF='@' href=@>",
            "<a href=@ />",
            "<a href>@</a>",
        ],
        *[
            "<script>@</script>",
            "<style @>",
            '<a x="@" href=@>',
            "</a x='@'>",
            '<a href = "@">',
            "<tr/>",
        ],
    ]
    substitutions = [
        "",
        "no",
        " 글 ",
        "&amp;",
        "x",
        "y",
        "1",
        "&#32;",
        "/",
        ">",
        '"',
        "'",
        "<",
        "<b>",
        "-->",
        "a=b c",
    ]
    fields = [
        ("td.no", None, "td b"),
        ("a", None),
        ("a", "href"),
        ("td", None),
        ("br", None),
    ]
    rng = random.Random(6)
    for _ in range(150):
        parts = (
            "<table><tr>" + "".join(rng.choices(templates, k=10)) + "</tr>@"
        ).split("@")
        pages = [
            "".join(part + rng.choice(substitutions[: 4 + i]) for part in parts)
            for i in range(30)
        ]
        monkeypatch.setattr(markup, "REPEATS_FOR_PATTERN", 0)
        expected = list(map(markup.row_reader(row, fields), pages))
        monkeypatch.setattr(markup, "REPEATS_FOR_PATTERN", 1)
        assert list(map(markup.row_reader(row, fields), pages)) == expected
