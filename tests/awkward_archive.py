"""A small synthetic archive made up mostly of edge cases, including malformed HTML and invalid bytes."""

import random
import unicodedata
from datetime import datetime, timedelta
from html import escape

BRAND_ALIASES = [
    (1, "가람", "가람"),
    (1, "가람", "가 람"),
    (1, "가나", "가람솔"),
    (2, "누리", "누리"),
    (2, "누리", "NURI"),
    (2, "누리", "NURI"),
    (3, 'A&B, "<i>"', "a.b"),
    (3, 'A&B, "<i>"', "100%_'\\${x}"),
    (4, "다솜", "솜"),
    (5, "누리", "다누리"),
    (6, "누리", "누리"),
    (7, "숨은", "숨은것"),
    (8, "없음", "\N{ZERO WIDTH SPACE}\N{IDEOGRAPHIC SPACE}"),
]
SENTIMENT_TERMS = [
    (1, "긍정", "추천"),
    (1, "긍정", "좋좋"),
    (1, "긍정", "추천"),
    (2, "부정", "비추천"),
    (2, "부정", "별로"),
]
SENTIMENT_TERMS += [(2, "부정", "안좋좋"), (2, "부정", "싫"), (3, "의문", "글쎄")]
TITLE_WORDS = [keyword for *_, keyword in BRAND_ALIASES + SENTIMENT_TERMS] + [
    "가람",
    "별로",
    "싫",
] * 4
TITLE_WORDS += [
    "틴트",
    "쿠션",
    "향수",
    "솜사탕",
    "안좋좋좋",
    "nuri",
    "ＮＵＲＩ",
    "NUR1",
    "숨은갓",
    "숨은",
    "axb",
    "누 리",
    "옛말",
    "💄",
    "7",
]
TITLE_WORDS += [
    '"',
    ",",
    "<b>",
    "&amp;",
    "\n",
    "\r\n",
    "\r",
    "\\",
    "#",
    unicodedata.normalize("NFD", "가람"),
    "𠀀𠀁𠀂",
    "𠀀𠀃𠀂",
]
EDGE_CASE_IDS = [
    "",
    "",
    "알림",
    "알림",
    "공지",
    "행사",
    " 12",
    "12\n",
    "1\n2",
    "007",
    "7",
    "-3",
    "１２",
    "9" * 19,
    "9" * 45,
    None,
]
EDGE_CASE_COUNTS = [
    "",
    "1.2만",
    "[3]",
    "1,024",
    "+5",
    "-7",
    "1_0",
    "１",
    "1.0",
    "9" * 19,
    "\N{NO-BREAK SPACE}8\x1f",
]
EDGE_CASE_COUNTS += ["3\n", None, "9007199254740993", "0" * 25 + "4"]
DISPLAYED_TIMES = [
    "00:00",
    "12:59",
    "13:00",
    "23:59",
    "24:00",
    "12.31",
    "01.01",
    "02.29",
    "13.01",
    "24.02.29",
    "23.02.29",
]
DISPLAYED_TIMES += ["9:05", " 12:00", "12:00\n", "00.00", "", None]
LEDGER_LINES = [
    "",
    " ",
    "101",
    "101",
    "\t103\N{IDEOGRAPHIC SPACE}",
    "공지",
    "007",
    "+5",
    "2" * 13,
]


def generate_tables(seed: int = 5) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    runs = _generate_runs(rng)
    records = _generate_records(rng, runs)
    return {
        "crawl_runs": [run for i, run in enumerate(runs) if i % 9 != 4]
        + _build_empty_runs(),
        "listing_records": records,
        "listing_pages": _generate_pages(rng, records),
        "page_files": _generate_page_files(rng),
        "seen_lines": [(line,) for line in LEDGER_LINES],
        "export_files": _build_export_files(),
        "title_reviews": [
            (
                i,
                rng.choice([_generate_title(rng)] * 9 + [None]),
                rng.choice(["가람", "누리", "none", None]),
            )
            + (rng.choice(["긍정", "부정", "중립", "?", None]), i % 4 == 0)
            for i in range(120)
        ],
        "brand_aliases": [("incremental", *rule) for rule in BRAND_ALIASES]
        + [("snapshot", *rule) for rule in [*BRAND_ALIASES[1:], (9, "숨은", "옛말")]]
        + [
            ("market", *rule)
            for rule in [*BRAND_ALIASES, (9, "틴트", "틴트"), (9, "한자", "𠀀𠀁𠀂")]
        ],
        "sentiment_terms": SENTIMENT_TERMS,
        "brand_display": [("누리", 1), ("가람", 2), ('A&B, "<i>"', 2), ("숨은", -1)],
        "pages": [
            (
                1,
                "u",
                '<ul><LI><A HREF=" /a?x=1&amp;y ">a <b>b</b></A><li>bare<ul><li><a>in</a></ul><li><a href></a>',
            ),
            (2, "u", None),
            (3, None, "<script>'<li>'</script><!-- <li> -->"),
        ],
    }


def _generate_runs(rng: random.Random) -> list[tuple]:
    run_ts, runs = datetime(2024, 12, 21, 4, 0), []
    for i in range(44):
        run_ts += timedelta(
            hours=rng.choice([0, 1, 11, 12, 12, 24, 36]),
            microseconds=rng.choice([0] * 5 + [1]),
        )
        runs.append((i * i * 7 - 10, run_ts, rng.choice(["a", "a", "A "])))
    return runs


def _build_empty_runs() -> list[tuple]:
    # Adding nine hours puts the second timestamp in New York's daylight saving time gap.
    return [
        (20_000, datetime(2025, 2, 1, 14, 59, 59, 999_999), "a"),
        (20_001, datetime(2025, 3, 8, 17, 30), "z"),
    ]


def _generate_title(rng: random.Random) -> str:
    return rng.choice([" ", " ", " ", ""]).join(
        rng.choices(TITLE_WORDS, k=rng.choice([0, 1, 2, 3, 3, 4, 5, 25]))
    )


def _generate_records(rng: random.Random, runs: list[tuple]) -> list[tuple]:
    def sample_or_default(edge_cases: list, default, probability: float):
        return rng.choice(edge_cases) if rng.random() < probability else default

    titles, records = {}, []
    for i, (run_id, run_ts, _) in enumerate(runs):
        for page_no in (
            [0, 21] if i == 7 else range(1, 21) if i in (10, 11) else [1, 2, 20, 21]
        ):
            stored_at = run_ts + timedelta(
                hours=1 if i == 10 else rng.choice([-1, 0, 1, 1, 48, 49, 200])
            )
            for row_pos in rng.sample([-1, 0, 1, 2, 3, 4, 70_000], rng.randint(1, 7)):
                post_no = sample_or_default(
                    EDGE_CASE_IDS + ["555"] * 8,
                    str(100 + 3 * i + rng.randrange(14)),
                    0.3,
                )
                title = titles[post_no] = sample_or_default(
                    [_generate_title(rng)],
                    titles.get(post_no) or _generate_title(rng),
                    0.25,
                )
                edge_case_hrefs = [
                    None,
                    "",
                    "?page=2",
                    "/shared#c",
                    f"/p/{100 + 3 * i}",
                    "http://x/?a&b",
                ]
                href = sample_or_default(edge_case_hrefs, f"/p/{post_no}?x", 0.1)
                views = sample_or_default(
                    EDGE_CASE_COUNTS,
                    f"{rng.choice([0, 5, 999, 1000, 20_000, 100_000]):,}",
                    0.05,
                )
                cells = (
                    post_no,
                    sample_or_default([None], title, 0.03),
                    href,
                    rng.choice(DISPLAYED_TIMES),
                    views,
                )
                replies = sample_or_default(
                    EDGE_CASE_COUNTS, rng.choice([None, "2"]), 0.04
                )
                records += [
                    (run_id, page_no, row_pos, *cells, replies, stored_at)
                ] * sample_or_default([2, 3], 1, 0.1)
    burst_run_id, burst_ts, _ = runs[30]
    records += [
        (
            burst_run_id,
            3,
            i,
            str(900 + i),
            "숨은것 별로",
            "/p",
            "12:00",
            "5",
            None,
            burst_ts,
        )
        for i in range(6)
    ]
    for run_id, run_ts, _ in runs[20:22]:
        sponsored_views = enumerate(["5", "5", "?"])
        records += [
            (run_id, 4, i, "", "가람 광고", "/ad", "12:00", views, None, run_ts)
            for i, views in sponsored_views
        ]
    rng.shuffle(records)
    return records


def _generate_pages(rng: random.Random, records: list[tuple]) -> list[tuple]:
    def render_cell(start_tag: str, text: str | None, end_tag: str) -> str:
        return "" if text is None else start_tag + escape(text) + end_tag

    noise = [
        "",
        "",
        "",
        "</span>",
        "<br>",
        "<!-- <tr> -->",
        "<table><tr><td><a href=in>x</a></table>",
        "<img alt='>'>",
    ]
    html_by_page: dict[tuple, str] = {}
    for (
        run_id,
        page_no,
        _,
        post_no,
        title,
        href,
        posted,
        views,
        replies,
        stored_at,
    ) in dict.fromkeys(records):
        link = "<a>" if href is None else f'<a href="{escape(href)}">'
        row = render_cell('<td class="no hot">', post_no, "</td>") + render_cell(
            f"<TD CLASS=title>{link}", title, "</a>"
        )
        row += (
            render_cell('<a class="replyNum">', replies, "</a>")
            + rng.choice(noise)
            + "</td>"
        )
        row += render_cell("<td class='time'>", posted, "</td>") + render_cell(
            '<td class="m_no"><b>', views, ""
        )
        html_by_page[run_id, page_no, stored_at] = (
            html_by_page.get((run_id, page_no, stored_at), "<table>")
            + f"<tr>{row}</tr>"
        )
    pages = [
        (
            run_id,
            page_no,
            "u",
            rng.choice([html] * 12 + [None, "", "<p>busy", html.replace("m_no", "x")]),
            stored_at,
        )
        for (run_id, page_no, stored_at), html in html_by_page.items()
    ]
    return pages + rng.sample(pages, 15)


def _generate_page_files(rng: random.Random) -> list[tuple]:
    fragments = [
        b"<p>",
        "가💄".encode(),
        b"\xef\xbb\xbf",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x92",
    ]
    fragments += [b"\xc0\xaf", b"\xff", b"\xef\xbf\xbd"]
    paths = [
        "1/page-1.html",
        "01/page-01.html",
        "1/page-20.html",
        "2/page-2.html",
        "2/page-3.html",
        "2/page-21.html",
    ]
    paths += [
        "2/page-0.html",
        "2/page-4.html.tmp",
        "x/2/page-5.html",
        "2/page-6.html\n",
        "9" * 19 + "/page-1.html",
    ]
    files = [
        (
            path,
            datetime(2025, 1, 1, hour),
            b"".join(rng.choices(fragments, k=rng.choice([0, 4, 9]))),
        )
        for path in paths
        for hour in (1, 2, 3)[rng.randrange(3) :]
    ]
    return files + files[:4]


def _build_export_files() -> list[tuple]:
    header = "\N{BYTE ORDER MARK}a,b,c,d,e,f,g,h\n"
    valid_row = "가람,101,t,l,12:00,1,2,중립"
    contents = {
        "a/m_20240229.csv": f'{header}{valid_row}\n{valid_row}\r\n\n\r\n,,"x,""y""\r\nz", l ,"",+1,-0,\n',
        "a/m_20230229.csv": f'{header}{valid_row},extra\n가람,9,t,l,p, 1,2,s\n가람,9,t,l,p,1,{"9" * 19},s\n""\n \n가람,1',
        "a/m_20241301.csv": f'\n{header}가람, 103,a"b,"c"d"e,p\rq,1,2,"open\n,to the end',
        "b/m_20240101.csv": f"{valid_row}\n누리,500,t,l,p,1,2,s\n\N{BYTE ORDER MARK}{valid_row}",
        "b/notes.csv": f"{header}누리,501,t,l,p,1,2,s\r",
        "b/m_20240102.csv": "\N{BYTE ORDER MARK}\n",
        "b/m_20240103.csv": "",
    }
    return list(contents.items())
