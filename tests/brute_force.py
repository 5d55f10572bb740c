"""Brute-force reference implementations for verifying the Spark jobs that cannot be expressed in SQL."""

import re
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cache
from html.parser import HTMLParser
from itertools import groupby

from buzzledger.operators.markup import VOID_ELEMENTS
from buzzledger.profiles import BOARD_LAYOUT, INCREMENTAL, Field, Layout
from tests.helpers import read_rows


@dataclass(eq=False)
class Element:
    name: str
    attributes: dict
    parent: "Element | None"
    children: list = field(default_factory=list)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def text(self) -> str:
        return "".join(
            child.strip() if isinstance(child, str) else child.text()
            for child in self.children
        )

    def matches(self, selector_parts: list[str]) -> bool:
        name, *classes = selector_parts[-1].split(".")
        if name not in ("", self.name) or not set(classes) <= set(
            self.attributes.get("class", "").split()
        ):
            return False
        ancestor = self.parent
        while (
            len(selector_parts) > 1
            and ancestor
            and not ancestor.matches(selector_parts[:-1])
        ):
            ancestor = ancestor.parent
        return len(selector_parts) == 1 or ancestor is not None


class TreeBuilder(HTMLParser):
    """Build a full element tree using the standard library's HTML parser."""

    def __init__(self):
        super().__init__()
        self.root = self.current = Element("#root", {}, None)

    def handle_starttag(self, tag, attrs):
        element = Element(tag, {key: value or "" for key, value in attrs}, self.current)
        self.current.children.append(element)
        if tag not in VOID_ELEMENTS:
            self.current = element

    def handle_endtag(self, tag):
        element = self.current
        while element and element.name != tag:
            element = element.parent
        if element:
            self.current = element.parent

    def handle_data(self, data):
        if self.current.name not in ("script", "style"):
            self.current.children.append(data)


def parse_html_tree(html: str | None) -> Element:
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def extract_page_rows(html: str | None, layout: Layout = BOARD_LAYOUT) -> list[tuple]:
    def extract_field(row: Element, field_spec: Field):
        selectors = map(str.split, (field_spec.selector, *field_spec.fallbacks))
        match = next(
            (
                node
                for selector in selectors
                for node in row.descendants()
                if node.matches(selector)
            ),
            None,
        )
        return match and (
            match.attributes.get(field_spec.attribute)
            if field_spec.attribute
            else match.text()
        )

    rows = [
        element
        for element in parse_html_tree(html).descendants()
        if element.matches(layout.row.split())
    ]
    return [
        tuple(extract_field(row, field_spec) for field_spec in layout.fields)
        for row in rows
    ]


@cache
def page_records(data_dir: str, layout: Layout = BOARD_LAYOUT) -> list[tuple]:
    pages = {
        (page["run_id"], page["page_no"]): page["html"]
        for page in read_rows(data_dir, "listing_pages")
    }
    return [
        (*key, row_pos, *row)
        for key, html in pages.items()
        for row_pos, row in enumerate(extract_page_rows(html, layout))
    ]


def read_page_uploads(data_dir: str) -> dict[tuple, set]:
    """Return the (modified_at, path, text) uploads of each in-range page, keyed by (run_id, page_no)."""
    uploads: dict[tuple, set] = {}
    for file in read_rows(data_dir, "page_files"):
        match = re.fullmatch(r"([0-9]{1,18})/page-([0-9]{1,18})\.html", file["path"])
        if match and 1 <= int(match[2]) <= 20:
            upload = (
                file["modified_at"],
                file["path"],
                file["content"].decode(errors="replace"),
            )
            uploads.setdefault((int(match[1]), int(match[2])), set()).add(upload)
    return uploads


def rules(data_dir: str, profile: str | None = None) -> list[tuple]:
    """Return a profile's brand aliases, or the sentiment terms if no profile is given, in priority order."""
    rows = read_rows(data_dir, "brand_aliases" if profile else "sentiment_terms")
    return sorted(
        (row["priority"], row["label"], row["keyword"])
        for row in rows
        if row.get("profile") == profile
    )


def label(
    text: str, ordered_rules: list[tuple], default: str | None = None
) -> str | None:
    return next(
        (name for _, name, keyword in ordered_rules if keyword in text), default
    )


def integer(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def words(title: str) -> list[str]:
    return [
        "".join(chars)
        for is_word, chars in groupby(title, lambda c: c.isalpha() or c.isdecimal())
        if is_word
    ]


def read_initial_ledger(data_dir: str) -> set[str]:
    return {row["line"].strip() for row in read_rows(data_dir, "seen_lines")} - {""}


def process_runs_sequentially(
    listing_records: list[tuple], data_dir: str, profile: str, ledger: set[str] | None
) -> tuple[list, list]:
    """Return the mentions and the positions of rejected records, updating ``ledger`` in place after each run."""
    brand_rules = rules(data_dir, profile)
    sentiment_rules = rules(data_dir)
    mentions, rejects = [], []
    for _, run_records in groupby(
        sorted(listing_records, key=lambda row: row[:3]), key=lambda row: row[0]
    ):
        reported_ids = set()
        for (
            *position,
            post_no,
            title,
            href,
            posted,
            views_text,
            replies_text,
        ) in run_records:
            if (
                not 1 <= position[1] <= 20
                or None in (post_no, title, posted, views_text)
                or post_no in (ledger or ())
            ):
                continue
            views = integer(views_text.replace(",", "").strip())
            replies = 0 if replies_text is None else integer(replies_text)
            if None in (href, views, replies):
                rejects.append(tuple(position))
            elif brand := label(title, brand_rules):
                link = INCREMENTAL.base_url + href
                sentiment = label(title, sentiment_rules, "중립")
                mentions.append(
                    (
                        *position,
                        brand,
                        post_no,
                        title,
                        link,
                        posted,
                        views,
                        replies,
                        sentiment,
                    )
                )
                reported_ids.add(post_no)
        if ledger is not None:
            ledger |= reported_ids - {""}
    return mentions, rejects


def process_runs_by_deadline(data_dir: str) -> tuple[list, list, list, set]:
    """Process runs in deadline order and return the journal, mentions, late pages and final ledger."""
    runs: dict[int, dict] = {}
    for row in read_rows(data_dir, "listing_pages"):
        if 1 <= row["page_no"] <= 20:
            runs.setdefault(row["run_id"], {})[row["run_id"], row["page_no"]] = row[
                "stored_at"
            ]
    ledger = read_initial_ledger(data_dir)
    journal = []
    all_mentions = []
    all_late_pages = []
    deadlines = (
        (min(pages.values()) + timedelta(hours=1), run_id)
        for run_id, pages in runs.items()
    )
    for closed_at, run_id in sorted(deadlines):
        late_pages = [
            key for key, stored_at in runs[run_id].items() if stored_at > closed_at
        ]
        records = [
            row
            for row in page_records(data_dir)
            if row[0] == run_id and row[:2] not in late_pages
        ]
        mentions, rejects = process_runs_sequentially(
            records, data_dir, "incremental", set(ledger)
        )
        mentions = [] if rejects else mentions
        ledger |= {mention[4] for mention in mentions} - {""}
        outcome = (
            "failed" if rejects else "ok",
            len(rejects),
            len(mentions),
            len(ledger),
        )
        journal.append(
            (
                run_id,
                closed_at,
                len(runs[run_id]) - len(late_pages),
                len(late_pages),
                *outcome,
            )
        )
        all_mentions = all_mentions + mentions
        all_late_pages = all_late_pages + late_pages
    return journal, all_mentions, all_late_pages, ledger


def parse_csv_records(content: str) -> list[list[str]]:
    """Parse CSV text one character at a time."""
    text = content.removeprefix("\N{BYTE ORDER MARK}")
    records = []
    pos = 0
    while pos < len(text):
        fields = [""]
        in_quotes = False
        record_start = pos
        field_start = pos
        while pos < len(text) and (
            in_quotes or not text.startswith(("\n", "\r\n"), pos)
        ):
            if in_quotes and text.startswith('""', pos):
                fields[-1] += '"'
                pos += 1
            elif text[pos] == '"' and (in_quotes or pos == field_start):
                in_quotes = not in_quotes
            elif text[pos] == "," and not in_quotes:
                fields.append("")
                field_start = pos + 1
            else:
                fields[-1] += text[pos]
            pos += 1
        if pos > record_start:
            records.append(fields)
        pos += 2 if text.startswith("\r\n", pos) else 1
    return records


def parse_archive_records(files: list[dict]) -> list[tuple]:
    rows = []
    for file in files:
        try:
            file_date = date(
                *map(
                    int,
                    re.search(r"_(\d{4})(\d\d)(\d\d)\.csv\Z", file["path"]).groups(),
                )
            )
        except (AttributeError, ValueError):
            file_date = None
        for record_no, fields in enumerate(parse_csv_records(file["content"])[1:], 1):
            fields[5:7] = map(integer, fields[5:7])
            is_valid = len(fields) == 8 and None not in fields
            rows.append(
                (
                    file["path"],
                    record_no,
                    file_date,
                    is_valid,
                    *(fields if is_valid else [None] * 8),
                )
            )
    return rows
