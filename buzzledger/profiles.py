"""Site-specific monitor settings: page layout, base URL, UTC offset and report template."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

POSITIVE = "긍정"
NEGATIVE = "부정"
NEUTRAL = "중립"
# A Spark row must stay under 2 GiB, and a report section stores its rows in two cells.
MAX_CELL_BYTES = 1000 << 20


@dataclass(frozen=True)
class Field:
    """A column extracted from the text or an attribute of the first element in a row that matches ``selector``.

    If nothing matches, the ``fallbacks`` are tried in order. An element that is empty or lacks the attribute still
    counts as a match.
    """

    name: str
    selector: str
    attribute: str | None = None
    fallbacks: tuple[str, ...] = ()


@dataclass(frozen=True)
class Layout:
    """Selectors for a page's records. Each is a CSS descendant chain of ``tag``, ``.class`` or ``tag.class``."""

    row: str
    fields: tuple[Field, ...]

    def with_fallbacks(self, fallbacks: Mapping[str, Sequence[str]]) -> "Layout":
        """Return a copy of the layout with fallback selectors appended to the named fields."""
        fields = {field.name: field for field in self.fields}
        for name, selectors in fallbacks.items():
            if name not in fields:
                raise ValueError(
                    f"The layout has no field {name!r}: use one of {', '.join(fields)}"
                )
            new_selectors = (
                (selectors,) if isinstance(selectors, str) else tuple(selectors)
            )
            fields[name] = replace(
                fields[name], fallbacks=fields[name].fallbacks + new_selectors
            )
        return replace(self, fields=tuple(fields.values()))


# Selectors for the cells of a forum board's listing table.
BOARD_LAYOUT = Layout(
    row="tr",
    fields=(
        Field("post_no", "td.no"),
        Field("title", ".title a"),
        Field("href", ".title a", attribute="href"),
        Field("posted_text", "td.time"),
        Field("views_text", "td.m_no"),
        Field("replies_text", "a.replyNum"),
    ),
)

# Alternative class names that the forum has used for its time and view count cells.
FALLBACK_SELECTORS = {"posted_text": ("td.date",), "views_text": ("td.hits",)}

LINK_LIST_LAYOUT = Layout(
    row="li", fields=(Field("link_text", "a"), Field("href", "a", attribute="href"))
)


@dataclass(frozen=True)
class ReportTemplate:
    """Report text and styling. ``subject`` and ``header`` accept ``{report_date}`` and ``{as_of}`` placeholders."""

    subject: str = "브랜드 언급 현황 {report_date}"
    header: str = (
        "<h2>브랜드 언급 현황</h2><p>{as_of}</p><p>여러 브랜드가 나온 글은 우선순위가 높은 쪽에만 실립니다.</p>"
    )
    table_start: str = (
        '<table border="1" style="border-collapse:collapse;font-family:sans-serif">'
    )
    no_mentions: str = "<p>이번에 크롤링된 게시글이 없습니다.</p>"


@dataclass(frozen=True)
class Profile:
    """Configuration for one monitor.

    ``aliases`` selects the profile's rows in the ``brand_aliases`` table. With ``strict``, a malformed record fails its
    whole run. Each run produces one report, split into parts of ``rows_per_mail`` rows if set. An unsplit report that
    exceeds ``max_report_bytes`` (e.g. a mail server's limit) is listed as too large instead of being written.
    """

    aliases: str
    as_of_suffix: str
    first_page: int = 1
    last_page: int = 20
    base_url: str = "https://forum.example.com"
    utc_offset_hours: int = 9
    strict: bool = False
    rows_per_mail: int | None = None
    max_report_bytes: int = MAX_CELL_BYTES
    layout: Layout = BOARD_LAYOUT
    template: ReportTemplate = ReportTemplate()

    def __post_init__(self) -> None:
        if self.first_page > self.last_page:
            raise ValueError(
                f"The page range {self.first_page}-{self.last_page} is empty"
            )
        if not 0 < self.max_report_bytes <= MAX_CELL_BYTES:
            raise ValueError(
                f"The limit for a report must lie between 1 and {MAX_CELL_BYTES} bytes"
            )

    @property
    def pages(self) -> range:
        return range(self.first_page, self.last_page + 1)


INCREMENTAL = Profile(aliases="incremental", as_of_suffix="KST 기준")
SNAPSHOT = Profile(aliases="snapshot", as_of_suffix="기준")
MARKET = Profile(aliases="market", as_of_suffix="KST 기준")

PROFILES = {profile.aliases: profile for profile in (INCREMENTAL, SNAPSHOT, MARKET)}
