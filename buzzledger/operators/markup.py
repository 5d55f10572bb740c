"""Parse the rows of one HTML page in a single pass. This is the per-page helper of the extraction job.

Malformed HTML is parsed leniently. Comments, scripts and styles are skipped. An end tag closes all elements up to the
nearest open element of the same name, and is ignored if there is none. Unclosed elements end at the end of the page.

Sites repeat the same tag structure with different text and links, so a recurring fragment (from the end of one row to
the end of the next) is compiled into a cached regex. Anything else falls back to tag-by-tag parsing, with the same result.
"""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import lru_cache

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Compiling a pattern costs as much as parsing a few pages, and each one adds a match attempt for fragments it misses.
REPEATS_FOR_PATTERN = 3
MAX_PATTERNS = 256
MAX_PATTERN_TAGS = 2000

_TAG_REST = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)[^>=]*+)*+"""
_MARKUP = re.compile(
    rf"""<(
        /[a-zA-Z]{_TAG_REST}>?
      | [sS](?i:cript(?=[\s/>]){_TAG_REST}(?<!/)>(?:[^<]++|<(?!/script[\s/>]))*+)
      | [sS](?i:tyle(?=[\s/>]){_TAG_REST}(?<!/)>(?:[^<]++|<(?!/style[\s/>]))*+)
      | [a-zA-Z]{_TAG_REST}>?
      | !--(?:[^-]++|-(?!->))*+(?:-->)?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.VERBOSE,
)
_TAG_NAME = re.compile(r"(/?)([a-zA-Z][^\s/>]*)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""", re.ASCII
)
_LONG_NUMBER_ENTITY = re.compile(r"&#([0-9]{9,})")
# Where these tags end depends on neither the following input nor their attribute values, given the same quoting style.
_VALUE_FORMS = (r'[^"]*+', r"[^']*+", r"""[^\s>"'][^\s>]*+(?<!/)""")
_REGULAR_TAG = re.compile(
    r"""/?[a-zA-Z][\w-]*+(?:\s++[\w:-]++(?:=(?:"{}"|'{}'|{}))?+)*+\s*+/?>""".format(
        *_VALUE_FORMS
    ),
    re.ASCII,
)
_NON_CONTENT_START = re.compile(r"!|(?i:script|style)[\s/>]", re.ASCII)
_NON_CONTENT_MARKUP = f"(?=<(?:{_NON_CONTENT_START.pattern}))(?x:{_MARKUP.pattern.replace('(', '(?>', 1)})"
_SELECTOR_STEP = re.compile(r"(?:[a-zA-Z][\w-]*)?(?:\.[\w-]+)*")


def decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python rejects integer strings with thousands of digits. Eight digits already exceed the largest code point.
    return html.unescape(
        _LONG_NUMBER_ENTITY.sub(lambda entity: "&#0" + entity[1].lstrip("0")[:8], text)
    )


def parse_selector(selector: str) -> list[tuple[str, set[str]]]:
    """Parse a CSS descendant selector into the tag name (or '') and required classes of each step."""
    steps = selector.split()
    if not steps or not all(map(_SELECTOR_STEP.fullmatch, steps)):
        raise ValueError(
            f"Unsupported selector {selector!r}: use tag, .class or tag.class, separated by spaces"
        )
    return [
        (name.lower(), set(classes))
        for name, *classes in (step.split(".") for step in steps)
    ]


def row_reader(
    row_selector: str, fields: Sequence[tuple], cell_tag: str | None = None
) -> Callable[[str], list[tuple]]:
    """Build a page parser that returns a tuple per row, with a value per (selector, attribute, *fallbacks) in ``fields``.

    If ``cell_tag`` is set, an extra last value lists (class, text) pairs for the row's elements with that tag,
    taking the text from the first element of each class.
    """
    # Each selector has a slot in the row that stores its first match. Fallback slots come after the field slots.
    fallbacks = [
        (field, selector)
        for field, (_, _, *selectors) in enumerate(fields)
        for selector in selectors
    ]
    selectors = [field[0] for field in fields] + [selector for _, selector in fallbacks]
    # Each selector step gets one bit in a bitmask. A step is active inside an element that matched the previous step.
    steps, first_step_mask, last_step_bits = [], 0, []
    for selector in [row_selector, *selectors, *([cell_tag] if cell_tag else [])]:
        first_step_mask |= 1 << len(steps)
        steps += parse_selector(selector)
        last_step_bits.append(1 << (len(steps) - 1))
    row_bit = last_step_bits[0]
    cell_bit = last_step_bits.pop() if cell_tag else 0
    row_or_cell_mask = row_bit | cell_bit
    field_slots = range(len(fields))
    field_attributes = [field[1] and field[1].lower() for field in fields]

    @lru_cache(maxsize=4096)
    def match_steps(name: str, class_text: str) -> int:
        classes = set(class_text.split())
        return sum(
            1 << i
            for i, (tag, required) in enumerate(steps)
            if tag in ("", name) and required <= classes
        )

    @lru_cache(maxsize=4096)
    def parse_tag(markup: str) -> tuple[str | None, dict | None, int, bool]:
        """Return the name, attributes (None unless a start tag), matched-step mask, and whether it closes an element."""
        tag = _TAG_NAME.match(markup)
        name = tag and tag[2].lower()
        if not tag or name in ("script", "style") or markup[-1] != ">":
            return None, None, 0, False
        if tag[1]:
            return name, None, 0, True
        matches = _ATTRIBUTE.findall(markup, tag.end())
        attributes = {
            key.lower(): decode_entities(double or single or bare)
            for key, double, single, bare in matches
        }
        is_closing = name in VOID_ELEMENTS or (
            markup[-2] == "/" and not (matches and matches[-1][3].endswith("/"))
        )
        return (
            name,
            attributes,
            match_steps(name, attributes.get("class", "")),
            is_closing,
        )

    @lru_cache(maxsize=4096)
    def get_matched_slots(matched_mask: int) -> list[int]:
        return [
            slot for slot, bit in enumerate(last_step_bits[1:]) if matched_mask & bit
        ]

    # A context is the active-step mask plus the open elements outside any row. A pattern is only valid in its own context.
    root_context = (first_step_mask, ())
    pattern_cache = defaultdict(list)
    fragment_counts = Counter()

    def parse_page(page: str) -> list[tuple]:
        rows = []
        offset = 0
        context = root_context
        candidates = pattern_cache[root_context]
        while offset < len(page):
            for i, pattern in enumerate(candidates):
                if match := pattern[0](page, offset):
                    break
            else:
                return rows + parse_tag_by_tag(page[offset:], context)
            # Move the matching pattern up one position so that frequent patterns are tried first.
            if i:
                candidates[i - 1], candidates[i] = pattern, candidates[i - 1]
            _, extract_rows, context, candidates = pattern
            rows += extract_rows(match)
            offset = match.end()
        return rows

    def track_fragment(
        tokens: list[str],
        row_specs: list[list[tuple]],
        context: tuple,
        next_context: tuple | None,
    ) -> None:
        """Count a fragment and cache its pattern once it recurs. ``next_context`` is None if the fragment ends the page."""
        if (
            len(tokens) // 2 + len(context[1]) > MAX_PATTERN_TAGS
            or sum(map(len, pattern_cache.values())) >= MAX_PATTERNS
        ):
            return
        if len(fragment_counts) > 4 * MAX_PATTERNS:
            fragment_counts.clear()
        if pattern := _build_fragment_pattern(tokens, row_specs):
            regex = pattern[0] + ("" if next_context else r"[^<]*+\Z")
            extract_rows = pattern[1]
            fragment_counts[context, regex] += 1
            if fragment_counts[context, regex] == REPEATS_FOR_PATTERN:
                pattern_cache[context].append(
                    (
                        re.compile(regex, re.ASCII).match,
                        extract_rows,
                        next_context,
                        pattern_cache[next_context],
                    )
                )

    def parse_tag_by_tag(remaining_html: str, context: tuple) -> list[tuple]:
        tokens = _MARKUP.split(remaining_html)
        tags = list(map(parse_tag, tokens[1::2]))
        texts = tokens[2::2]
        # An element is identified by the index of its start tag. Its text nodes run up to the tag that closes it.
        rows = []
        open_rows = []
        stack = [(name, -1, active_mask, 0) for name, active_mask in context[1]]
        end_indexes = {}
        active_mask, open_counts, first_fragment = (
            context[0],
            defaultdict(int, Counter(name for name, _ in context[1])),
            None,
        )
        tag_iter = enumerate(tags)
        last_index = len(tags) - 1
        for i, (name, attributes, matched_mask, is_closing) in tag_iter:
            if attributes is not None:
                matched_mask &= active_mask
                # Fast path: most elements contain only text and are closed by the next tag, so they skip the stack.
                if (
                    i < last_index
                    and not is_closing
                    and not matched_mask & row_or_cell_mask
                ):
                    next_tag = tags[i + 1]
                    if next_tag[1] is None and next_tag[0] == name:
                        if matched_mask and open_rows:
                            end_indexes[i] = i + 1
                            for slot in get_matched_slots(matched_mask):
                                _fill_empty_slots(open_rows, slot, i)
                        next(tag_iter)
                        continue
                stack.append((name, i, active_mask, matched_mask))
                open_counts[name] += 1
                if matched_mask:
                    active_mask |= matched_mask << 1
                    for slot in get_matched_slots(matched_mask):
                        _fill_empty_slots(open_rows, slot, i)
                    if matched_mask & cell_bit:
                        for class_name in attributes.get("class", "").split():
                            _fill_empty_slots(open_rows, class_name, i)
                    if matched_mask & row_bit:
                        rows.append({})
                        open_rows.append(rows[-1])
            while is_closing and open_counts[name]:
                closed_name, start, active_mask, matched_mask = stack.pop()
                open_counts[closed_name] -= 1
                end_indexes[start] = i
                if matched_mask & row_bit:
                    open_rows.pop()
                is_closing = closed_name != name
            if not first_fragment and rows and not open_rows:
                first_fragment = (
                    i + 1,
                    len(rows),
                    (active_mask, tuple((element[0], element[2]) for element in stack)),
                )

        def extract_value(start: int | None, attribute: str | None) -> str | None:
            if start is None:
                return None
            if attribute:
                return tags[start][1].get(attribute)
            end = end_indexes.get(start)
            if end == start + 1 and "&" not in texts[start]:
                return texts[start].strip()
            return "".join(
                [decode_entities(text).strip() for text in texts[start:end] if text]
            )

        def extract_row(row: dict) -> tuple:
            for slot, (field, _) in enumerate(fallbacks, len(fields)):
                if slot in row:
                    row.setdefault(field, row[slot])
            values = tuple(
                map(extract_value, map(row.get, field_slots), field_attributes)
            )
            if cell_tag:
                return (
                    *values,
                    [
                        (slot, extract_value(start, None))
                        for slot, start in row.items()
                        if isinstance(slot, str)
                    ],
                )
            return values

        parsed_rows = list(map(extract_row, rows))
        # Patterns cannot capture classes, or the text of a row that is truncated by the end of the page.
        if (
            not cell_tag
            and "class" not in field_attributes
            and (first_fragment or not rows)
        ):
            tag_count, row_count, next_context = first_fragment or (
                len(tags),
                len(rows),
                None,
            )
            start_indexes = [map(row.get, field_slots) for row in rows[:row_count]]
            row_specs = [
                [
                    (start, end_indexes.get(start), name)
                    for start, name in zip(row, field_attributes)
                ]
                for row in start_indexes
            ]
            track_fragment(tokens[: 2 * tag_count], row_specs, context, next_context)
        return parsed_rows

    return parse_page


def _build_fragment_pattern(
    tokens: list[str], row_specs: list[list[tuple]]
) -> tuple[str, Callable] | None:
    """Build a regex for fragments with this tag structure, and a function that extracts rows from its match.

    Each row spec lists, per field, the indexes of the element's start and end tags and the attribute to extract.
    Returns None for irregular markup.
    """
    tag_patterns = list(map(_build_tag_pattern, tokens[1::2]))
    if None in tag_patterns or "<" in "".join(tokens[::2]):
        return None

    def get_capture_keys(
        start: int | None, end: int, attribute: str | None
    ) -> list[tuple] | None:
        if start is None or (attribute and attribute not in tag_patterns[start][1]):
            return None
        return (
            [(start, attribute)]
            if attribute
            else [(i, None) for i in range(start + 1, end + 1)]
        )

    row_specs = [[get_capture_keys(*cell) for cell in row] for row in row_specs]
    capture_keys = {key for row in row_specs for cell in row for key in cell or ()}
    groups = {}
    parts = []
    for i, (tag_parts, value_indexes) in enumerate(tag_patterns):
        attribute_names = {index: name for name, index in value_indexes.items()}
        for name, part in [
            (None, "[^<]*+"),
            *(
                (attribute_names.get(index, ""), part)
                for index, part in enumerate(tag_parts)
            ),
        ]:
            if (i, name) in capture_keys:
                groups[i, name], part = len(groups), f"({part})"
            parts.append(part)

    # Cell layout: the capture groups, then None for missing values, then the texts concatenated from multiple groups.
    strip_chars = ["" if name else None for _, name in groups]
    concat_groups = []

    def assign_cell_index(cell: list[tuple] | None) -> int:
        if cell is None or len(cell) == 1:
            return groups[cell[0]] if cell else len(groups)
        concat_groups.append([groups[key] for key in cell])
        return len(groups) + len(concat_groups)

    cell_indexes = [list(map(assign_cell_index, row)) for row in row_specs]

    def extract_rows(match: re.Match) -> list[tuple]:
        texts = (
            map(decode_entities, match.groups()) if "&" in match[0] else match.groups()
        )
        cells = [*map(str.strip, texts, strip_chars), None]
        for group_indexes in concat_groups:
            cells.append("".join([cells[index] for index in group_indexes]))
        return [tuple([cells[index] for index in row]) for row in cell_indexes]

    return "".join(parts), extract_rows


def _build_tag_pattern(markup: str) -> tuple[list[str], dict[str, int]] | None:
    """Return regex parts matching this tag with the same classes but any other values, and each value's part index."""
    if _NON_CONTENT_START.match(markup):
        return [_NON_CONTENT_MARKUP], {}
    if not _REGULAR_TAG.fullmatch(markup):
        return None
    parts, value_indexes, offset = ["<"], {}, 0
    for match in _ATTRIBUTE.finditer(markup, _TAG_NAME.match(markup).end()):
        name = match[1].lower()
        value_group = match.lastindex
        if name != "class":
            start, end = (
                match.span(value_group)
                if value_group > 1
                else (match.end(), match.end())
            )
            parts += [
                re.escape(markup[offset:start]),
                ("", *_VALUE_FORMS)[value_group - 1],
            ]
            value_indexes[name], offset = len(parts) - 1, end
    return [*parts, re.escape(markup[offset:])], value_indexes


def _fill_empty_slots(
    open_rows: list[dict], slot: int | str, element_index: int
) -> None:
    """Assign the element to the slot in every enclosing row that has no match for it yet."""
    for row in reversed(open_rows):
        if slot in row:
            return
        row[slot] = element_index
