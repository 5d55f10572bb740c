"""Detect credentials, using repository and owner counts to separate widely copied examples from likely live secrets.

Implemented entirely with built-in Spark expressions.
"""

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    countDistinct,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
    zip_with,
)

from buzzledger.llm.frames import (
    add_struct_fields,
    null_safe_key,
    pack_rows,
    unpack_rows,
    to_valid_utf8,
)
from buzzledger.operators.skew import fits_broadcast, lookup_join
from buzzledger.sources.tables import materialize


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one kind of secret.

    The value is capture group ``group``, which must end the match and have at least ``min_length`` characters.

    ``hints`` are prefilter regexes, ordered cheapest first and run on the text with a space prepended. All of them
    must match any text that contains such a value, and should match few others. Matches of a ``certain``
    (high-confidence) rule are always reported. Other matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    hints: tuple[str, ...]
    group: int = 0
    min_length: int = 0
    certain: bool = True


ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Matches a complete long token that alternates between uppercase, lowercase and digits, as random keys do.
OPAQUE_TOKEN_PATTERN = (
    r"(?<![A-Za-z0-9_+-])(?=[A-Za-z0-9_+-]{24})(?=[0-9]*+(?:[A-Za-z_+-]++[0-9]++){2})"
    r"(?=[A-Z0-9_+-]*+(?:[a-z][a-z0-9_+-]*+[A-Z][A-Z0-9_+-]*+){3})[A-Za-z0-9_+-]++"
)
URL_CREDENTIALS_PATTERN = r"://[^\s/:@]++:([^\s/@]{6,}+)(?=@)"
LONG_TOKEN_PATTERN = " [^ ]{24}"
RULES = (
    SecretRule(
        "assign",
        ASSIGNMENT_PATTERN,
        (r"""[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{6}""", ASSIGNMENT_PATTERN),
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", ("AKIA[A-Z0-9]{16}",)),
    SecretRule("hex", "[0-9a-f]{24,}", (LONG_TOKEN_PATTERN, "[0-9a-f]{24}")),
    SecretRule(
        "login",
        URL_CREDENTIALS_PATTERN,
        (URL_CREDENTIALS_PATTERN,),
        group=1,
        certain=False,
    ),
    SecretRule(
        "opaque",
        OPAQUE_TOKEN_PATTERN,
        (LONG_TOKEN_PATTERN, "[0-9]", OPAQUE_TOKEN_PATTERN),
        certain=False,
    ),
)
# Words that make up placeholder values, or values that only describe a secret.
PLACEHOLDER_WORDS = """
    your my the own here goes insert enter change replace me example sample dummy test fake placeholder redacted
    password passwd secret token api access key value string required optional missing invalid expired undefined
    unknown hidden omitted removed enabled disabled default
""".split()
# Matches an entire value: placeholder words, a template variable, one repeated character or an example access key.
PLACEHOLDER_PATTERN = (
    rf"(?i)\A(?:(?:(?:{'|'.join(PLACEHOLDER_WORDS)}|x{{3,}}+)[_.-]?+)++"
    r"|\$\{.*\}|\$(?-i:[A-Z_]++)|<.*>|\{.*\}|(.)\1*+|AKIA[A-Z0-9]*EXAMPLE|AKIAX++)\z"
)
# Matches a credential keyword near the end of the text that precedes a value.
KEY_CONTEXT_PATTERN = (
    r"(?i)(key|token|secret|passw|auth|bearer|credential|session)[^\n]{0,20}\z"
)
CONTEXT_CHARACTERS = 32
# Matches a long decimal number, or a hex string with the length of a common digest or commit id.
IDENTIFIER_PATTERN = (
    r"\A(?:[0-9]{24,}|[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64}|[0-9a-f]{128})\z"
)


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_repositories: int = 5,
    min_owners: int = 3,
) -> DataFrame:
    """Add ``secrets``, the findings in each full text, sorted by start offset and then by order in ``RULES``.

    Each finding has a ``kind``, the value's ``start`` and ``end`` (zero-based code points, end exclusive), the same
    offsets in bytes, ``match_start`` (the start of the full match, such as the name in an assignment), the number of
    distinct ``repositories`` and ``owners`` that contain the value across the corpus, and a ``verdict``:

    - ``example``: appears in at least ``min_repositories`` repositories and under at least ``min_owners`` owners.
    - ``placeholder``: does not meet those thresholds, but the entire value matches a placeholder pattern.
    - ``identifier``: looks like a digest or a number and never appears in a credential context in the corpus.
    - ``live``: belongs to few owners and looks like a real credential.

    Matches of one kind are leftmost and non-overlapping; different kinds may overlap. Assignments, access keys and
    long hex strings are reported regardless of verdict. URL passwords and opaque tokens are reported only if live.

    Null or empty text has no findings. Null counts as one repository and as one owner. Duplicate rows get the same
    findings and are counted once. Empty input yields no rows. Values are compared by SHA-256, and neither the values
    nor the texts are ever persisted.

    The texts are scanned once, then read again to join the findings back by key. That join shuffles them only if the
    findings are too large to broadcast. Distinct counts are aggregated in stages and hot values are salted, so a
    single value can appear in any fraction of the corpus.
    """
    packed_df = _pack_with_ownership(docs, text_col, repository_col, owner_col)
    matches_df = materialize(
        packed_df.filter(_has_candidate()).select(_search_rule_matches().alias("found"))
    )
    findings_df = _classify_candidates(matches_df, min_repositories, min_owners)
    keyed_df = packed_df.select("row", _repository_text_key())
    if fits_broadcast(findings_df):
        return _unpack_with_findings(
            keyed_df.join(broadcast(findings_df), "holding", "left")
        )
    return _unpack_with_findings(lookup_join(keyed_df, findings_df, "holding", "left"))


def list_secrets(
    docs: DataFrame,
    text_col: str = "text",
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_repositories: int = 5,
    min_owners: int = 3,
) -> DataFrame:
    """Return each row's repository, owner and ``secrets`` (see :func:`scan_secrets`), reading the texts only once."""
    packed_df = _pack_with_ownership(
        docs.select(repository_col, owner_col, text_col),
        text_col,
        repository_col,
        owner_col,
    )
    matches_df = materialize(
        packed_df.select(
            col("row").dropFields(text_col).alias("row"),
            _search_rule_matches().alias("found"),
        )
    )
    findings_df = _classify_candidates(matches_df, min_repositories, min_owners)
    keyed_df = matches_df.filter("found IS NOT NULL").select("row", "found.holding")
    joined_df = lookup_join(keyed_df, findings_df, "holding", "left")
    return _unpack_with_findings(
        joined_df.unionByName(
            matches_df.filter("found IS NULL").select("row"), allowMissingColumns=True
        )
    )


def redact_secrets(
    scanned_df: DataFrame, text_col: str = "text", verdicts: tuple[str, ...] = ("live",)
) -> DataFrame:
    """Replace findings from :func:`scan_secrets` whose verdict is in ``verdicts`` with ``[SECRET]``.

    Overlapping findings are merged into one marker. Text with no such findings, including null, is left unchanged.
    """
    to_redact = F.filter("secrets", lambda finding: finding["verdict"].isin(*verdicts))

    def redact_bytes(data: Column) -> Column:
        def extract_gap(end: Column, start: Column) -> Column:
            return when(
                start >= end, substring(data, end + 1, start - end).cast("string")
            )

        # With the end offsets sorted independently, the text to keep lies exactly between each end and the next start.
        ends = array_prepend(sort_array(to_redact["end_byte"]), 0)
        starts = array_append(to_redact["start_byte"], length(data))
        return array_join(zip_with(ends, starts, extract_gap), "[SECRET]")

    # Bind the bytes to a lambda argument so they are evaluated once per row rather than once per finding.
    redacted = transform(array(to_valid_utf8(text_col).cast("binary")), redact_bytes)[0]
    text = when(size(to_redact) > 0, redacted).otherwise(col(text_col))
    return add_struct_fields(scanned_df, struct(text.alias(text_col)))


def _get_rule_attribute(attribute: str) -> Column:
    return lit([getattr(rule, attribute) for rule in RULES])[col("rule")]


def _pack_with_ownership(
    docs: DataFrame, text_col: str, repository_col: str, owner_col: str
) -> DataFrame:
    return pack_rows(
        docs,
        text=to_valid_utf8(text_col),
        repository=null_safe_key(repository_col),
        owner=null_safe_key(owner_col),
    )


def _repository_text_key() -> Column:
    """Return the ``holding`` join key, a hash of the repository, owner and text."""
    return sha2(
        to_json(struct("repository", "owner", sha2("text", 256).alias("text"))), 256
    ).alias("holding")


def _has_candidate() -> Column:
    padded_text = concat(lit(" "), "text")
    return reduce(
        or_, (reduce(and_, map(padded_text.rlike, rule.hints)) for rule in RULES)
    )


def _search_rule_matches() -> Column:
    """Return a struct of the join key, repository, owner and per-rule match metadata (lengths, hashes and flags).

    The struct is null for texts rejected by the prefilter, which covers most texts that have no match.
    """

    def build_match_metadata(match: Column) -> Column:
        left_context = right(match.gap, lit(CONTEXT_CHARACTERS))
        return struct(
            (length(match.gap) + length(match.whole)).alias("advance"),
            (octet_length(match.gap) + octet_length(match.whole)).alias("byte_advance"),
            length(match.whole).alias("match_length"),
            length(match.value).alias("length"),
            octet_length(match.value).alias("bytes"),
            sha2(match.value, 256).alias("value_hash"),
            match.value.rlike(PLACEHOLDER_PATTERN).alias("is_placeholder"),
            match.value.rlike(IDENTIFIER_PATTERN).alias("is_identifier"),
            (
                (match.whole != match.value) | left_context.rlike(KEY_CONTEXT_PATTERN)
            ).alias("is_named"),
        )

    def find_matches(rule: SecretRule) -> Column:
        full_matches, values = (
            regexp_extract_all("text", lit(rule.pattern), group)
            for group in (0, rule.group)
        )
        gaps = split("text", rule.pattern)
        return transform(
            arrays_zip(
                gaps.alias("gap"), full_matches.alias("whole"), values.alias("value")
            ),
            build_match_metadata,
        )

    by_rule = array(*map(find_matches, RULES)).alias("by_rule")
    return when(
        _has_candidate(), struct(_repository_text_key(), "repository", "owner", by_rule)
    )


def _extract_candidates(matches_df: DataFrame) -> DataFrame:
    """Return one row per matched value for each distinct ``holding`` key, with its ``rule``, span and hash.

    Spark has no function that returns the offsets of all matches. Since the text alternates between gaps and matches,
    a running sum of their lengths gives the end offset of each match in linear time.
    """
    key_cols = ["holding", "repository", "owner"]
    by_rule_df = matches_df.select("found.*").select(
        *key_cols, posexplode("by_rule").alias("rule", "matches")
    )
    exploded_df = by_rule_df.select(
        *key_cols, "rule", posexplode("matches").alias("number", "match")
    )
    flattened_df = exploded_df.select(*key_cols, "rule", "number", "match.*").filter(
        "value_hash IS NOT NULL"
    )
    running_window = Window.partitionBy("holding", "rule").orderBy("number")
    end_cols = {
        "end": F.sum("advance").over(running_window),
        "end_byte": F.sum("byte_advance").over(running_window),
    }
    offsets_df = (
        flattened_df.distinct()
        .withColumns(end_cols)
        .filter(col("length") >= _get_rule_attribute("min_length"))
    )
    span_exprs = [
        "int(end - length) AS start",
        "int(end)",
        "int(end_byte - bytes) AS start_byte",
        "int(end_byte)",
    ]
    feature_cols = ["value_hash", "is_placeholder", "is_identifier", "is_named"]
    return offsets_df.selectExpr(
        *key_cols,
        "rule",
        *span_exprs,
        "int(end - match_length) AS match_start",
        *feature_cols,
    )


def _classify_candidates(
    matches_df: DataFrame, min_repositories: int, min_owners: int
) -> DataFrame:
    """Assign a verdict to each candidate and return ``secrets`` for each ``holding`` key that has findings."""
    candidates_df = materialize(_extract_candidates(matches_df))
    value_stats_df = candidates_df.groupBy("value_hash").agg(
        countDistinct("owner", "repository").alias("repositories"),
        countDistinct("owner").alias("owners"),
        bool_or("is_named").alias("is_ever_named"),
    )
    verdict = (
        when(
            (col("repositories") >= min_repositories) & (col("owners") >= min_owners),
            "example",
        )
        .when(col("is_placeholder"), "placeholder")
        .when(col("is_identifier") & ~col("is_ever_named"), "identifier")
        .otherwise("live")
    )
    classified_df = lookup_join(candidates_df, value_stats_df, "value_hash").withColumn(
        "verdict", verdict
    )
    reported_df = classified_df.filter(
        _get_rule_attribute("certain") | (col("verdict") == "live")
    )
    finding_cols = [
        "start",
        "end",
        "verdict",
        "repositories",
        "owners",
        "start_byte",
        "end_byte",
        "match_start",
    ]
    finding = struct(_get_rule_attribute("kind").alias("kind"), *finding_cols)
    sorted_findings = sort_array(
        collect_list(struct("start", "rule", finding.alias("finding")))
    )
    return materialize(
        reported_df.groupBy("holding").agg(sorted_findings["finding"].alias("secrets"))
    )


def _unpack_with_findings(joined_df: DataFrame) -> DataFrame:
    return unpack_rows(
        joined_df,
        secrets=coalesce("secrets", array().cast(joined_df.schema["secrets"].dataType)),
    )
