"""Brute-force reference implementations of the corpus queries over in-memory rows."""

import base64
import hashlib
import os
import re
import struct
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, reduce

import tiktoken
import tokenizers
import xxhash

from buzzledger.llm.bpe_vocabulary import SPLIT_PATTERN
from buzzledger.llm.recipe import MERGE_FILE, RANK_FILE

HIGH_CONFIDENCE_SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def expected_secret_findings(rows: list[dict]) -> list[tuple]:
    def summarize_findings(text: str) -> tuple:
        spans = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                HIGH_CONFIDENCE_SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        )
        counts = Counter(pattern_index for _, pattern_index, _ in spans)
        return (
            counts[0],
            counts[1],
            counts[2],
            sha256(",".join(span for _, _, span in spans).encode()),
        )

    return [(row["doc_id"], *summarize_findings(row["text"] or "")) for row in rows]


def expected_repetition_verdicts(rows: list[dict]) -> list[tuple]:
    def evaluate_repetition(text: str) -> tuple:
        words = split_words(text)
        lines = [line for line in text.split("\n") if split_words(line)]
        char_count = sum(map(len, words))

        def find_repeated_positions(n: int, include_first: bool) -> set[int]:
            starts_by_ngram = defaultdict(list)
            for start in range(len(words) - n + 1):
                starts_by_ngram[tuple(words[start : start + n])].append(start)
            repeats = (
                starts if include_first else starts[1:]
                for starts in starts_by_ngram.values()
                if len(starts) > 1
            )
            return {
                start + offset
                for starts in repeats
                for start in starts
                for offset in range(n)
            }

        duplicate_line_chars = sum(
            len("".join(split_words(line))) * (count - 1)
            for line, count in Counter(lines).items()
        )
        duplicate_ngram_chars = (
            sum(len(words[i]) for i in find_repeated_positions(n, False))
            for n in (3, 5, 7, 10)
        )
        coverages = [
            covered / max(char_count, 1)
            for covered in (duplicate_line_chars, *duplicate_ngram_chars)
        ]
        repeated_word_count = len(find_repeated_positions(3, True))
        failed = len(words) < 50 or 2 * repeated_word_count > len(words)
        passes_filters = not failed and all(
            ratio <= threshold
            for ratio, threshold in zip(coverages, (0.20, 0.40, 0.20, 0.18, 0.15))
        )
        symbol_count = sum(map(text.count, "#*$%&|<>"))
        return (
            len(words),
            char_count,
            symbol_count,
            len(lines) - len(set(lines)),
            repeated_word_count,
            failed,
            passes_filters,
            *coverages,
        )

    return [(row["doc_id"], *evaluate_repetition(row["text"] or "")) for row in rows]


def expected_archive_round_trip(pages: list[dict]) -> list[tuple]:
    ids_by_payload, records = defaultdict(list), []
    for page in pages:
        ids_by_payload[(page["html"] or "").encode()].append(page["page_id"])
    for payload, ids in ids_by_payload.items():
        response_id = max(ids, key=lambda page_id: (page_id is not None, page_id))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_types = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
            for page_id in ids
        )
        records += [
            (page_id, len(payload), digest, *record_type)
            for page_id, record_type in zip(ids, record_types)
        ]
    return records


@cache
def library_tokenizer() -> tiktoken.Encoding:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def expected_token_round_trip(rows: list[dict]) -> list[tuple]:
    def summarize_encoding(text: str) -> tuple:
        ids = library_tokenizer().encode_ordinary(text)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(text.encode()),
        )

    return [(row["doc_id"], *summarize_encoding(row["text"] or "")) for row in rows]


def expected_source_mixture(rows: list[dict]) -> list[tuple]:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)
    }, {}
    while weights:
        remaining_budget = Fraction(3, 2) * sizes.total() - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        targets |= {
            source: 2 * sizes[source]
            for source in weights
            if allocations[source] > 2 * sizes[source]
        } or allocations
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return [
        (
            row["doc_id"],
            len(split_words(row["text"])),
            sizes[row["source"]],
            float(targets[row["source"]]),
        )
        for row in rows
    ]


def compute_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(
    fingerprints: list[int], max_distance: int
) -> list[set[int]]:
    components: list[set[int]] = []
    for fingerprint in set(fingerprints):
        adjacent = [
            c
            for c in components
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in c
            )
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{fingerprint}.union(*adjacent)]
    return components


def expected_near_duplicate_components(rows: list[dict]) -> list[tuple]:
    doc_fingerprints = [(row["doc_id"], compute_simhash(row["text"])) for row in rows]
    component_ids = {}
    for component in find_connected_components(
        [fingerprint for _, fingerprint in doc_fingerprints], 3
    ):
        ids = [
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(ids, default=None))
    return [
        (doc_id, f"{fingerprint:016x}", component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    ]


@cache
def library_merges() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], MERGE_FILE)
    )


def expected_merge_round_trip(rows: list[dict]) -> list[tuple]:
    def summarize_encoding(text: str) -> tuple:
        ids = library_merges().encode(text, add_special_tokens=False).ids
        decoded = library_merges().decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)),
            sha256(decoded.encode()),
        )

    return [(row["doc_id"], *summarize_encoding(row["text"] or "")) for row in rows]


def group_conversation_turns(rows: list[dict]) -> dict[int, list[tuple[str, str]]]:
    """Return each conversation's (role, text) pairs in turn order."""
    turns_by_conv_id = defaultdict(list)
    for row in rows:
        if row["conv_id"] is not None:
            turns_by_conv_id[row["conv_id"]].append(
                (
                    row["turn"] is not None,
                    row["turn"],
                    row["role"] or "",
                    row["text"] or "",
                )
            )
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in turns_by_conv_id.items()
    }


def expected_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Compute the metrics of every trie node directly from their definitions."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)

    def collect_subtree(node: tuple) -> list[tuple]:
        return [
            node,
            *(
                descendant
                for child in children[node]
                for descendant in collect_subtree(child)
            ),
        ]

    return [
        (
            *(
                ids[0],
                len(node),
                ids_by_prefix[node[:-1]][0] if node else None,
                len(ids),
                len(children[node]),
            ),
            sum(not children[descendant] for descendant in collect_subtree(node)),
            sum(
                (len(ids_by_prefix[descendant]) - 1)
                * len(split_words(descendant[-1][1]))
                for descendant in collect_subtree(node)
                if descendant
            ),
            sha256(
                ",".join(
                    str(conv_id)
                    for conv_id in ids
                    if len(conversations[conv_id]) == len(node)
                ).encode()
            ),
        )
        for node, ids in ids_by_prefix.items()
    ]


def leaf_of(row: dict) -> str:
    values = (row[field] for field in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ).encode()
    )


def build_merkle_tree(
    hashes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof: the left and right sibling hashes at every level."""
    proofs, level, leaves_per_node = [[] for _ in hashes], hashes, 1
    while len(level) > 1:
        for leaf_index, proof in enumerate(proofs):
            node_index = leaf_index // leaves_per_node
            start = leaf_index // leaves_per_node // fanout * fanout
            proof.append(
                (
                    "".join(level[start:node_index]),
                    "".join(level[node_index + 1 : start + fanout]),
                )
            )
        level = [
            sha256("".join(level[i : i + fanout]).encode())
            for i in range(0, len(level), fanout)
        ]
        leaves_per_node *= fanout
    return level[0], proofs


def compute_root_from_proof(leaf_hash: str, proof: list[tuple[str, str]]) -> str:
    return reduce(
        lambda acc, siblings: sha256(acc.join(siblings).encode()), proof, leaf_hash
    )


def expected_manifest_proofs(rows: list[dict], fanout: int = 2) -> list[tuple]:
    """Return each row with its language's subtree root, the Merkle root and its inclusion proof."""
    subtrees = []
    for lang in sorted(
        {row["lang"] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        lang_rows = [row for row in rows if row["lang"] == lang]
        lang_rows.sort(
            key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf_of(row))
        )
        subtrees.append(
            (lang_rows, *build_merkle_tree(list(map(leaf_of, lang_rows)), fanout))
        )
    root, subroot_proofs = (
        build_merkle_tree([subroot for _, subroot, _ in subtrees], fanout)
        if subtrees
        else (None, [])
    )
    return [
        (row, subroot, root, proof + subroot_proof)
        for (lang_rows, subroot, proofs), subroot_proof in zip(subtrees, subroot_proofs)
        for row, proof in zip(lang_rows, proofs)
    ]
