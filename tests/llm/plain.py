"""Brute-force reference implementations of the corpus operators, and edge-case test inputs."""

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import combinations, groupby

import tiktoken
import xxhash
from pyspark.sql import DataFrame

_WORDS = "the of and Alpha beta GAMMA délta ßeta 語 😀 zeta, eta. theta iota-kappa x9 İ".split()


def prose(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(_WORDS, k=num_words))


def edge_case_rows() -> list[tuple]:
    """Return rows with null, empty and blank text, null and repeated IDs, and exact and near duplicates."""
    text = prose(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (-4, "one"),
        (7, text),
        (7, text),
        (7, prose(2, 40)),
        (None, text + "  "),
        (None, prose(3, 30)),
        (5, text.replace(" ", "\n")),
        (2**62, text.upper()),
        (9, text[:300] + " other " + text[310:]),
        (10, "\x00" * 70 + "a" * 70),
        (11, "a" * 60 + "\x00" * 60),
    ]


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows of ``df`` as a multiset, converting lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value))
            if isinstance(value, (list, tuple))
            else value
        )

    return Counter(map(to_hashable, df.select(*(columns or df.columns)).collect()))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def flags_to_spans(flags: list[bool]) -> tuple:
    spans, offset = [], 0
    for flag, run in groupby(flags):
        length = len(list(run))
        spans += [(offset, offset + length)] * flag
        offset += length
    return tuple(spans)


def _nulls_last(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def remove_repeated_spans(rows: list[tuple], min_length: int = 50) -> list[tuple]:
    """Return the ID, size in bytes, removed spans and remaining bytes for each row."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_id_by_window.setdefault(data[start : start + min_length], doc_id)
    result = []
    for doc_id, data in encoded_docs:
        removed_mask = [False] * len(data)
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_id_by_window[data[start : start + min_length]] < doc_id
            ):
                removed_mask[start : start + min_length] = [True] * min_length
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        result.append(
            (doc_id, len(data), flags_to_spans(removed_mask), remaining_bytes)
        )
    return result


def find_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return the ID, canonical ID, group size, keep flag and normalized text for each row."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text or ""))
    result = []
    for normalized_text, members in groups.items():
        canonical = min(
            members, key=lambda member: (-len(member[1]), _nulls_last(member[0]))
        )
        result += [
            (m[0], canonical[0], len(members), m == canonical, normalized_text)
            for m in members
        ]
    return result


def simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxhash.xxh64(s.encode(), seed=42).intdigest():064b}" for s in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def cluster_fingerprints(
    fingerprints: set[int], max_distance: int = 3
) -> set[frozenset]:
    pairs = combinations(fingerprints, 2)
    return connected_components(
        fingerprints, ((a, b) for a, b in pairs if (a ^ b).bit_count() <= max_distance)
    )


def find_near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return the ID, unsigned fingerprint and connected component ID for each row."""
    fingerprinted = [(doc_id, simhash(text)) for doc_id, text in rows]
    result = []
    for cluster in cluster_fingerprints(
        {fingerprint for _, fingerprint in fingerprinted}
    ):
        members = [member for member in fingerprinted if member[1] in cluster]
        component_id = min((doc_id for doc_id, _ in members), key=_nulls_last)
        result += [(*member, component_id) for member in members]
    return result


def find_contamination(rows: list[tuple], benchmark_items: list[tuple]) -> list[tuple]:
    """Return each row's ID, word count, matched word count, spans, item IDs and contamination flag."""

    def tokenize(text: str | None) -> tuple:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    lengths, result = set(map(len, ngram_index)), []
    for doc_id, text in rows:
        words = tokenize(text)
        match_mask = [False] * len(words)
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    match_mask[start : start + length] = [True] * length
                    matched_ids |= ngram_index[words[start : start + length]]
        item_ids = tuple(sorted(map(str, matched_ids - {None})))
        is_contaminated = any(match_mask) and 20 * sum(match_mask) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                sum(match_mask),
                flags_to_spans(match_mask),
                item_ids,
                is_contaminated,
            )
        )
    return result


def build_bpe_encoder(tokens: list[bytes], pattern: str):
    """Build a reference BPE encoder that merges pairs in rank order."""
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def _passes_luhn(digits: str) -> bool:
    doubled = (
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, "".join(doubled))) % 10 == 0


def _extract_digits(match: re.Match) -> str:
    return re.sub("[^0-9]", "", match[0])


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(_extract_digits(m)) <= 19
        and _passes_luhn(_extract_digits(m)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda m: 10 <= len(_extract_digits(m)) <= 15,
    ),
}
SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 32),
}


def find_pattern_spans(text: str | None, formats: dict) -> tuple:
    """Return ``(kind, start, end)`` for each valid match, sorted by start, then by order in ``formats``."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in formats.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))
