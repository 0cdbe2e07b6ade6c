"""Unoptimized pure-Python reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def nulls_last(doc_id):
    return doc_id is None, doc_id or 0


def fingerprint(text):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints, radius):
    """Find connected components of unsigned fingerprints within Hamming distance ``radius``, comparing all pairs."""
    components = []
    for simhash in set(fingerprints):
        adjacent = [
            component
            for component in components
            if any((simhash ^ member).bit_count() <= radius for member in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset({simhash}.union(*adjacent))]
    return set(components)


def find_near_duplicates(docs):
    """Return a Counter of (doc_id, fingerprint, component_id), one per input (doc_id, text)."""
    doc_hashes = [(doc_id, fingerprint(text)) for doc_id, text in docs]
    component_ids = {}
    for component in find_hamming_components([simhash for _, simhash in doc_hashes], 2):
        component_ids |= dict.fromkeys(
            component,
            min(
                (doc_id for doc_id, simhash in doc_hashes if simhash in component),
                key=nulls_last,
            ),
        )
    return Counter(
        (doc_id, simhash, component_ids[simhash]) for doc_id, simhash in doc_hashes
    )


def exact_copies(docs):
    """Return a Counter of (doc_id, keep_id, group_size, kept), one per input (doc_id, text)."""
    groups = defaultdict(list)
    for doc_id, text in sorted(
        docs, key=lambda doc: (-len(doc[1] or ""), nulls_last(doc[0]))
    ):
        groups["".join(WORD_PATTERN.findall(text or ""))].append(doc_id)
    return Counter(
        (doc_id, ids[0], len(ids), not rank)
        for ids in groups.values()
        for rank, doc_id in enumerate(ids)
    )


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_pii_spans(text):
    """Return (kind, start, end) for each valid PII match, grouped by kind and ordered by start offset."""
    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def compute_base_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngram_starts = defaultdict(list)
    for start in range(len(words) - 4):
        ngram_starts[tuple(words[start : start + 5])].append(start)
    repeated_positions = {
        start + offset
        for starts in ngram_starts.values()
        if len(starts) > 1
        for start in starts
        for offset in range(5)
    }
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )
