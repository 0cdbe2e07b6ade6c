"""Tests for PII detection against a Python regex reference. All addresses and numbers are synthetic."""

import random
from collections import Counter

from riskloom.llm.pii import BootstrapConfig, find_pii, redact
from tests.comparing import count_rows_by_value
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, rows

FRAGMENTS = [
    *"@.+-_ ()x1é😀\n",
    "a@b.c",
    "1.2.3.4",
    "255",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
]

CASES = [
    "😀 a@b.c_d@e.f and a@b, @b.c, a@b.c.",
    "1.2.3.4.5.6.7.8 1.2.3.256 0001.02.3.0255 99999999999999999999.1.1.1",
    "4111-1111-1111-1111 but not 4111 1111 1111 1112 or 4111 1111 1111 1111 1111",
    "+49 30 1234567. +1 234 and +4222222222222",
    "a@b.c " * 20_000,
]


def count_document_spans(pii_rows):
    return Counter(
        (row.doc_id, *sorted((span.kind, span.start, span.end) for span in row.spans))
        for row in pii_rows
    )


def detect_identifiers(docs, texts, bootstrap_config):
    pii_rows = find_pii(docs, bootstrap_config).collect()
    return {
        texts[row.doc_id][s.start : s.end]
        for row in pii_rows
        for s in row.spans
        if s.kind == "identifier"
    }


def test_seed_spans_match_reference_on_edge_case_and_random_texts(documents):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 10))) for _ in range(1500)
    ]
    all_rows = (
        EDGE_CASE_ROWS
        + rows(enumerate(CASES + random_texts, 100))
        + rows([(7, CASES[0])] * 3)
    )
    pii_rows = find_pii(documents(all_rows), BootstrapConfig(steps=0)).collect()
    assert count_document_spans(pii_rows) == Counter(
        (doc_id, *sorted(plain.find_pii_spans(text))) for doc_id, text, *_ in all_rows
    )


def test_long_repetitive_texts_avoid_stack_overflow_and_quadratic_time(documents):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "+1" + "(" * 300_000,
        "a@" + "b." * 100_000 + "c",
    ]
    pii_rows = find_pii(documents(rows(enumerate(texts)))).collect()
    assert count_document_spans(pii_rows) == Counter(
        [(0,), (1,), (2,), (3,), (4, ("email", 0, 200_003))]
    )


def test_bootstrapping_learns_patterns_from_seeds_then_from_detected_identifiers(
    documents,
):
    local_numbers = [f"030/555{number:04d}" for number in range(12)]
    texts = [f"Please call +49 30 555 {number:04d}" for number in range(150)]
    texts += [f"please call {number}" for number in local_numbers] + [
        f"Mobile: {number}" for number in local_numbers
    ]
    texts += ["mobile: 0171-55501", "see also 030/5550003", "invoice no 2024-0001"]
    texts += [
        f"it was {value}"
        for value in ["+49 30 555 0001", "10.0.0.1", "1999-12-31", "8,000000", "a@b.cd"]
    ]
    texts += ["copied text +49 30 555 0002"] * 100 + ["copied text 1234567"]
    docs = documents(rows(enumerate(texts)))
    assert detect_identifiers(docs, texts, BootstrapConfig(steps=1)) == set(
        local_numbers
    )
    assert detect_identifiers(docs, texts, BootstrapConfig()) == {
        *local_numbers,
        "0171-55501",
    }


def test_redaction_replaces_only_pii_spans(documents):
    redacted_by_text = {
        "é😀 a@b.cd, then 10.0.0.1": "é😀 [EMAIL], then [IP]",
        "x@1.2.3.4.org+4222222222222 ü": "[EMAIL][PHONE] ü",
        "nothing but 12 numbers": "nothing but 12 numbers",
        None: None,
    }
    docs = documents(rows(enumerate(redacted_by_text)) * 2)
    redacted_df = redact(docs)
    assert redacted_df.dtypes == docs.dtypes
    expected = {
        (*row, "extra"): 2 for row in rows(enumerate(redacted_by_text.values()))
    }
    assert (
        count_rows_by_value(
            redacted_df, "doc_id", "text", "lang", "source", "n_chars", "spans"
        )
        == expected
    )
