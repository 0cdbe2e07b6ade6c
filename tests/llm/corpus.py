"""Synthetic test documents: random text and edge-case rows that every operator must handle."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "row_key row_no text_key document fingerprint kept name pos length level hash key shard place word words ids "
    "spans kind value scope scopes point distance n_words statistics found score label ticket salt size tagged"
).split()


def generate_text(
    seed,
    n_words,
    syllables=("ta", "ro", "mi", "ke", "lu", "san", "dor", "vé", "pi", "gu"),
):
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(min(rng.randint(4, 14), n_words))
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= len(words)
    return "".join(sentences).strip()


def rows(ids_and_texts, lang="xx", source="web"):
    return [
        (doc_id, text, lang, source, text and len(text) or None)
        for doc_id, text in ids_and_texts
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "12 345 ... !!!",
    "it's  they're\n\n\n we'll 'tis DON'T a.b,c;d  \n",
    "a  <|endoftext|> b<|startoftext|>.c <|ENDOFTEXT|> <|endoftext",
    "été. İstanbul. ΟΔΟΣ. क़. ﬁn ǅ ²³ ½ Ⅷ",
    "no\xa0 break \n wide　 \x85 \x1c\x1f ​ zero﻿\n\xa0x",
    "中文没有空格。第二句！日本語のテキスト 😀👍🏽 \U0001e290\U0001e291x \U00011f50\x00\x7f",
    "x" * 5000,
]

EDGE_CASE_ROWS = [
    *rows(enumerate(EDGE_CASE_TEXTS)),
    *rows((20 + index, generate_text(index, 40 + 7 * index)) for index in range(30)),
    *rows(
        [
            (60, generate_text("long", 60_000)),
            (-(2**63), generate_text("first", 30)),
            (2**63 - 1, generate_text("last", 30)),
        ]
    ),
    *rows([(70, generate_text("repeated", 50))] * 3),
    *rows([(71, generate_text("one id", 50)), (71, generate_text("two texts", 50))]),
    *rows(
        [(None, generate_text("no id", 50)), (None, generate_text("no id either", 50))],
        lang=None,
        source=None,
    ),
    (None, None, None, None, None),
]
