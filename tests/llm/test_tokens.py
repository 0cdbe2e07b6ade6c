"""Tests for token encoding, decoding and counting, checked against the tokenizers library run on full texts."""

import json
import random
import unicodedata
from collections import Counter
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import bpe
from riskloom.llm.text_encoder import TextEncoder
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.tokenizer import SharedTokenizer, unpack_ids
from riskloom.llm.word_table import word_table
from riskloom.llm.words import split_words
from riskloom.sources.workspace import materialize
from tests.comparing import count_rows_by_value, get_query_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, EDGE_CASE_ROWS, generate_text, rows

FRAGMENTS = [
    *"aZ9é .,!'\n\t\xa0 　\x85́क़İΣ中😀\U0001e290<",
    "'s",
    "  ",
    "<|endoftext|>",
    "word",
]

# Small enough that the test documents contain both common and rare words.
COMMON_BYTES = 20_000


def generate_random_texts(count):
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(count)]


def test_per_word_encoding_matches_full_text_encoding(spark, vocabulary):
    categories = [unicodedata.category(chr(codepoint)) for codepoint in range(0x20000)]
    boundary_chars = [
        chr(codepoint)
        for codepoint, category in enumerate(categories)
        if category not in (categories[codepoint - 1], "Cs")
    ]
    texts = [
        f"a{char}1{char}!{char}  {char}'s{char}\n\n{char}\na" for char in boundary_chars
    ]
    tokenizer = SharedTokenizer.load(spark, vocabulary.path)
    for text in texts:
        assert unpack_ids(tokenizer.encode_words(split_words(pa.array([text]))[0]))[
            0
        ].tolist() == vocabulary.ids(text)


def test_split_words_matches_pre_tokenizer_on_prose(byte_vocabulary):
    text = generate_text(0, 500)
    pre_tokens = [
        text[start:end]
        for _, (start, end) in byte_vocabulary.library.pre_tokenizer.pre_tokenize_str(
            text
        )
    ]
    assert split_words(pa.array([text]))[0].cast(pa.string()).to_pylist() == pre_tokens


@pytest.mark.parametrize("capacity", [0, 50, 100_000])
def test_text_encoder_matches_library_at_any_cache_capacity(
    spark, vocabulary, capacity
):
    encoder = TextEncoder(SharedTokenizer.load(spark, vocabulary.path), capacity)
    for texts in [
        [""],
        ["a"],
        EDGE_CASE_TEXTS[1:],
        *batched(generate_random_texts(4000), 500),
    ]:
        ids, offsets = encoder.encode(pa.array(texts), 7)
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            vocabulary.ids(t) + [7] for t in texts
        ]


def test_word_table_deduplicates_words_and_splits_them_by_frequency(
    spark, table, byte_vocabulary
):
    texts_df = table(
        [(f" the {word}",) for word in ("cat", "dog", "emu", "fox")] * 2 + [(" gnu",)],
        "text string",
    )
    with word_table(
        texts_df, SharedTokenizer.load(spark, byte_vocabulary.path), common_bytes=100
    ) as words:
        assert words.common.value["word"].to_pylist() == [b" the"]
        assert sorted(row.word for row in words.rare.collect()) == [
            b" cat",
            b" dog",
            b" emu",
            b" fox",
            b" gnu",
        ]


def test_encode_and_decode_match_library_on_edge_case_rows(odd_documents, vocabulary):
    encoded_df = bpe.encode(odd_documents, vocabulary.path, COMMON_BYTES)
    decoded_df = bpe.decode(encoded_df, vocabulary.path, ["doc_id", "id_bytes"])
    expected = Counter()
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        ids = vocabulary.ids(text)
        expected[
            doc_id,
            np.array(ids, "<u4").tobytes(),
            vocabulary.library.decode(ids, skip_special_tokens=False),
        ] += 1
    assert count_rows_by_value(decoded_df) == expected


def test_materialized_input_is_encoded_entirely_from_word_table(
    documents, byte_vocabulary, monkeypatch
):
    """Run the final step without a tokenizer. On workers, the lambda calls the unpatched function."""
    monkeypatch.setattr(
        bpe,
        "_fill_in",
        lambda partial_encoding, common, _: bpe._fill_in(
            partial_encoding, common, tokenizer=None
        ),
    )
    texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(20)}
    encoded_df = bpe.encode(
        materialize(documents(rows(texts.items())), "texts"),
        byte_vocabulary.path,
        common_bytes=500,
    )
    assert dict(encoded_df.drop("id_bytes").collect()) == {
        doc_id: byte_vocabulary.ids(text) for doc_id, text in texts.items()
    }


def test_encoding_is_stable_when_batch_size_changes_between_passes(
    documents, byte_vocabulary, configure
):
    texts = {doc_id: generate_text(doc_id, 50) for doc_id in range(20)}
    encoded_df = bpe.encode(
        documents(rows(texts.items())), byte_vocabulary.path, common_bytes=500
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    assert dict(encoded_df.drop("id_bytes").collect()) == {
        doc_id: byte_vocabulary.ids(text) for doc_id, text in texts.items()
    }


def test_decode_matches_library_on_arbitrary_ids_without_shuffle(table, vocabulary):
    rng = random.Random(0)
    id_lists = [
        None,
        [],
        [10**6],
        [127, 10**6, 102],
        *(rng.choices(range(50_257), k=n) for n in (5, 300_000, 9, 20_000)),
    ]
    decoded_df = bpe.decode(
        table(enumerate(id_lists), "doc_id long, ids array<int>").coalesce(1),
        vocabulary.path,
    )
    assert "hashpartitioning" not in get_query_plan(decoded_df)
    expected = [
        vocabulary.library.decode(ids or [], skip_special_tokens=False)
        for ids in id_lists
    ]
    assert dict(decoded_df.collect()) == dict(enumerate(expected))


@pytest.mark.parametrize("common_bytes", [0, COMMON_BYTES])
def test_token_counts_match_library_on_edge_case_rows(
    odd_documents, byte_vocabulary, common_bytes
):
    texts = [(doc_id, text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(text.encode()), len(byte_vocabulary.ids(text)))
        for doc_id, text in texts
    )
    assert (
        count_rows_by_value(
            count_tokens(odd_documents, byte_vocabulary.path, common_bytes)
        )
        == expected
    )


def test_rejects_tokenizer_with_context_dependent_word_encoding(
    spark, byte_vocabulary, tmp_path
):
    tokenizer_config = json.loads(Path(byte_vocabulary.path).read_text())
    tokenizer_config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "changed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="neither"):
        SharedTokenizer.load(spark, str(tmp_path / "changed.json"))
