"""Tests for the corpus queries on full tables, checked against SQL and Python references and held-out labels."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from riskloom.llm import queries, queries_sql
from riskloom.llm.command import run_command
from riskloom.llm.queries import QUERIES
from tests.comparing import assert_same_table, read_rows, run_sql, started
from tests.llm import plain
from tests.llm.conftest import Vocabulary
from tests.llm.corpus import SCHEMA


def packed(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with started(spark, data_dir, QUERIES) as futures:
        yield futures


@pytest.fixture(scope="module")
def result(results):
    """Return a function that fetches a query's rows as sorted tuples."""
    return lambda query: sorted(
        tuple(row.values()) for row in results[query].result().to_pylist()
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        sorted((row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents"))
    )


@pytest.fixture(scope="module")
def ids(texts, byte_vocabulary):
    return {doc_id: byte_vocabulary.ids(text) for doc_id, text in texts.items()}


def test_near_duplicates(result, texts):
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in plain.find_near_duplicates(texts.items())
    )
    assert [row[:3] for row in result(queries.near_copies)] == expected


def test_exact_duplicates(results, data_dir):
    assert_same_table(
        results[queries.exact_copies].result(),
        run_sql(queries_sql.EXACT_DUPLICATES_SQL, data_dir),
    )


def test_sequence_packing(result, ids):
    tokens_by_doc = Counter()
    tokens_by_sequence = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in result(
        queries.packed_pieces
    ):
        token_ids = ids[doc_id] + [0]
        assert (start, doc_tokens, checksum) == (
            tokens_by_doc[doc_id],
            len(token_ids),
            zlib.crc32(packed(token_ids[start:][:length])),
        )
        tokens_by_doc[doc_id] += length
        tokens_by_sequence[sequence_id] += length
    assert tokens_by_doc == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in ids.items()
    }
    assert max(
        tokens_by_sequence.values()
    ) <= 1024 and tokens_by_sequence.total() > 0.97 * 1024 * len(tokens_by_sequence)


def test_bpe_round_trip(result, texts):
    vocabulary = Vocabulary(queries.WORD_VOCABULARY)
    expected = []
    for doc_id, token_ids in zip(texts, map(vocabulary.ids, texts.values())):
        decoded = vocabulary.library.decode(token_ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(packed(token_ids)),
                sha256(decoded.encode()),
            )
        )
    assert result(queries.bpe_round_trip) == expected


def test_token_counts(result, texts, ids):
    expected = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 512)
        for doc_id, token_ids in ids.items()
    ]
    assert result(queries.token_counts) == expected


def test_token_records_round_trip(result, ids):
    lengths, checksums = zip(
        *(
            (len(token_ids) + 1, zlib.crc32(packed(token_ids + [2])))
            for token_ids in ids.values()
        )
    )
    assert result(queries.token_records_round_trip) == [
        *zip(ids, accumulate(lengths, initial=0), lengths, checksums)
    ]


def test_language_id_accuracy_on_held_out_documents(result, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    predictions = result(queries.languages)
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, held_out, lang, *_ in predictions
                if held_out
            ]
        )
        > 0.97
    )


def test_every_document_gets_a_toxicity_score(result, texts):
    predictions = result(queries.toxicity)
    assert [row[0] for row in predictions] == list(texts)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in predictions
    )


def test_toxicity_f1_on_held_out_documents(spark, data_root):
    """Use the largest dataset, since the smaller ones have too few held-out toxic documents."""
    labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(f"{data_root}/sf0.1", "labels")
    }
    predictions = queries.toxicity(spark, f"{data_root}/sf0.1").collect()
    confusion = Counter(
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.85
    )


def test_pii_detection(result, texts):
    for (doc_id, *counts, digest, spans), text in zip(
        result(queries.personal_data), texts.values(), strict=True
    ):
        seed_spans = plain.find_pii_spans(text)
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in seed_spans
        )
        assert counts == [
            sum(span[0] == kind for span in seed_spans) for kind in plain.PII_PATTERNS
        ], doc_id
        assert digest == sha256(serialized.encode()) and spans.startswith(serialized)


def test_quality(result, texts, data_dir):
    actual = result(queries.quality)
    assert [row[:7] for row in actual] == [
        (doc_id, *plain.compute_base_statistics(text)) for doc_id, text in texts.items()
    ]
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    confusion = Counter(
        (labels[doc_id], kept)
        for doc_id, *_, failed, kept, _ in actual
        if doc_id in labels and not failed
    )
    assert (
        confusion[1, True] > 50 * confusion[1, False]
        and confusion[0, False] > 5 * confusion[0, True]
    )


def test_empty_tables_return_empty_results_with_same_columns(
    spark, table, results, tmp_path
):
    table([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    table([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    with started(spark, str(tmp_path), QUERIES) as futures:
        for query, future in futures.items():
            assert future.result().num_rows == 0
            assert future.result().column_names == results[query].result().column_names


def test_cli_writes_query_result(spark, data_root, output):
    run_command(
        "test",
        QUERIES,
        ["languages", "--data", f"{data_root}/sf0.001", "--output", output],
    )
    assert spark.read.parquet(output).count() == len(
        read_rows(f"{data_root}/sf0.001", "documents")
    )
