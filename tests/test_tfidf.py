"""Tests for TF-IDF and label encoding against pure Python reference results."""

import pytest
from riskloom.operators.class_codes import decode, encode, fit_classes
from riskloom.operators.term_reports import vocabulary_sizes
from riskloom.operators.tfidf import (
    VOCABULARY_SCHEMA,
    Vocabulary,
    term_counts,
    tfidf,
    tfidf_columns,
    tfidf_vectors,
)
from tests import brute_force, made_up
from tests.comparing import count_rows_by_value

USERS = made_up.users(200)
TEXTS = [text for _, text, _ in USERS]
TERMS = sorted({term for text in TEXTS for term in brute_force.tokens(text)})
SCORING_USERS = [
    *USERS,
    (-5, "unseen chat chat save1", None),
    (-6, "only unseen", None),
]
EXPECTED_TFIDF = dict(
    zip(
        (user[0] for user in SCORING_USERS),
        brute_force.tfidf([user[1] for user in SCORING_USERS], TEXTS),
    )
)


@pytest.fixture
def later(table):
    return table(SCORING_USERS, made_up.USER_SCHEMA)


def test_term_colliding_with_document_id_hash_is_not_added_to_vector(table):
    docs_df = table([(1, "chat")], "id int, text string")
    colliding_term = docs_df.selectExpr("string(xxhash64(id))").first()[0]
    terms_df = table(
        [(colliding_term, 0, 1, 2.0), ("chat", 1, 2, 1.0)], VOCABULARY_SCHEMA
    )
    assert tfidf_vectors(
        docs_df, ["id"], "text", Vocabulary(terms_df, 2, common_from=2)
    ).collect() == [(1, 2, [1], [1.0])]


def test_term_counts_does_not_truncate_long_documents(table):
    docs_df = table([(1, "Chat " * 50_000 + "last")], "id int, text string")
    assert sorted(term_counts(docs_df, ["id"], "text").collect()) == [
        (1, "chat", 50_000, 0),
        (1, "last", 1, 50_000),
    ]


@pytest.mark.parametrize("generated_code", [True, False])
def test_term_counts_handles_high_cardinality_and_empty_documents(
    table, configure, generated_code
):
    configure("spark.sql.codegen.wholeStage", generated_code)
    long_text = " ".join(f"app{i % 30_000}" for i in range(50_000))
    docs_df = table(
        [(1, long_text), (2, None), (3, "? x")], "id int, text string"
    ).repartition(2)
    expected = {(1, f"app{i}", 1 + (i < 20_000), i) for i in range(30_000)}
    actual = count_rows_by_value(term_counts(docs_df, ["id"], "text", keep_empty=True))
    assert actual == dict.fromkeys(
        [*expected, (2, None, None, None), (3, None, None, None)], 1
    )


def test_large_vocabulary_size_estimate_is_within_tolerance(spark):
    old_df, new_df = (
        spark.range(*bounds).selectExpr("concat('chat app', id) AS text")
        for bounds in ((60_000,), (40_000, 90_000))
    )
    actual = {
        row.source: row[1:]
        for row in vocabulary_sizes(
            {"old": old_df, "new": new_df}, "text", "both"
        ).collect()
    }
    for source, num_docs, num_terms in (
        ("old", 60_000, 60_001),
        ("new", 50_000, 50_001),
        ("both", 110_000, 90_001),
    ):
        assert actual[source] == (
            num_docs,
            2 * num_docs,
            pytest.approx(num_terms, rel=0.03),
        )


def test_label_encoding_orders_by_code_point_not_frequency(table):
    labels = ["low", "low", "low", "high", "Low", "", None, "\U0001f600", "Ａ"]
    users_df = table(zip(labels), "risk string")
    classes = fit_classes(users_df, "risk")
    decoded_rows = decode(
        encode(users_df, classes, "risk", "code"), classes, "code", "decoded"
    ).collect()
    assert [row.decoded for row in decoded_rows] == [row.risk for row in decoded_rows]
    assert {row.risk: row.code for row in decoded_rows} == {
        **{None: None, "": 0, "Low": 1, "high": 2},
        **{"low": 3, "Ａ": 4, "\U0001f600": 5},
    }
