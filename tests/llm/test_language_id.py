"""Tests for language identification on held-out texts in synthetic languages."""

import numpy as np
import pytest

from riskloom.llm import language_id
from riskloom.llm.language_id import (
    build_codewords,
    fit_language_model,
    identify_languages,
    ngram_features,
)
from riskloom.llm.training_sample import SampleLimits, draw_sample
from tests.comparing import count_rows_by_value
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, rows

SYLLABLES = {
    name: [name[0] + "a", "o" + name[1], name, "en", "i"]
    for name in "kr lm pf sz tv жд ξψ".split()
}


def generate_language_rows(first_seed, count, n_words):
    seeds = range(first_seed, first_seed + count)
    return [
        row
        for lang, syllables in SYLLABLES.items()
        for row in rows(
            ((n, generate_text(n, n_words, syllables)) for n in seeds), lang
        )
    ]


@pytest.fixture(scope="module")
def model(documents):
    invalid_rows = rows([(1, None), (2, "")], "empty") + rows([(3, "no label")], None)
    return fit_language_model(
        documents(generate_language_rows(0, 15, 60) + invalid_rows)
    )


@pytest.mark.parametrize(
    "n_languages, least_distance", [(2, 1), (4, 4), (6, 16), (7, 10), (100, 17)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    n_languages, least_distance
):
    codewords = build_codewords(n_languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(n_languages, 1)
    ].min() >= least_distance
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_identifies_held_out_texts_despite_classifier_errors(model):
    corrupted_weights = model.weights * np.where(
        np.arange(model.code.shape[1]) < 3, -1, 1
    )
    for candidate in (
        model,
        language_id.LanguageModel(
            model.languages, model.code, corrupted_weights, model.trust
        ),
    ):
        assert all(
            candidate.identify(text.encode())[0] == lang
            for _, text, lang, *_ in generate_language_rows(100, 10, 12)
        )


def test_only_text_common_to_all_languages_is_ambiguous(model):
    assert model.identify(b"i")[2]
    assert not model.identify(generate_text(0, 30, SYLLABLES["kr"]).encode())[2]


def test_chunked_feature_extraction_covers_full_text(model, monkeypatch):
    text = f"{generate_text(0, 300, SYLLABLES['kr'])} {generate_text(0, 3000, SYLLABLES['lm'])}".encode()
    expected = ngram_features(text)
    monkeypatch.setattr(language_id, "CHUNK_BYTES", 1000)
    np.testing.assert_array_equal(ngram_features(text), expected)
    assert model.identify(text)[0] == "lm"


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(odd_documents, model):
    predictions = identify_languages(odd_documents, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred not in SYLLABLES} == {
        0,
        1,
        2,
        5,
        None,
    }
    assert {row[1:] for row in predictions if row.lang_pred not in SYLLABLES} == {
        ("und", 0, True)
    }


def test_single_language_model_predicts_it_and_empty_model_predicts_undetermined(
    documents, no_documents
):
    docs = documents(rows([(1, "some words")], "only"))
    assert count_rows_by_value(identify_languages(docs, fit_language_model(docs))) == {
        (1, "only", 1.0, False): 1
    }
    assert count_rows_by_value(
        identify_languages(docs, fit_language_model(no_documents))
    ) == {(1, "und", 0.0, True): 1}


def test_sample_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(
    documents,
):
    majority_rows = rows((doc_id, generate_text(doc_id, 20)) for doc_id in range(500))
    labelled_rows = majority_rows + rows(
        [(0, "rare text")] * 50 + [(1, "too long " * 500)], "rare"
    )
    texts, labels = draw_sample(
        documents(labelled_rows), "lang", SampleLimits(rows=40, n_bytes=3000)
    )
    assert (
        labels.count("rare") == 1
        and 5 < len(texts) <= 21
        and sum(map(len, texts)) <= 3000
    )
    assert (texts, labels) == draw_sample(
        documents(labelled_rows[::-1]).repartition(7), "lang", SampleLimits(40, 3000)
    )
