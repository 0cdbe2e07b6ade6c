"""Tests for the toxicity network's gradients and held-out predictions. The insults are invented nonsense words."""

import random

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import recurrent, toxicity, word_inputs
from riskloom.llm.toxicity import fit_toxicity, score_toxicity
from riskloom.llm.word_inputs import Words
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text

INSULTS = ("blorfwit", "zixnob", "quenchhole")


def insert_insults(text, seed, insults=INSULTS):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(2):
        words.insert(rng.randint(0, len(words)), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(table):
    labelled_rows = [
        (
            (insert_insults(generate_text(n, 50), n), 1)
            if n % 4 == 0
            else (generate_text(n, 50), 0)
        )
        for n in range(240)
    ]
    invalid_rows = [
        (None, 1),
        ("", 1),
        ("no label", None),
        ("unknown label", 7),
        (" ", 0),
    ]
    return fit_toxicity(table(labelled_rows + invalid_rows, "text string, toxic int"))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: np.array(weight, float)
        for name, weight in recurrent.init_weights(4, 3, rng).items()
    }
    inputs = rng.normal(size=(6, 5, 4))
    d_logits = rng.normal(size=5)
    word_mask = np.arange(6)[:, None] < [6, 6, 3, 1, 5]
    gradients, d_inputs = recurrent.forward(weights, inputs, word_mask, learning=True)[
        1
    ](d_logits)
    for name, gradient in {**gradients, "inputs": d_inputs}.items():
        step = 1e-6 * rng.normal(size=np.shape(gradient))
        losses = []
        for sign in (1, -1):
            perturbed = {**weights, "inputs": inputs}
            perturbed[name] = perturbed[name] + sign * step
            losses.append(
                recurrent.forward(perturbed, perturbed["inputs"], word_mask)[0]
                @ d_logits
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            np.sum(gradient * step), rel=1e-5
        ), name


@pytest.mark.parametrize("n_words", [1, 31, 32, 33, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(n_words):
    windows, _ = toxicity._build_windows(
        Words.of(pa.array([" ".join(f"w{i}" for i in range(n_words))]))
    )
    assert set(windows.ravel()) - {-1} == set(range(n_words))
    assert (
        windows[:-1, -1] - windows[1:, 0]
        >= toxicity.WINDOW_WORDS - toxicity.STRIDE_WORDS - 1
    ).all()


def test_word_vectors_are_unchanged_when_words_span_ngram_batches(monkeypatch):
    words = Words.of(
        pa.array([generate_text(0, 30), generate_text(1, 30).replace(" ", ""), "!"])
    )
    table = np.random.default_rng(0).normal(
        size=(word_inputs.EMBEDDING_ROWS, word_inputs.EMBEDDING_DIM)
    )
    expected = words.vectors(table)
    monkeypatch.setattr(word_inputs, "NGRAMS_AT_ONCE", 7)
    np.testing.assert_allclose(words.vectors(table), expected)


def test_classifies_held_out_texts_and_unseen_spellings(model):
    clean_texts = [generate_text(1000 + i, 10 + 5 * i) for i in range(50)]
    assert model.score(pa.array(clean_texts)).max() < 0.5
    for insults in (INSULTS, ("BLORFWITS!", "megaquenchhole")):
        toxic_texts = [
            insert_insults(text, seed, insults) for seed, text in enumerate(clean_texts)
        ]
        assert np.mean(model.score(pa.array(toxic_texts)) >= 0.5) >= 0.9


def test_detects_insult_at_end_of_long_text(model):
    clean_score, toxic_score = model.score(
        pa.array(
            [generate_text(0, 50_000), generate_text(0, 50_000) + " zixnob blorfwit"]
        )
    )
    assert clean_score < 0.5 <= toxic_score


def test_edge_case_rows_are_scored_and_rows_without_words_score_zero(
    odd_documents, model
):
    predictions = score_toxicity(odd_documents, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.score == 0} == {0, 1, 2, None}


def test_model_trained_without_toxic_examples_scores_near_zero(table):
    for labelled_rows in ([], [("harmless", 0)]):
        assert (
            fit_toxicity(table(labelled_rows, "text string, toxic int"))
            .score(pa.array(["blorfwit", ""]))
            .max()
            < 0.01
        )
