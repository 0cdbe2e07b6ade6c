"""Toxicity scoring with a recurrent network over sliding windows of text.

Each word has two learned embeddings: one for the word itself and one for its character n-grams, which also covers
out-of-vocabulary spellings. A text's score is the maximum over its windows, and training backpropagates through
the highest-scoring window.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm import recurrent
from riskloom.llm.batches import (
    Batches,
    Columns,
    map_batches,
    lengths_to_offsets,
    split_batches,
    concat_ranges,
)
from riskloom.llm.documents import select_id_and_text
from riskloom.llm.training_sample import SampleLimits, draw_sample
from riskloom.llm.word_inputs import EMBEDDING_ROWS, EMBEDDING_DIM, Words

WINDOW_WORDS, STRIDE_WORDS = 32, 24
UNITS = 16

SCORING_BYTES = 1 << 20
WINDOWS_PER_BATCH = 512

TEXTS_PER_BATCH = 16
EPOCHS, FEWEST_STEPS = 3, 300
NETWORK_STEP, TABLE_STEP = 0.01, 0.05

# Adam's decay rates, and the z-score for the lower confidence bound on a feature's toxicity rate.
MOMENTUM, SMOOTHING = 0.9, 0.999
CONFIDENCE_Z_SCORE = 3.0

# A feature that repeats within a text is stronger evidence, but cap its count so that no single text dominates.
MAX_USES_PER_TEXT = 3


@dataclass(frozen=True)
class ToxicityModel:
    """The word and n-gram embedding table, and the network weights."""

    table: np.ndarray
    weights: recurrent.Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum toxicity probability across windows, or 0 if it has no words."""
        words = Words.of(texts)
        windows, offsets = _build_windows(words)
        max_logits = np.maximum.reduceat(
            self.logits(words.vectors(self.table), windows), offsets[:-1]
        )
        return np.where(
            np.diff(words.text_offsets) > 0,
            recurrent.sigmoid(np.float64(max_logits)),
            0.0,
        )

    def logits(self, embeddings: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return the logit of each window."""
        window_batches = np.array_split(
            windows, math.ceil(len(windows) / WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                recurrent.forward(self.weights, *_embed_windows(embeddings, batch))[0]
                for batch in window_batches
            ]
        )


def fit_toxicity(
    labelled: DataFrame,
    label_col: str = "toxic",
    limits: SampleLimits = SampleLimits(2000),
) -> ToxicityModel:
    """Train on ``text`` and ``label_col`` from a sample within ``limits``. Rows not labelled 0 or 1 are ignored.

    Training is deterministic. If there are no toxic examples, the model scores every text near 0.
    """
    texts, labels = draw_sample(
        labelled.where(labelled[label_col].try_cast("double").isin(0, 1)),
        label_col,
        limits,
    )
    rng = np.random.default_rng(0)
    model = ToxicityModel(
        np.zeros((EMBEDDING_ROWS, EMBEDDING_DIM), np.float32),
        recurrent.init_weights(2 * EMBEDDING_DIM, UNITS, rng),
    )
    if not np.any(np.float32(labels)):
        model.weights["output_bias"][:] = -UNITS
        return model

    pairs = zip(batched(texts, TEXTS_PER_BATCH), batched(labels, TEXTS_PER_BATCH))
    batches = [
        (Words.of(pa.array(batch_texts, pa.string())), np.float32(batch_labels))
        for batch_texts, batch_labels in pairs
    ]
    model.table[:, 0] = _compute_toxicity_priors(batches)
    epochs = max(EPOCHS, math.ceil(FEWEST_STEPS / len(batches)))
    batch_order = np.concatenate([rng.permutation(len(batches)) for _ in range(epochs)])
    moments = {
        name: np.zeros((2, *weight.shape), np.float32)
        for name, weight in model.weights.items()
    }
    for step, batch_index in enumerate(batch_order, 1):
        lr_scale = min(2 - 2 * (step - 1) / len(batch_order), 1)
        for name, gradient in _train_on_batch(
            model, *batches[batch_index], lr_scale * TABLE_STEP
        ).items():
            first_moment, second_moment = moments[name]
            first_moment += (1 - MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - SMOOTHING) * (gradient**2 - second_moment)
            bias_correction = (1 - SMOOTHING**step) ** 0.5 / (1 - MOMENTUM**step)
            model.weights[name] -= (
                lr_scale
                * NETWORK_STEP
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + 1e-8)
            )
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Null, empty and blank texts score 0.

    Every window is scored, so long texts are never truncated. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        for batch in split_batches(batches, "text", SCORING_BYTES):
            yield {
                "doc_id": batch["doc_id"],
                "score": broadcast_model.value.score(batch["text"]),
            }

    return map_batches(
        select_id_and_text(docs), score_batches, "doc_id long, score double"
    )


def _build_windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of word codes per window, padded with -1, and the per-text window offsets."""
    starts = words.text_offsets[:-1]
    ends = words.text_offsets[1:]
    last_starts = np.maximum(ends - starts - WINDOW_WORDS, 0)
    window_counts = -(-last_starts // STRIDE_WORDS) + 1
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    window_starts = starts[text_indices] + np.minimum(
        concat_ranges(np.zeros_like(window_counts), window_counts) * STRIDE_WORDS,
        last_starts[text_indices],
    )
    positions = window_starts[:, None] + np.arange(WINDOW_WORDS)
    return np.append(words.codes, -1)[
        np.where(positions < ends[text_indices, None], positions, -1)
    ], lengths_to_offsets(window_counts)


def _embed_windows(
    embeddings: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the input embeddings and attention mask. The first time step is unmasked even in an empty window."""
    attention_mask = windows.T >= 0
    attention_mask[0] = True
    return embeddings.take(windows.T, axis=0), attention_mask


def _train_on_batch(
    model: ToxicityModel, words: Words, labels: np.ndarray, embedding_lr: float
) -> recurrent.Weights:
    """Update the embedding table with an SGD step on the batch's log loss, and return the network's gradients."""
    embeddings, (windows, offsets) = words.vectors(model.table), _build_windows(words)
    logits_by_text = np.split(model.logits(embeddings, windows), offsets[1:-1])
    top_windows = windows[offsets[:-1] + list(map(np.argmax, logits_by_text))]
    logits, backward = recurrent.forward(
        model.weights, *_embed_windows(embeddings, top_windows), learning=True
    )
    gradients, d_inputs = backward(recurrent.sigmoid(logits) - labels)
    is_word = top_windows.T >= 0
    words.add_to(model.table, top_windows.T[is_word], -embedding_lr * d_inputs[is_word])
    return gradients


def _compute_toxicity_priors(batches: list[tuple[Words, np.ndarray]]) -> np.ndarray:
    """Return an initial value per embedding row, based on how far its feature's toxicity rate exceeds the base rate.

    Labels apply to whole texts, so these priors help the network select the right windows early in training.
    Each rate is the lower bound of its Wilson interval, which leaves rare features at 0.
    """
    counts = np.zeros((2, EMBEDDING_ROWS))
    for words, labels in batches:
        for features, label in zip(words.features_by_text(), labels):
            feature_ids, frequencies = np.unique(features, return_counts=True)
            counts[int(label), feature_ids] += np.minimum(
                frequencies, MAX_USES_PER_TEXT
            )
    non_toxic, toxic, total = *counts, counts.sum(axis=0)
    margin = CONFIDENCE_Z_SCORE * np.sqrt(
        toxic * non_toxic / np.maximum(total, 1) + CONFIDENCE_Z_SCORE**2 / 4
    )
    lower_bound = (toxic + CONFIDENCE_Z_SCORE**2 / 2 - margin) / (
        total + CONFIDENCE_Z_SCORE**2
    )
    excess_rate = np.maximum(lower_bound - toxic.sum() / max(total.sum(), 1), 0)
    return excess_rate / max(excess_rate.max(), 0.1)
