"""Language identification using error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a +1/-1 codeword, and one binary classifier on byte n-grams predicts each bit. A text is
assigned the language with the nearest codeword under loss-weighted decoding (Escalera, Pujol and Radeva, 2010).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import apply_text_udf
from riskloom.llm.documents import select_id_and_text
from riskloom.llm.ngrams import hashes_to_buckets, ngram_hashes
from riskloom.llm.training_sample import SampleLimits, draw_sample

UNDETERMINED = "und"

NGRAM_ORDERS = range(2, 5)
FEATURE_BITS = 17
CHUNK_BYTES = 1 << 20

EPOCHS = 4
LEARNING_RATE = 2.0
SNIPPET_BYTES = 96

# Use an exhaustive code for up to this many languages; above that, pick the best of several random codes.
MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
RANDOM_CODE_TRIALS = 200

# A prediction is ambiguous unless its score leads the runner-up by this much.
AMBIGUITY_MARGIN = 0.5

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``code`` and ``trust`` (the decoding weights) have shape (languages, classifiers). ``weights`` has shape
    (features, classifiers).
    """

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def identify(self, text: bytes) -> tuple[str, float, bool]:
        """Return the predicted language, its normalized likelihood, and whether the prediction is ambiguous."""
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="replace"))
        ):
            return UNDETERMINED, 0.0, True
        losses = np.logaddexp(
            0, -self.code * _margins(self.weights, ngram_features(text))
        )
        distances = (self.trust * losses).sum(axis=1)
        likelihoods = np.exp(distances.min() - distances)
        runner_up, best = np.sort(np.r_[0, likelihoods / likelihoods.sum()])[-2:]
        return (
            self.languages[distances.argmin()],
            float(best),
            bool(best - runner_up < AMBIGUITY_MARGIN),
        )


def fit_language_model(
    train_df: DataFrame, label: str = "lang", limits: SampleLimits = SampleLimits()
) -> LanguageModel:
    """Fit a model on a sample capped by ``limits``. Rows missing ``text`` or ``label`` are ignored."""
    texts, labels = draw_sample(train_df, label, limits)
    languages, classes = np.unique(np.array(labels, str), return_inverse=True)
    codewords = build_codewords(len(languages))
    rng = np.random.default_rng(0)

    # Augment the training set with a short snippet of each text to calibrate the margins for short inputs.
    starts = [rng.integers(max(len(text) - SNIPPET_BYTES, 1)) for text in texts]
    snippets = [
        text[start : start + SNIPPET_BYTES] for text, start in zip(texts, starts)
    ]
    examples = list(map(ngram_features, texts + snippets))
    classes = np.tile(classes, 2)

    weights = np.zeros((1 << FEATURE_BITS, codewords.shape[1]), np.float32)
    for epoch in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            (indices, values), targets = examples[i], codewords[classes[i]]
            residuals = (targets - np.tanh(_margins(weights, examples[i]) / 2)) / 2
            weights[indices] += np.outer(
                values, residuals * (LEARNING_RATE / (1 + epoch))
            )

    n_correct = np.ones_like(codewords)
    for example, class_id in zip(examples, classes):
        n_correct[class_id] += codewords[class_id] * _margins(weights, example) > 0
    return LanguageModel(
        languages.tolist(),
        codewords,
        weights,
        n_correct / n_correct.mean(axis=1, keepdims=True),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's language from its full text, without a shuffle.

    Returns ``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``. The result is ``und`` with score 0 if
    the text is null or has no letters, or if the model had no training data. Ties are broken alphabetically and
    flagged as ambiguous.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = "struct<lang_pred: string, score: double, ambiguous: boolean>"
    prediction = apply_text_udf(
        spark,
        lambda text: broadcast_model.value.identify(text),
        result_type,
        F.col("text"),
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("found"))
        .select("doc_id", "found.*")
    )


def build_codewords(n_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language, approximately maximizing the minimum Hamming distance."""
    if n_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        split_masks = np.arange(1, 2 ** max(n_languages - 1, 1))
        return np.float32(2 * (split_masks >> np.arange(n_languages)[:, None] & 1) - 1)
    balanced_signs = np.float32(np.arange(n_languages) % 2 * 2 - 1)
    columns = np.tile(balanced_signs[:, None], math.ceil(10 * math.log2(n_languages)))
    candidates = (
        np.random.default_rng(seed).permuted(columns, axis=0)
        for seed in range(RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def ngram_features(text: bytes) -> Features:
    """Return a sparse unit vector: n-gram bucket indices and the square roots of their relative frequencies."""
    data = np.frombuffer(b" " + text.lower() + b" ", np.uint8)
    if len(data) <= CHUNK_BYTES:
        indices, counts = np.unique(_chunk_buckets(data, 0), return_counts=True)
    else:
        chunks = (
            _chunk_buckets(data, start) for start in range(0, len(data), CHUNK_BYTES)
        )
        bucket_counts = sum(
            np.bincount(chunk, minlength=1 << FEATURE_BITS) for chunk in chunks
        )
        indices = np.flatnonzero(bucket_counts)
        counts = bucket_counts[bucket_counts > 0]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _chunk_buckets(data: np.ndarray, start: int) -> np.ndarray:
    """Return the hash buckets of the n-grams that start within one chunk."""
    hashes_by_order = ngram_hashes(
        data[start : start + CHUNK_BYTES + NGRAM_ORDERS.stop], NGRAM_ORDERS
    )
    return hashes_to_buckets(
        np.concatenate([hashes[:CHUNK_BYTES] for hashes in hashes_by_order]),
        FEATURE_BITS,
    )


def _margins(weights: np.ndarray, example: Features) -> np.ndarray:
    indices, values = example
    return values @ weights.take(indices, axis=0)
