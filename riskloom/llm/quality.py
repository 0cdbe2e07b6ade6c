"""Quality filtering with fixed length and repetition thresholds, plus outlier detection per language and source."""

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.llm.batches import apply_text_udf
from riskloom.llm.documents import text_or_empty
from riskloom.llm.lookups import Lookup
from riskloom.llm.robust_covariance import (
    chi_squared_quantile,
    estimate_model_bytes,
    fit_robust_covariance,
    squared_distance,
)
from riskloom.sources.workspace import materialize

WINDOW_WORDS = 5

# Statistics computed from byte counts. In UTF-8, every character has exactly one byte outside 0x80 to 0xBF.
COUNTED_BYTES = {
    "word_chars": set(range(256))
    - set(range(0x80, 0xC0))
    - set(string.whitespace.encode()),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
    "n_stops": set(b".,;:!?"),
}
BYTE_CLASS_MATRIX = np.array(
    [[byte in byte_set for byte in range(256)] for byte_set in COUNTED_BYTES.values()],
    np.int64,
)
STATISTICS = (
    "n_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    *COUNTED_BYTES,
)

# Feature expressions, each mapped to the smallest deviation that reflects quality rather than noise.
# Square roots stabilize the variance of ratios. Length is not a feature, as long documents are not low quality.
FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.08,
    "sqrt(n_symbols / word_chars)": 0.025,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_digits / word_chars)": 0.1,
    "sqrt(n_stops / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.12,
    "sqrt(n_repeat_words / n_words)": 0.12,
    "sqrt(n_echoes / n_words)": 0.05,
}

# Word count at which sampling noise in the statistics equals their total variance across long texts.
NOISY_WORDS = 30


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds, the false positive rate of the outlier test, and the minimum group size to fit a model."""

    least_words: int = 10
    most_repeat_percent: int = 20
    false_alarms: float = 1e-4
    least_group_rows: int = 50


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute ``STATISTICS`` over the full text.

    Blank lines are ignored, and ``n_dup_lines`` counts lines identical to an earlier one. ``n_repeat_words`` counts
    words covered by a repeated word 5-gram, including its first occurrence. ``n_echoes`` counts words identical to
    the preceding word.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(zip(*(islice(words, offset, None) for offset in range(WINDOW_WORDS))))
    ngram_counts, n_repeat_words = Counter(ngrams), 0
    if len(ngram_counts) < len(ngrams):
        is_repeated = np.fromiter(map(ngram_counts.get, ngrams), np.int64) > 1
        n_repeat_words = np.count_nonzero(
            np.convolve(is_repeated, np.ones(WINDOW_WORDS))
        )
    n_adjacent_dups = sum(map(eq, words, words[1:]))
    class_counts = BYTE_CLASS_MATRIX @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        n_repeat_words,
        n_adjacent_dups,
        *class_counts.tolist(),
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, squared Mahalanobis ``distance`` and ``kept`` for each row.

    Documents that violate a fixed threshold, including null and empty texts, are flagged ``base_failed``: they are
    rejected, get a null distance and are excluded from fitting. The rest are scored against the robust covariance
    model for their ``lang`` and ``source``, with null treated as a regular group key. Groups that are too small fall
    back to the language model, then to the corpus model. If the corpus is also too small, the distance is null and
    the document is kept. Rows are not deduplicated.
    """
    require_columns(docs, ["doc_id"])
    return _assess(docs, ["doc_id"], rules).select(
        "document.*", *STATISTICS, "base_failed", "distance", "kept"
    )


def drop_poor_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all their original columns."""
    return _assess(docs, ["*"], rules).where("kept").select("document.*")


def _assess(
    docs: DataFrame, passthrough_cols: Sequence[str], rules: QualityRules
) -> DataFrame:
    require_columns(docs, ["text", "lang", "source"])
    result_type = f"struct<{', '.join(f'{name}: long' for name in STATISTICS)}>"
    statistics = apply_text_udf(
        docs.sparkSession, text_statistics, result_type, text_or_empty()
    ).alias("statistics")
    stats_df = docs.select(
        F.struct(*passthrough_cols).alias("document"), _scopes(), statistics
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeat_percent * n_words
    base_failed = (n_words < max(rules.least_words, 1)) | is_repetitive
    feature_vector = F.when(~base_failed, F.array(*map(F.expr, FEATURE_RESOLUTIONS)))
    df = materialize(
        stats_df.select("document", "scopes", "statistics.*"), "text-statistics"
    )
    df = df.withColumns({"base_failed": base_failed, "point": feature_vector})

    features = materialize(
        df.where("NOT base_failed").select("scopes", "point"), "points"
    )
    features_by_scope = features.select(F.explode("scopes").alias("scope"), "point")
    models = fit_robust_covariance(
        features_by_scope, list(FEATURE_RESOLUTIONS.values()), rules.least_group_rows
    )

    distance = (
        squared_distance(len(FEATURE_RESOLUTIONS)) * n_words / (n_words + NOISY_WORDS)
    )
    group_models = _select_most_specific_models(
        models, features.select("scopes").distinct()
    )
    df = group_models.join(
        df.withColumn("scope", F.col("scopes")[0]), ["scope"], "left"
    )
    df = df.withColumn("distance", distance)
    is_outlier = F.col("distance") > chi_squared_quantile(
        1 - rules.false_alarms, len(FEATURE_RESOLUTIONS)
    )
    return df.withColumn("kept", ~F.col("base_failed") & ~is_outlier.eqNullSafe(True))


def _select_most_specific_models(models: Lookup, groups: DataFrame) -> Lookup:
    """Select the first available model in each group's ``scopes``, keyed by the group's most specific scope."""
    fallbacks = groups.select(
        F.col("scopes")[0].alias("own"), F.posexplode("scopes").alias("level", "scope")
    )
    estimate = F.min_by(F.struct("center", "whitening"), "level").alias("estimate")
    selected = (
        models.join(fallbacks, ["scope"])
        .groupBy(F.col("own").alias("scope"))
        .agg(estimate)
    )
    return Lookup.store(
        selected.select("scope", "estimate.*"),
        "covariances",
        estimate_model_bytes(len(FEATURE_RESOLUTIONS)),
    )


def _scopes() -> Column:
    """Build a document's group keys from most to least specific: language and source, language, whole corpus."""
    key_parts = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    return F.array(
        *(F.to_json(F.slice(key_parts, 1, n_parts)) for n_parts in (2, 1, 0))
    ).alias("scopes")
