"""Tests for quality statistics against a Python reference, and for robust estimates on contaminated synthetic data."""

from collections import Counter

import numpy as np
import pytest

from riskloom.llm.quality import assess_quality
from riskloom.llm.robust_covariance import chi_squared_quantile, fit_robust_covariance
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, rows

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.mark.parametrize(
    "share, degrees, published",
    [(0.5, 2, 1.386), (0.975, 7, 16.013), (0.999, 3, 16.266)],
)
def test_chi_squared_quantiles_match_published_tables(share, degrees, published):
    assert chi_squared_quantile(share, degrees) == pytest.approx(published, abs=1e-3)


def test_covariance_estimate_is_robust_to_one_third_outliers(table):
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.8], [0.8, 2]])
    inliers = rng.multivariate_normal([3, -1], covariance, 4000)
    outliers = rng.normal([9, -9], 1, (2000, 2))
    points = (
        [("mixed", point) for point in np.r_[inliers, outliers]]
        + [("equal", [5, 5])] * 60
        + [("few", [0, 0])]
    )
    estimates = fit_robust_covariance(
        table(points, "scope string, point array<double>"), [0.01, 0.01], 50
    ).table.collect()
    whitening_matrices = {
        row.scope: np.reshape(row.whitening, (2, 2)) for row in estimates
    }
    actual = {
        scope: np.linalg.inv(whitening.T @ whitening)
        for scope, whitening in whitening_matrices.items()
    }
    assert {row.scope: row.center for row in estimates} == {
        "mixed": pytest.approx([3, -1], abs=0.1),
        "equal": [5, 5],
    }
    np.testing.assert_allclose(actual["mixed"], covariance, rtol=0.2)
    np.testing.assert_allclose(actual["equal"], np.eye(2) * 1e-4, atol=1e-9)


def test_edge_case_statistics_match_reference_and_small_corpus_uses_only_fixed_thresholds(
    documents,
):
    ngram = "a b c d e "
    boundary_texts = [
        ngram * 2 + generate_text(0, 40),
        ngram * 2 + generate_text(0, 39),
        generate_text(0, 10),
        generate_text(0, 9),
    ]
    all_rows = EDGE_CASE_ROWS + rows(
        enumerate([*boundary_texts, "x " * 11, "l m\n \nl m\n \nl m\r\nl m"], 100)
    )
    actual = assess_quality(documents(all_rows)).collect()
    expected = Counter(
        (doc_id, *plain.compute_base_statistics(text)) for doc_id, text, *_ in all_rows
    )
    assert (
        Counter(
            (row.doc_id, *(row[name] for name in BASE_STAT_COLUMNS)) for row in actual
        )
        == expected
    )
    assert all(row.distance is None and row.kept != row.base_failed for row in actual)


def test_detects_outliers_per_language_and_source(documents):
    def generate_tabular_text(seed):
        return generate_text(seed, 200).replace(" ", " | ")

    prose_rows = rows((n, generate_text(n, 12 + 3 * n)) for n in range(200)) + rows(
        [(200, generate_text(0, 30_000))]
    )
    tabular_rows = rows(
        ((300 + n, generate_tabular_text(n)) for n in range(60)), source=None
    )
    small_group_rows = rows([(400, generate_text(1, 200))], source="rare") + rows(
        [(401, generate_text(2, 200))], lang=None
    )
    outlier_rows = [
        *rows(
            [
                (-1, generate_tabular_text(-1)),
                (-2, generate_text(3, 200).upper()),
                (-3, generate_text(4, 900).replace(" ", "")),
            ]
        ),
        *rows([(-4, generate_text(5, 200))], source=None),
        *rows([(-5, generate_tabular_text(-5))], source="rare"),
        *rows([(-6, generate_tabular_text(-6))], lang=None),
        *rows(
            [(-7, " ".join(f"{word} {word}" for word in generate_text(7, 30).split()))]
        ),
    ]
    actual = assess_quality(
        documents(prose_rows + tabular_rows + small_group_rows + outlier_rows)
    ).collect()
    assert not any(row.base_failed for row in actual)
    assert {row.doc_id for row in actual if not row.kept} == {
        row[0] for row in outlier_rows
    }
