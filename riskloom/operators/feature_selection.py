"""Feature selection: rank features by AUC and drop those highly correlated with a higher-ranked one."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row

from riskloom.columns import quoted, require_columns
from riskloom.operators.correlations import correlations
from riskloom.operators.reshape import stack_values
from riskloom.operators.separation import count_concordant_pairs
from riskloom.sources.tables import inline_table

KEPT = "kept"
REDUNDANT = "redundant"
UNUSABLE = "unusable"
CORRELATION_LIMIT = 0.7

SELECTION_SCHEMA = "feature string, pos int, auc double, status string, replaced_by string, correlation double"


def select_features(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_corr: float = CORRELATION_LIMIT,
) -> DataFrame:
    """Return each candidate ``feature`` with its ``pos``, its ``auc`` against ``label`` and its selection ``status``.

    AUC is reported as max(AUC, 1 - AUC). A feature is unusable if it is constant or its AUC is undefined. The rest
    are selected greedily by descending AUC, compared exactly, with ties broken by position. A feature is redundant
    if its absolute correlation with a selected feature exceeds ``max_corr``; ``replaced_by`` is the first such
    feature and ``correlation`` is the pair's correlation. Only per-feature and per-pair statistics are collected
    to the driver.
    """
    require_columns(df, [*features, label])
    if not 0 <= max_corr <= 1 or not features or len(set(features)) < len(features):
        raise ValueError(
            "feature selection needs distinct candidates and a correlation limit from 0 to 1"
        )
    pair_counts = count_concordant_pairs(
        stack_values(df, features, [quoted(label)]), ["pos"], label
    ).collect()
    auc = {row.pos: _folded_auc(row) for row in pair_counts if row.n_bad and row.n_good}
    usable = [row for row in pair_counts if row.pos in auc and row.least < row.greatest]
    usable.sort(key=lambda row: (-auc[row.pos], row.pos))

    ranked = [features[row.pos] for row in usable]
    max_abs_values = [max(-row.least, row.greatest) for row in usable]
    pairs = (
        correlations(df, ranked, max_abs_values).collect() if len(ranked) > 1 else []
    )
    high_correlations = {
        (ranked[a], ranked[b]): corr for a, b, corr in pairs if abs(corr) > max_corr
    }

    selected = []
    results = dict.fromkeys(features, (UNUSABLE, None, None))
    for feature in ranked:
        replaced_by = next(
            (other for other in selected if (other, feature) in high_correlations), None
        )
        if replaced_by is None:
            selected.append(feature)
            results[feature] = (KEPT, None, None)
        else:
            results[feature] = (
                REDUNDANT,
                replaced_by,
                high_correlations[replaced_by, feature],
            )
    rows = [
        (name, pos, float(auc[pos]) if pos in auc else None, *results[name])
        for pos, name in enumerate(features)
    ]
    return inline_table(df.sparkSession, rows, SELECTION_SCHEMA)


def _folded_auc(counts: Row) -> Fraction:
    auc = Fraction(int(counts.half_wins), 2 * counts.n_bad * counts.n_good)
    return max(auc, 1 - auc)
