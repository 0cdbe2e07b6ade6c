"""DuckDB SQL equivalents of the feature queries."""

from riskloom.plans.lender import FEATURES
from riskloom.plans.lender_sql import (
    APPLY_BIN,
    FIT_BIN,
    IN_KNOWN_SPLIT,
    DEDUPLICATED_MESSAGES,
    number,
    auc_ks_sql,
    unpivot_sql,
    vectors,
    config_cte,
)

_FEATURE_VALUES = unpivot_sql("loan_features")

COERCE_NUMERIC = f"""
SELECT uid, biz_date, {", ".join(f"{number(name)} AS {name}" for name in FEATURES)} FROM loan_features"""

_CHECK_PREDICATES = {
    "repeated_key": "count(*) OVER (PARTITION BY uid, biz_date) = 1",
    "unknown_split": IN_KNOWN_SPLIT,
    "bad_label": "label IN (0, 1)",
    "bad_label2": "label2 IN (0, 1)",
    "bad_label_wgt": "label_wgt >= 0",
    "bad_label2_wgt": "label2_wgt >= 0",
    "bad_number": " AND ".join(
        f"({name} IS NULL OR {number(name)} IS NOT NULL)" for name in FEATURES
    ),
}

VALIDATE_FEATURE_TABLE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) FILTER (passes IS NOT TRUE) AS failed_rows, count(*) AS total_rows
    FROM (SELECT {condition} AS passes FROM loan_features)"""
    for name, condition in _CHECK_PREDICATES.items()
)

FEATURE_MOMENTS = f"""
SELECT name AS feature, pos, count(x) AS n_values, count(*) - count(x) AS n_missing,
       avg(x) AS mean, stddev_samp(x) AS std
FROM {_FEATURE_VALUES} GROUP BY ALL"""

QUANTILE_EDGES = f"""{config_cte()}
SELECT name AS feature, CAST(unnest(range(len(edges))) AS INTEGER) AS idx, unnest(edges) AS edge FROM config"""

FIT_FEATURE_CONFIG = f"""{config_cte()}
SELECT name AS feature, pos, mean, std, CAST(len(edges) AS INTEGER) AS n_edges,
       edges[1] AS low_edge, edges[-1] AS high_edge, bin_mean, bin_std
FROM config"""

FEATURE_BIN_COUNTS = f"""{config_cte()}
SELECT name AS feature, CAST(coalesce(bin, -1) AS INTEGER) AS bin,
       count(*) FILTER (rule = 'fit') AS fit_rows, count(*) FILTER (rule = 'apply') AS apply_rows
FROM (SELECT name, {FIT_BIN} AS bin, 'fit' AS rule FROM fitted JOIN config USING (name)
      UNION ALL SELECT name, {APPLY_BIN}, 'apply' FROM fitted JOIN rounded USING (name)
      UNION ALL SELECT name, unnest(range(-1, greatest(len(edges) - 1, 0))), 'none' FROM config)
GROUP BY 1, 2"""

_VECTORS_BY_POSITION = f"SELECT uid, biz_date, train_test, pos, f, f_nan, f_qcut FROM {vectors('loan_features')}"

FEATURE_VECTORS = f"{config_cte()} {_VECTORS_BY_POSITION}"

FEATURE_VECTORS_TRAIN_FIT = f"""{config_cte("(FROM loan_features WHERE train_test = 'train')")} {_VECTORS_BY_POSITION}"""


def _standardized_bins_sql(bin_expr: str, config_table: str) -> str:
    return f"""{config_cte()}
    SELECT uid, biz_date, pos, CAST(number AS INTEGER) AS bin,
           coalesce((number - bin_mean) / nullif(bin_std, 0), 0) AS f_qcut
    FROM (SELECT *, {bin_expr} AS number FROM {_FEATURE_VALUES} JOIN {config_table} USING (name, pos))"""


STANDARDIZE_FIT_BINS = _standardized_bins_sql(FIT_BIN, "config")
STANDARDIZE_APPLIED_BINS = _standardized_bins_sql(APPLY_BIN, "rounded")

_FEATURES_WITH_BOTH_LABELS = f"""(
    SELECT *, name AS feature, unnest(['label', 'label2']) AS target, unnest([label, label2]) AS y
    FROM {_FEATURE_VALUES} WHERE {IN_KNOWN_SPLIT})"""

FEATURE_AUC_KS = f"""
SELECT feature, train_test, target, n_rows, auc, ks FROM {auc_ks_sql(_FEATURES_WITH_BOTH_LABELS, "feature, train_test, target")}"""

BIN_LABEL_RATES = f"""{config_cte()}
SELECT name AS feature, train_test, CAST(if(x IS NULL, -1, coalesce({FIT_BIN}, 0)) AS INTEGER) AS bin,
       count(*) AS size, avg(label) FILTER (label IN (0, 1)) AS mean, avg(label2) FILTER (label2 IN (0, 1)) AS mean2
FROM {_FEATURE_VALUES} JOIN config USING (name) WHERE {IN_KNOWN_SPLIT} GROUP BY 1, 2, 3"""

FEATURE_DRIFT_BY_MONTH = f"""
WITH cleaned AS {_FEATURE_VALUES},
baseline AS (SELECT name, favg(x) AS m, stddev_samp(x) AS s FROM cleaned WHERE train_test = 'train' GROUP BY name)
SELECT biz_date[:7] AS month, name AS feature, count(*) AS size, 1 - count(x) / count(*) AS missing_rate,
       favg(x) AS mean, stddev_samp(x) AS std, (mean - any_value(m)) / nullif(any_value(s), 0) AS shift
FROM cleaned LEFT JOIN baseline USING (name) GROUP BY 1, 2"""

FEED_BIN_SHIFT = f"""{config_cte()}
SELECT name AS feature,
       CAST(CASE WHEN x IS NULL THEN -1 WHEN len(edges) = 0 OR x < edges[1] THEN -2 WHEN x > edges[-1] THEN -3
                 ELSE coalesce({APPLY_BIN}, 0) END AS INTEGER) AS bin,
       count(*) FILTER (side = 'base') AS base_rows, count(*) FILTER (side = 'feed') AS feed_rows,
       base_rows / (SELECT greatest(count(*), 1) FROM loan_features) AS base_share,
       feed_rows / (SELECT greatest(count(DISTINCT msg_id), 1) FROM feature_feed) AS feed_share
FROM (SELECT name, x, 'base' AS side FROM fitted UNION ALL SELECT name, x, 'feed' FROM {unpivot_sql(DEDUPLICATED_MESSAGES)})
JOIN rounded USING (name) GROUP BY 1, 2"""

SPLIT_OVERLAP = f"""
SELECT train_test, other_split, count(DISTINCT uid) AS people, count(DISTINCT uid) FILTER (is_shared) AS shared_people,
       count(*) AS n_rows, count(*) FILTER (is_shared) AS shared_rows
FROM (SELECT uid, train_test, unnest(['train', 'testA', 'testB']) AS other_split FROM loan_features WHERE {IN_KNOWN_SPLIT})
LEFT JOIN (SELECT DISTINCT uid, train_test AS other_split, true AS is_shared FROM loan_features)
    USING (uid, other_split)
WHERE other_split <> train_test GROUP BY ALL"""
