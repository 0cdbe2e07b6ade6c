"""DuckDB SQL equivalents of the score queries."""

from itertools import combinations

from riskloom.plans.lender import SCORES
from riskloom.plans.lender_sql import (
    IN_KNOWN_SPLIT,
    edges,
    round_four_places,
    threshold_auc_sql,
    latest_known_label,
    auc_ks_sql,
    unpivot_sql,
)

_LOANS = f"(SELECT *, biz_date[:7] AS month FROM loan_scores WHERE {IN_KNOWN_SPLIT})"
_TEST_LOANS = "(FROM loan_scores WHERE train_test = 'testB')"


def _scores_with_default_label(loans: str) -> str:
    return f"(SELECT *, name AS score, label AS y FROM {unpivot_sql(loans, SCORES)})"


def _scores_with_both_labels(loans: str) -> str:
    targets = "unnest(['label', 'label2']) AS target, unnest([label, label2]) AS y"
    return f"(SELECT *, name AS score, {targets} FROM {unpivot_sql(loans, SCORES)})"


def _auc_ks_report_sql(loans: str, group_col: str) -> str:
    metric_exprs = ", ".join(
        f"max({round_four_places(metric)}) FILTER (score = '{score}') AS {score}_{metric}"
        for metric in ("ks", "auc")
        for score in SCORES
    )
    return f"""
    SELECT {group_col} AS "group", max(size) AS size, max(mean) AS mean, {metric_exprs}
    FROM {auc_ks_sql(_scores_with_default_label(loans), f"{group_col}, score")}
    WHERE {group_col} IS NOT NULL GROUP BY {group_col} ORDER BY {group_col}"""


AUC_KS_REPORT = _auc_ks_report_sql(_LOANS, "train_test")
AUC_KS_REPORT_BY_DATE = _auc_ks_report_sql(_LOANS, "biz_date")
AUC_KS_REPORT_BY_CHANNEL = _auc_ks_report_sql(_TEST_LOANS, "channel")

SCORE_SUMMARY = f"""
SELECT score, target, size AS total_rows, n_scored AS scored_rows,
       {round_four_places("auc")} AS auc, {round_four_places("ks")} AS ks
FROM {auc_ks_sql(_scores_with_both_labels("loan_scores"), "score, target")}"""

_VALID_SCORES = (
    f"(FROM {_scores_with_default_label(_LOANS)} WHERE x IS NOT NULL AND y IN (0, 1))"
)
_ROC_CURVES = f"""(
    SELECT DISTINCT train_test, score, x + 0.0 AS threshold,
           CAST(sum(y) OVER down AS BIGINT) AS tp, CAST(sum(1 - y) OVER down AS BIGINT) AS fp,
           sum(y) OVER whole AS n_bad, sum(1 - y) OVER whole AS n_good
    FROM {_VALID_SCORES}
    WINDOW whole AS (PARTITION BY train_test, score), down AS (PARTITION BY train_test, score ORDER BY x DESC))"""

ROC_CURVE = f"""
SELECT train_test, score, threshold, tp, fp, tp / nullif(n_bad, 0) AS tpr, fp / nullif(n_good, 0) AS fpr
FROM {_ROC_CURVES}"""

_KS_POINTS = f"""(
    SELECT score, threshold AS cutoff, tp * n_good >= fp * n_bad AS high_is_bad
    FROM {_ROC_CURVES} WHERE train_test = 'train' AND n_bad > 0 AND n_good > 0
    QUALIFY row_number() OVER (PARTITION BY score ORDER BY abs(tp * n_good - fp * n_bad) DESC, threshold DESC) = 1)"""

KS_CUTOFFS = f"""
SELECT score, train_test, cutoff, high_is_bad, count(*) AS n_rows, count(*) FILTER (flag = 1) AS flagged,
       avg(flag) FILTER (y = 1) AS bad_caught, avg(flag) FILTER (y = 0) AS good_lost
FROM (SELECT *, CAST(if(high_is_bad, x >= cutoff, x < cutoff) AS INTEGER) AS flag
      FROM {_VALID_SCORES} JOIN {_KS_POINTS} USING (score))
GROUP BY ALL"""

SCORE_SWAP_SETS = f"""
WITH today AS (
    SELECT train_test, label, {", ".join(SCORES[1:])}, if(high_is_bad, old_prob < cutoff, old_prob >= cutoff) AS passed
    FROM (SELECT *, 'old_prob' AS score FROM {_LOANS}) JOIN {_KS_POINTS} USING (score)
    WHERE isfinite(old_prob) AND label IN (0, 1)),
challenged AS (
    SELECT *, if(high_is_bad, x < cutoff, x >= cutoff) AS passes
    FROM {unpivot_sql("today", SCORES[1:])} JOIN {_KS_POINTS} ON name = score WHERE x IS NOT NULL)
SELECT name AS challenger, train_test,
       CASE WHEN passed AND passes THEN 'approved' WHEN passed THEN 'swap_out' WHEN passes THEN 'swap_in'
            ELSE 'declined' END AS decision,
       count(*) AS n_rows, count(*) FILTER (label = 1) AS n_bad, avg(label) AS bad_rate
FROM challenged GROUP BY ALL"""

PROBABILITY_CALIBRATION = f"""
SELECT train_test, target, CAST(len([i FOR i IN range(1, 20) IF i / 20 < x]) AS INTEGER) AS band, count(*) AS n_rows,
       sum(w * x) / sum(w) AS mean_prob, sum(w * y) / sum(w) AS bad_rate, CAST(sum(w) AS BIGINT) AS weight
FROM (SELECT train_test, unnest(['label', 'label2']) AS target, unnest([label, label2]) AS y,
             unnest([old_prob, old_prob2]) AS x, unnest([label_wgt, label2_wgt]) AS w FROM {_LOANS})
WHERE x BETWEEN 0 AND 1 AND y IN (0, 1) AND w > 0 GROUP BY train_test, target, band"""

_POPULATIONS = {
    "train_test": _LOANS,
    "biz_date": _LOANS,
    "channel": _TEST_LOANS,
    "product": _TEST_LOANS,
}

GROUP_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {dimension} AS "group", count(*) AS size,
           avg(label) FILTER (label IN (0, 1)) AS mean, avg(label2) FILTER (label2 IN (0, 1)) AS mean2
    FROM {loans} WHERE {dimension} IS NOT NULL GROUP BY {dimension}"""
    for dimension, loans in _POPULATIONS.items()
)

WEIGHTED_LOG_LOSS = f"""
SELECT train_test, count(*) AS n_rows,
       sum(-label_wgt * ln(if(label = 1, p, 1 - p))) / n_rows AS loss,
       sum(-label2_wgt * ln(if(label2 = 1, p2, 1 - p2))) / n_rows AS loss2, loss + loss2 AS total
FROM (SELECT *, least(greatest(old_prob, 1e-7), 1 - 1e-7) AS p, least(greatest(old_prob2, 1e-7), 1 - 1e-7) AS p2
      FROM {_LOANS})
WHERE isfinite(old_prob) AND isfinite(old_prob2) AND label IN (0, 1) AND label2 IN (0, 1)
  AND label_wgt >= 0 AND label2_wgt >= 0
GROUP BY train_test"""

_PROBABILITY_BY_TARGET = f"""(
    SELECT train_test, unnest(['label', 'label2']) AS target, unnest([label, label2]) AS y,
           unnest([old_prob, old_prob2]) AS x
    FROM {_LOANS})"""

THRESHOLD_AUC = f"SELECT train_test, target, n_rows, auc FROM {threshold_auc_sql(_PROBABILITY_BY_TARGET, 'train_test, target')}"

CUTOFF_SWEEP = f"""
SELECT train_test, step, step / 199 AS threshold,
       count(*) FILTER (old_prob > step / 199 AND label = 1) AS tp,
       count(*) FILTER (old_prob > step / 199 AND label = 0) AS fp,
       count(*) FILTER (old_prob <= step / 199 AND label = 1) AS fn,
       count(*) FILTER (old_prob <= step / 199 AND label = 0) AS tn,
       (tp + tn) / count(*) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM (SELECT train_test, old_prob, label, CAST(unnest(range(200)) AS INTEGER) AS step
      FROM {_LOANS} WHERE isfinite(old_prob) AND label IN (0, 1))
GROUP BY train_test, step"""

CLASSIFICATION_REPORT = """
WITH graded AS (FROM loan_scores WHERE grade_final IS NOT NULL AND grade_given IS NOT NULL),
truths AS (
    SELECT grade_final AS class_name, count(*) AS n, avg(CAST(grade_final = grade_given AS INTEGER)) AS found
    FROM graded GROUP BY ALL),
calls AS (
    SELECT grade_given AS class_name, avg(CAST(grade_final = grade_given AS INTEGER)) AS held
    FROM graded GROUP BY ALL),
classes AS (
    SELECT class_name, coalesce(held, 0) AS p, coalesce(found, 0) AS r,
           if(p + r > 0, 2 * p * r / (p + r), 0) AS f, coalesce(n, 0) AS size
    FROM truths FULL JOIN calls USING (class_name))
SELECT 'class' AS kind, class_name, p AS "precision", r AS recall, f AS f1, size AS support FROM classes
UNION ALL
SELECT 'accuracy', '', avg(hit), avg(hit), avg(hit), count(*)
FROM (SELECT CAST(grade_final = grade_given AS INTEGER) AS hit FROM graded) HAVING count(*) > 0
UNION ALL
SELECT 'macro avg', '', avg(p), avg(r), avg(f), CAST(sum(size) AS BIGINT) FROM classes HAVING count(*) > 0
UNION ALL
SELECT 'weighted avg', '', sum(p * size) / sum(size), sum(r * size) / sum(size), sum(f * size) / sum(size),
       CAST(sum(size) AS BIGINT)
FROM classes HAVING count(*) > 0"""

ACCURACY = f"""
SELECT train_test, count(grade_final || grade_given) AS n_rows,
       count(*) FILTER (grade_final = grade_given) / nullif(n_rows, 0) AS accuracy
FROM {_LOANS} GROUP BY train_test"""

_LOANS_REPEATED_BY_WEIGHT = f"""(
    SELECT * REPLACE (if(label_wgt > 0, label, NULL) AS label), unnest(range(greatest(label_wgt, 1))) FROM {_LOANS})"""

WEIGHTED_AUC_KS = f"""
SELECT train_test, score, n_bad AS bad_weight, n_good AS good_weight, auc, ks
FROM {auc_ks_sql(_scores_with_default_label(_LOANS_REPEATED_BY_WEIGHT), "train_test, score")}"""

AUC_KS_BY_MONTH_PRODUCT = f"""
SELECT train_test, month, product, score, target, size, n_rows, auc, ks
FROM {auc_ks_sql(_scores_with_both_labels(_LOANS), "train_test, month, product, score, target")} WHERE product IS NOT NULL"""

ROLLING_AUC_KS = f"""
WITH dated AS (
    SELECT biz_date, TRY_CAST(biz_date AS DATE) AS day, old_prob AS x, label AS y FROM {_LOANS}
    WHERE CAST(TRY_CAST(biz_date AS DATE) AS VARCHAR) = biz_date AND len(biz_date) = 10
      AND isfinite(old_prob) AND label IN (0, 1)),
windows AS (
    SELECT ends.biz_date, x, y
    FROM (SELECT DISTINCT biz_date, day FROM dated) ends JOIN dated ON dated.day BETWEEN ends.day - 27 AND ends.day)
SELECT biz_date, n_rows, n_bad, auc, ks FROM {auc_ks_sql("windows", "biz_date")}"""

_SCORE_PAIRS = " UNION ALL ".join(f"""
    SELECT '{a}' AS score_a, '{b}' AS score_b, unnest(['a', 'b']) AS side, unnest([{a}, {b}]) AS x,
           if(train_test = 'testB' AND isfinite({a}) AND isfinite({b}), label, NULL) AS y
    FROM loan_scores""" for a, b in combinations(sorted(SCORES), 2))

COMPARE_SCORES_COMMON_ROWS = f"""
SELECT score_a, score_b, max(n_rows) AS n_rows,
       max(auc) FILTER (side = 'a') AS auc_a, max(auc) FILTER (side = 'b') AS auc_b,
       max(ks) FILTER (side = 'a') AS ks_a, max(ks) FILTER (side = 'b') AS ks_b
FROM {auc_ks_sql(f"({_SCORE_PAIRS})", "score_a, score_b, side")} GROUP BY ALL"""

SCORE_BAND_PROFILE = f"""
WITH scored AS {_scores_with_default_label(_LOANS)}
SELECT score, train_test,
       CAST(if(x IS NULL, -1, coalesce(len([e FOR e IN edges[2:-2] IF e < x]), 0)) AS INTEGER) AS band,
       count(*) AS size, count(*) FILTER (y IN (0, 1)) AS n_known, count(*) FILTER (y = 1) AS n_bad,
       n_bad / nullif(n_known, 0) AS bad_rate
FROM scored LEFT JOIN {edges("(FROM scored WHERE train_test = 'train')")} USING (pos)
GROUP BY score, train_test, band"""

_STORED_AND_LATEST_LABELS = f"""(
    SELECT month, name AS score, x, unnest(['stored', 'latest']) AS basis,
           unnest([label, coalesce(reported_label, label)]) AS y
    FROM {unpivot_sql(_LOANS, SCORES)} LEFT JOIN {latest_known_label("label")} USING (uid, biz_date))"""

AUC_KS_LATEST_LABELS = f"""
SELECT month, score, basis, n_rows, auc, ks FROM {auc_ks_sql(_STORED_AND_LATEST_LABELS, "month, score, basis")}"""

AUC_STANDARD_ERRORS = f"""
WITH placed AS (
    SELECT *, (sum(1 - y) OVER up - sum(1 - y) OVER tied / 2) / nullif(sum(1 - y) OVER whole, 0) AS good_below,
           (sum(y) OVER up - sum(y) OVER tied / 2) / nullif(sum(y) OVER whole, 0) AS bad_below
    FROM (SELECT product, score, x, if(x IS NOT NULL AND y IN (0, 1), y, NULL) AS y
          FROM {_scores_with_default_label(_TEST_LOANS)} WHERE product IS NOT NULL)
    WINDOW whole AS (PARTITION BY product, score), up AS (PARTITION BY product, score ORDER BY x),
           tied AS (PARTITION BY product, score, x))
SELECT product, score, count(*) FILTER (y = 1) AS n_bad, count(*) FILTER (y = 0) AS n_good,
       0.5 + abs(avg(good_below) FILTER (y = 1) - 0.5) AS auc,
       if(least(n_bad, n_good) < 20, NULL,
          sqrt(var_samp(good_below) FILTER (y = 1) / n_bad + var_samp(bad_below) FILTER (y = 0) / n_good)) AS std_error
FROM placed GROUP BY product, score"""
