"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from riskloom.plans.lender_sql import (
    LATEST_UPLOADS,
    IN_KNOWN_SPLIT,
    KEYED_MESSAGES,
    DEDUPLICATED_MESSAGES,
    threshold_auc_sql,
    number,
    unpivot_sql,
    tfidf,
    vectors,
    config_cte,
)

STREAM_FEATURE_VECTORS = f"""{config_cte()}
SELECT msg_id, uid, biz_date, pos, f, f_nan, f_qcut FROM {vectors(KEYED_MESSAGES)}"""

STREAM_USER_TFIDF = f"SELECT user_id, term, upload_id, tfidf FROM {tfidf(LATEST_UPLOADS, 'user_id, upload_id')}"

STREAM_FEATURE_MOMENTS = f"""
SELECT strftime(sent_at, '%Y-%m-%d') AS sent_day, name AS feature, count(*) AS messages,
       count(*) - count(x) AS n_missing, avg(x) AS mean, stddev_samp(x) AS std
FROM {unpivot_sql(DEDUPLICATED_MESSAGES)} GROUP BY ALL"""

STREAM_AUC_MONITOR = f"""
SELECT biz_date, n_rows, mean, auc
FROM {threshold_auc_sql(f"(SELECT biz_date, old_prob AS x, label AS y FROM loan_scores WHERE {IN_KNOWN_SPLIT})", "biz_date")}
WHERE n_rows > 0"""

STREAM_LABEL_JOIN = f"""
SELECT uid, biz_date, {number("old_prob")} AS old_prob, report_id, reported_at, report.label, report.label2
FROM loan_scores JOIN (SELECT DISTINCT ON (report_id) * FROM loan_outcomes) AS report USING (uid, biz_date)"""
