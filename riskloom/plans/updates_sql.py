"""DuckDB SQL for the final results of the update queries."""

from riskloom.plans.lender import FEATURES
from riskloom.plans.lender_sql import (
    LATEST_UPLOADS,
    KEYED_MESSAGES,
    idf,
    latest_known_label,
    latest_per_key,
    number,
    vectors,
    config_cte,
)

_MERGED_FEATURES = f"""(
    SELECT uid, biz_date,
           CASE WHEN msg_id IS NULL THEN 'kept' WHEN stored.uid IS NULL THEN 'inserted' ELSE 'updated' END AS action,
           msg_id, train_test, label, label2, label_wgt, label2_wgt,
           {", ".join(f"if(msg_id IS NULL, stored.{name}, winner.{name}) AS {name}" for name in FEATURES)}
    FROM loan_features AS stored
    FULL JOIN {latest_per_key("uid, biz_date", KEYED_MESSAGES, "sent_at", "msg_id")} AS winner USING (uid, biz_date))"""

UPSERT_FEATURE_TABLE = f"""
SELECT * REPLACE ({", ".join(f"{number(name)} AS {name}" for name in FEATURES)}) FROM {_MERGED_FEATURES}"""

REFRESH_VECTOR_TABLE = f"{config_cte()} SELECT uid, biz_date, msg_id, pos, f, f_nan, f_qcut FROM {vectors(_MERGED_FEATURES)}"

ATTACH_LABELS = f"""
SELECT uid, biz_date, train_test, {number("old_prob")} AS old_prob, {number("old_prob2")} AS old_prob2,
       report_id, report.label, report.label2
FROM loan_scores
JOIN {latest_per_key("uid, biz_date", "loan_outcomes", "reported_at", "report_id")} AS report USING (uid, biz_date)"""

MERGE_LATE_LABELS = f"""
SELECT uid, biz_date, train_test, merged AS label, merged2 AS label2,
       merged IS DISTINCT FROM loans.label OR merged2 IS DISTINCT FROM loans.label2 AS changed
FROM (SELECT *, coalesce(reported_label, label) AS merged, coalesce(reported_label2, label2) AS merged2
      FROM loan_scores
      LEFT JOIN {latest_known_label("label")} USING (uid, biz_date)
      LEFT JOIN {latest_known_label("label2")} USING (uid, biz_date)) AS loans"""

UPSERT_APP_LISTS_IDF = f"""
WITH uploaded AS (SELECT user_id, applist FROM {LATEST_UPLOADS}),
merged AS (FROM uploaded UNION ALL SELECT user_id, applist FROM app_lists ANTI JOIN uploaded USING (user_id))
SELECT term, coalesce(earlier.df, 0) AS df_before, later.df, later.idf
FROM {idf("merged")} AS later LEFT JOIN {idf()} AS earlier USING (term)"""
