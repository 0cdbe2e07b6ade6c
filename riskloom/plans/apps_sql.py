"""DuckDB reference SQL for the app-list queries."""

from riskloom.plans.lender_sql import DEDUPLICATED_UPLOADS, idf, tfidf, tokens

TOKENIZE = (
    f"SELECT user_id, CAST(pos AS INTEGER) AS pos, term FROM {tokens('app_lists')}"
)

TERM_COUNTS = f"SELECT user_id, term, count(*) AS tf, min(pos) AS first_pos FROM {tokens('app_lists')} GROUP BY ALL"

VOCABULARY_IDF = (
    f"SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx, df, idf FROM {idf()}"
)

TFIDF = f"SELECT * FROM {tfidf('app_lists', 'user_id')}"

TFIDF_UPLOADS = f"SELECT * FROM {tfidf(DEDUPLICATED_UPLOADS, 'upload_id, user_id')}"

ENCODE_LABELS = """
SELECT user_id, if(credit_risk IS NULL, NULL, dense_rank() OVER (ORDER BY credit_risk NULLS LAST) - 1) AS code,
       credit_risk AS decoded
FROM app_lists"""

TFIDF_MATRIX = f"""
WITH vocabulary AS ({VOCABULARY_IDF}), cells AS (FROM ({TFIDF}) JOIN vocabulary USING (term))
SELECT user_id, code AS class_code, (SELECT count(*) FROM vocabulary) AS width, count(idx) AS nonzero,
       coalesce(string_agg(idx, ',' ORDER BY idx), '') AS positions,
       coalesce(sum(tfidf), 0) AS weight_sum, coalesce(sum(idx * tfidf), 0) AS position_sum
FROM ({ENCODE_LABELS}) LEFT JOIN cells USING (user_id) GROUP BY user_id, code"""

UNSEEN_TERMS = f"""
SELECT term, count(DISTINCT upload_id) AS uploads, count(DISTINCT user_id) AS users,
       uploads / (SELECT count(DISTINCT upload_id) FROM app_uploads) AS upload_share,
       strftime(min(uploaded_at), '%Y-%m-%d') AS first_day
FROM {tokens("app_uploads")} ANTI JOIN {tokens("app_lists")} USING (term) GROUP BY term"""

TERM_RISK_PROFILE = f"""
SELECT term, credit_risk, count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY term) AS class_share,
       sum(tfidf) / any_value(class_size) AS mean_tfidf
FROM ({TFIDF})
JOIN (SELECT *, count(*) OVER (PARTITION BY credit_risk) AS class_size FROM app_lists) USING (user_id)
WHERE credit_risk IS NOT NULL GROUP BY term, credit_risk"""

# The ROC curve is built in descending weight order. Users without the term form its last segment, ending at (1, 1).
TERM_AUC_KS = f"""
WITH used AS (
    SELECT user_id, CAST(credit_risk = 'high' AS INTEGER) AS y,
           y / nullif(sum(y) OVER (), 0) AS rise, (1 - y) / nullif(sum(1 - y) OVER (), 0) AS run
    FROM app_lists WHERE credit_risk IN ('high', 'low')),
steps AS (
    SELECT term, round(tfidf, 9) AS x, sum(y) AS high, sum(1 - y) AS low, sum(rise) AS rise, sum(run) AS run
    FROM ({TFIDF}) JOIN used USING (user_id) GROUP BY 1, 2),
curves AS (
    SELECT *, sum(rise) OVER down AS tpr, sum(run) OVER down AS fpr
    FROM steps WINDOW down AS (PARTITION BY term ORDER BY x DESC))
SELECT term, CAST(sum(high) AS BIGINT) AS high_users, CAST(sum(low) AS BIGINT) AS low_users,
       0.5 + abs(sum(run * (tpr - rise / 2)) + (1 - max(fpr)) * (1 + max(tpr)) / 2 - 0.5) AS auc,
       max(abs(tpr - fpr)) AS ks
FROM curves GROUP BY term"""
