"""DuckDB SQL expressions and subqueries shared across plans."""

from riskloom.plans.lender import FEATURES, PARTNER_VECTOR_WIDTH

IN_KNOWN_SPLIT = "train_test IN ('train', 'testA', 'testB')"
ROW_COLUMNS = "uid, biz_date, train_test, label, label2, label_wgt, label2_wgt"
EXAMPLE_SETS = (
    "unnest(if(train_test IN ('train', 'testA'), [train_test, 'dataset'], ['dataset']))"
)


def number(value: str) -> str:
    """Return SQL that casts a value of any type to a finite double, or null if it is invalid."""
    text = f"trim(CAST({value} AS VARCHAR), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    is_decimal = f"regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
    return f"if({is_decimal} AND isfinite(TRY_CAST({text} AS DOUBLE)), TRY_CAST({text} AS DOUBLE), NULL)"


def unpivot_sql(source: str, columns: tuple[str, ...] = FEATURES) -> str:
    """Return SQL that unpivots ``columns`` into ``name``, ``pos`` and numeric value ``x``, keeping other columns."""
    return f"""(
        SELECT * EXCLUDE ({", ".join(columns)}), unnest({list(columns)}) AS name,
               CAST(unnest(range({len(columns)})) AS INTEGER) AS pos, unnest([{", ".join(map(number, columns))}]) AS x
        FROM {source})"""


def round_four_places(value: str) -> str:
    """Return SQL that rounds a value to four decimal places using half-even rounding."""
    return f"(round_even({value} * 1e4, 0) / 1e4)"


def auc_ks_sql(source: str, group_by: str) -> str:
    """Return SQL for per-group counts, AUC (from mean ranks) and KS of score ``x`` against label ``y``."""
    return f"""(
        SELECT {group_by}, count(*) AS size, count(x) AS n_scored, avg(y) FILTER (y IN (0, 1)) AS mean,
               count(*) FILTER (used) AS n_rows,
               count(*) FILTER (used AND y = 1) AS n_bad, count(*) FILTER (used AND y = 0) AS n_good,
               0.5 + abs((sum(mean_rank) FILTER (used AND y = 1) - n_bad * (n_bad + 1) / 2)
                         / nullif(n_bad * n_good, 0) - 0.5) AS auc,
               max(abs(bad_share - good_share)) FILTER (used) AS ks
        FROM (
            SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mean_rank,
                   sum(y) OVER up / nullif(sum(y) OVER whole, 0) AS bad_share,
                   sum(1 - y) OVER up / nullif(sum(1 - y) OVER whole, 0) AS good_share
            FROM (SELECT {group_by}, x, y, x IS NOT NULL AND y IN (0, 1) AS used FROM {source})
            WINDOW whole AS (PARTITION BY {group_by}, used), up AS (PARTITION BY {group_by}, used ORDER BY x))
        GROUP BY {group_by})"""


def edges(source: str) -> str:
    """Return SQL for the sorted, distinct ``edges`` of 16 quantile bins for each ``pos`` with non-null values."""
    return f"""(
        SELECT pos, list_sort(list_distinct([
            xs[(n - 1) * i // 16 + 1]
            + (xs[((n - 1) * i + 15) // 16 + 1] - xs[(n - 1) * i // 16 + 1]) * ((n - 1) * i % 16 / 16)
            FOR i IN range(17)])) AS edges
        FROM (SELECT pos, list_sort(list(x)) AS xs, count(*) AS n FROM {source} WHERE x IS NOT NULL GROUP BY pos))"""


FIT_BIN = "if(len(edges) > 1 AND x BETWEEN edges[1] AND edges[-1], len([e FOR e IN edges[2:] IF e < x]), NULL)"
APPLY_BIN = "if(len(edges) > 1 AND x BETWEEN edges[1] AND edges[-1], len([e FOR e IN edges[2:-2] IF e <= x]), NULL)"


def config_cte(fit_source: str = "loan_features") -> str:
    """Return a WITH clause defining ``config`` and ``rounded``, the same config rounded to four decimal places."""
    rounded_stats = ", ".join(
        f"{round_four_places(name)} AS {name}"
        for name in ("mean", "std", "bin_mean", "bin_std")
    )
    return f"""
    WITH fitted AS MATERIALIZED (SELECT name, pos, x FROM {unpivot_sql(fit_source)}),
    config AS MATERIALIZED (
        SELECT name, pos, coalesce(any_value(edges), []) AS edges, avg(x) AS mean, stddev_samp(x) AS std,
               avg(bin) AS bin_mean, stddev_samp(bin) AS bin_std
        FROM (SELECT *, {FIT_BIN} AS bin FROM fitted LEFT JOIN {edges("fitted")} USING (pos))
        GROUP BY name, pos),
    rounded AS (SELECT name, pos, [{round_four_places("e")} FOR e IN edges] AS edges, {rounded_stats} FROM config)"""


def vectors(source: str) -> str:
    """Return SQL for the model inputs by vector position. Requires :func:`config_cte`."""
    return f"""(
        SELECT *, coalesce((x - mean) / nullif(std, 0), 0) AS f, CAST(x IS NULL AS DOUBLE) AS f_nan,
               coalesce(({APPLY_BIN} - bin_mean) / nullif(bin_std, 0), 0) AS f_qcut
        FROM {unpivot_sql(source)} JOIN rounded USING (name, pos))"""


def latest_per_key(keys: str, source: str, time_col: str, sequence_col: str) -> str:
    """Return SQL for the latest row per key by ``time_col``, breaking ties by the highest ``sequence_col``."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {time_col} DESC, {sequence_col} DESC) = 1)"


DEDUPLICATED_MESSAGES = "(SELECT DISTINCT ON (msg_id) * FROM feature_feed)"
KEYED_MESSAGES = (
    f"(FROM {DEDUPLICATED_MESSAGES} WHERE uid IS NOT NULL AND biz_date IS NOT NULL)"
)
DEDUPLICATED_UPLOADS = "(SELECT DISTINCT ON (upload_id) * FROM app_uploads)"
LATEST_UPLOADS = latest_per_key(
    "user_id",
    "(FROM app_uploads WHERE user_id IS NOT NULL)",
    "uploaded_at",
    "upload_id",
)


def latest_known_label(label: str) -> str:
    """Return SQL for the latest valid (0 or 1) label reported for each key, as ``reported_<label>``."""
    reports = latest_per_key(
        "uid, biz_date",
        f"(FROM loan_outcomes WHERE {label} IN (0, 1))",
        "reported_at",
        "report_id",
    )
    return f"(SELECT uid, biz_date, {label} AS reported_{label} FROM {reports})"


def threshold_auc_sql(source: str, group_by: str) -> str:
    """Return SQL for the per-group trapezoidal AUC of score ``x`` against ``y`` over the monitor's 200 thresholds."""
    return f"""(
        SELECT {group_by}, any_value(n_rows) AS n_rows, any_value(mean) AS mean, sum(trapezoid) AS auc
        FROM (
            SELECT *, (fpr - lead(fpr) OVER up) * (tpr + lead(tpr) OVER up) / 2 AS trapezoid
            FROM (
                SELECT {group_by}, t, count(*) FILTER (used) AS n_rows, avg(y) FILTER (used) AS mean,
                       avg(CAST(x > t AS INTEGER)) FILTER (used AND y = 1) AS tpr,
                       avg(CAST(x > t AS INTEGER)) FILTER (used AND y = 0) AS fpr
                FROM (SELECT {group_by}, x, y, y IN (0, 1) AND x BETWEEN 0 AND 1 AS used,
                             unnest([-1e-7] || [i / 199 FOR i IN range(1, 199)] || [1 + 1e-7]) AS t FROM {source})
                GROUP BY {group_by}, t)
            WINDOW up AS (PARTITION BY {group_by} ORDER BY t))
        GROUP BY {group_by})"""


def tokens(docs: str) -> str:
    """Return SQL that explodes documents into one row per token, with ``term`` and ``pos`` replacing ``applist``."""
    return rf"""(
        SELECT * EXCLUDE (applist, terms), unnest(terms) AS term, unnest(range(len(terms))) AS pos
        FROM (SELECT *, regexp_extract_all(lower(applist), '[\p{{L}}\p{{N}}_]{{2,}}') AS terms FROM {docs}))"""


def idf(docs: str = "app_lists") -> str:
    """Return SQL for each term's document frequency (``df``) and inverse document frequency (``idf``)."""
    return f"""(
        SELECT term, count(DISTINCT user_id) AS df, ln((1 + (SELECT count(*) FROM {docs})) / (1 + df)) + 1 AS idf
        FROM {tokens(docs)} GROUP BY term)"""


def tfidf(docs: str, ids: str) -> str:
    """Return SQL for the documents' L2-normalized TF-IDF weights, using the ``app_lists`` vocabulary."""
    return f"""(
        SELECT {ids}, term, tf * idf / sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY {ids})) AS tfidf
        FROM (SELECT {ids}, term, count(*) AS tf FROM {tokens(docs)} GROUP BY ALL) JOIN {idf()} USING (term))"""


_UNPACKED_VECTORS = ", ".join(
    f"[{number('piece')} FOR piece IN string_split({name}_str, '#DD#')] AS {name}"
    for name in ("f", "f_nan", "f_qcut")
)
VALIDATED_EXAMPLES = f"""(
    SELECT *, CASE
        WHEN uid IS NULL OR biz_date IS NULL THEN 'no_key'
        WHEN (len(f) = {PARTNER_VECTOR_WIDTH} AND len(f_nan) = len(f) AND len(f_qcut) = len(f)) IS NOT TRUE THEN 'bad_length'
        WHEN list_count(f || f_nan || f_qcut) < {3 * PARTNER_VECTOR_WIDTH} THEN 'bad_number'
        WHEN (label IN (0, 1) AND label2 IN (0, 1)) IS NOT TRUE THEN 'bad_label'
        WHEN (label_wgt >= 0 AND label2_wgt >= 0) IS NOT TRUE THEN 'bad_weight'
        ELSE 'ok' END AS status,
        status IN ('ok', 'bad_label', 'bad_weight') AS scorable, status = 'ok' AS trainable
    FROM (SELECT *, {_UNPACKED_VECTORS} FROM packed_examples))"""
