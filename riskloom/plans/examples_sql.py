"""DuckDB reference SQL for the example-set queries."""

from riskloom.plans.lender_sql import (
    VALIDATED_EXAMPLES,
    EXAMPLE_SETS,
    ROW_COLUMNS,
    vectors,
    config_cte,
)

_POSEXPLODE_VECTORS = """
    CAST(unnest(range(greatest(len(f), len(f_nan), len(f_qcut)))) AS INTEGER) AS pos,
    unnest(f) AS f, unnest(f_nan) AS f_nan, unnest(f_qcut) AS f_qcut"""

PREPARE_TRAINING_SETS = f"""{config_cte()}
SELECT {EXAMPLE_SETS} AS folder, {ROW_COLUMNS}, pos, f::FLOAT::DOUBLE AS f, f_nan, f_qcut::FLOAT::DOUBLE AS f_qcut
FROM {vectors("loan_features")}"""

UNPACK_FEATURES = (
    f"SELECT uid, biz_date, train_test, {_POSEXPLODE_VECTORS} FROM {VALIDATED_EXAMPLES}"
)

VALIDATE_EXAMPLES = f"SELECT uid, biz_date, train_test, status, scorable, trainable FROM {VALIDATED_EXAMPLES}"

TRAINING_EXAMPLES = f"SELECT {ROW_COLUMNS}, {_POSEXPLODE_VECTORS} FROM {VALIDATED_EXAMPLES} WHERE trainable"

SCORING_EXAMPLES = f"SELECT uid, biz_date, {_POSEXPLODE_VECTORS} FROM {VALIDATED_EXAMPLES} WHERE scorable"

EXPORT_SHARDS = f"""
SELECT folder, {ROW_COLUMNS}, {_POSEXPLODE_VECTORS}
FROM (SELECT *, {EXAMPLE_SETS} AS folder FROM {VALIDATED_EXAMPLES} WHERE scorable)"""

STAGE_RECORD_FOLDERS = """
SELECT path, octet_length(content) AS n_bytes, sha256(content) AS digest
FROM record_files WHERE regexp_full_match(path, '(train|testA|dataset)/part[A-Za-z0-9._-]*')"""
