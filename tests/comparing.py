"""Helpers for comparing Spark results with DuckDB over the same Parquet tables, other DataFrames and Python rows."""

import contextlib
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@contextlib.contextmanager
def started(spark, data_dir, queries):
    """Submit the queries concurrently and yield their futures, since planning dominates small queries' run time."""
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            query: pool.submit(lambda query: query(spark, data_dir).toArrow(), query)
            for query in queries
        }
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_param_values(request, parameter):
    """Return the distinct values of ``parameter`` across the requesting module's tests selected for this run."""
    callspecs = [
        item.callspec
        for item in request.session.items
        if item.path == request.path and hasattr(item, "callspec")
    ]
    return list(
        dict.fromkeys(
            callspec.params[parameter]
            for callspec in callspecs
            if parameter in callspec.params
        )
    )


def _sort_table(table):
    """Sort by the non-float columns, then by the float columns rounded to ignore floating-point noise."""
    exact_columns = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    float_columns = [
        pc.round(column, 7)
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + float_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that column names, types and rows match, ignoring row order. Floats must be within ``tolerance``."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        actual_col = actual_col.drop_null().to_numpy()
        expected_col = expected_col.drop_null().to_numpy()
        if actual_col.dtype.kind == "f":
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                tolerance,
                tolerance / 100,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(actual_col, expected_col, err_msg=name)


def assert_same_rows(actual, expected):
    assert actual.columns == expected.columns
    assert sorted(map(repr, actual.collect())) == sorted(map(repr, expected.collect()))


def count_rows_by_value(df, *columns):
    """Count the occurrences of each distinct row over ``columns`` (all columns by default)."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(F.spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()
