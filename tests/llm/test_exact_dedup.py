"""Test exact deduplication against a Python reference that groups by full text."""

import pytest
from pyspark.sql import functions as F

from riskloom.llm import exact_dedup
from riskloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import count_rows_by_value
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_dedup_results(input_rows):
    return plain.exact_copies([row[:2] for row in input_rows])


def test_handles_edge_cases_ties_and_long_texts_differing_by_one_character(documents):
    long_text = generate_text("long", 60_000)
    extra_rows = rows(
        [
            (100, long_text[:-1] + "!"),
            (101, long_text.replace(" ", "  ")),
            (103, "a b"),
            (102, "a\nb"),
            (104, "a\xa0b"),
        ]
    )
    assert count_rows_by_value(
        find_exact_duplicates(documents(EDGE_CASE_ROWS + extra_rows), 20_000),
        *RESULT_COLUMNS,
    ) == expected_dedup_results(EDGE_CASE_ROWS + extra_rows)


def test_distinguishes_texts_when_all_hashes_collide(documents, monkeypatch):
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    texts = [
        "abcd",
        "cdab",
        "abcdab",
        "ab cd ab",
        "abcdabcd",
        "abcda",
        "ab",
        "a",
        "",
        "😀😀😀",
        "😀 😀😀",
        "abcdabcdab",
    ]
    assert count_rows_by_value(
        find_exact_duplicates(documents(rows(enumerate(texts))), 2), *RESULT_COLUMNS
    ) == expected_dedup_results(rows(enumerate(texts)))


def test_skewed_block_is_split_across_buckets_and_gets_one_id(spark, monkeypatch):
    materialized_dfs = []
    original_materialize = exact_dedup.materialize
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda *args: materialized_dfs.append(original_materialize(*args))
        or materialized_dfs[-1],
    )
    symbols_df = spark.range(4000).selectExpr(
        "id AS row_key", "0 AS pos", "1 AS length", "id % 2 * id AS symbol"
    )
    symbol_ids_df = exact_dedup._assign_symbol_ids(
        symbols_df, symbols_df.select(F.xxhash64("symbol").alias("hash"))
    )
    assert sorted(count_rows_by_value(symbol_ids_df, "name").values()) == [1] * 2000 + [
        2000
    ]
    assert max(count_rows_by_value(materialized_dfs[0], "name").values()) < 600


def test_keeps_one_row_per_duplicate_group_and_preserves_columns(documents):
    docs_df = documents(
        rows(
            [
                (1, "same"),
                (1, "same"),
                (2, "s a m e"),
                (2, "s a m e"),
                (3, "other"),
                (None, None),
            ]
        )
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows_by_value(
        deduplicated_df, "doc_id", "text", "row_key"
    ) == dict.fromkeys(
        [(2, "s a m e", "extra"), (3, "other", "extra"), (None, None, "extra")], 1
    )


def test_missing_column_error_includes_column_name(table):
    with pytest.raises(ValueError, match="missing columns: text"):
        find_exact_duplicates(table([(1,)], "doc_id long"))
