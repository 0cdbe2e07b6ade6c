"""Helpers for keying document rows and selecting one representative row per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.columns import require_columns
from riskloom.llm.lookups import Lookup
from riskloom.sources.workspace import materialize

# Word delimiters: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

DIGEST_BYTES = 16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, as a long, and :func:`text_or_empty`, to avoid collisions with intermediate columns."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(F.col("doc_id").cast("long"), text_or_empty())


def digest(value: Column) -> Column:
    """Return the SHA-256 of ``value`` truncated to 128 bits, for use as a compact join key."""
    return F.substring(F.unhex(F.sha2(value, 256)), 1, DIGEST_BYTES)


def row_key() -> Column:
    """Return a non-null ``row_key`` column that is equal only for rows with the same id and text."""
    id_and_text = F.concat(
        F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")),
        F.lit(":"),
        text_or_empty(),
    )
    return digest(id_and_text).alias("row_key")


def materialize_with_row_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique ``row_no`` to ``df`` and materialize it, so the ids stay stable across task retries."""
    return materialize(df.withColumn("row_no", F.monotonically_increasing_id()), name)


def select_representatives(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Select one representative row per group, and add ``keep_id``, ``group_size`` and ``kept`` to every row.

    The representative is the first row by ascending ``order_by``, then ``doc_id`` with null ids last. ``row_key``
    and ``row_no`` break any remaining ties, so exactly one row is kept even among identical rows.
    """
    sort_key = F.struct(
        *order_by, F.col("doc_id").isNull(), "doc_id", "row_key", "row_no"
    )
    duplicate_groups = (
        df.groupBy(*group_cols)
        .agg(F.min(sort_key).alias("best"), F.count("*").alias("size"))
        .where("size > 1")
    )
    representatives = duplicate_groups.selectExpr(
        *group_cols, "best.doc_id AS best_id", "best.row_no AS best_no", "size"
    )
    is_singleton = F.col("size").isNull()
    result_cols = {
        "keep_id": F.when(is_singleton, F.col("doc_id")).otherwise(F.col("best_id")),
        "group_size": F.coalesce("size", F.lit(1)),
        "kept": is_singleton | (F.col("best_no") == F.col("row_no")),
    }
    joined = Lookup.store(representatives, "winners").join(df, group_cols, "left")
    return joined.withColumns(result_cols).drop("best_id", "best_no", "size", "row_no")


def filter_to_representatives(docs: DataFrame, dedup_df: DataFrame) -> DataFrame:
    """Return the full rows of ``docs`` marked as kept in ``dedup_df``, the output of :func:`select_representatives`."""
    by_key = dedup_df.groupBy("row_key").agg(
        F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay")
    )
    duplicate_keys = Lookup.store(
        by_key.where("NOT all_stay").drop("all_stay"), "losers"
    )
    keyed_docs = docs.select(row_key(), F.struct("*").alias("document"))
    representatives = duplicate_keys.join(keyed_docs, ["row_key"], "left_anti")
    keep_one_keys = duplicate_keys.where("one_stays")
    if not keep_one_keys.table.isEmpty():
        duplicate_groups = keep_one_keys.join(
            keyed_docs, ["row_key"], "left_semi"
        ).groupBy("row_key")
        representatives = representatives.union(
            duplicate_groups.agg(F.min_by("document", F.to_json("document")))
        )
    return representatives.select("document.*")
