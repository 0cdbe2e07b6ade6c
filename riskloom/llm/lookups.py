"""Materialized lookup tables with size estimates for choosing a join strategy."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import BYTES_PER_ROW, lookup_join
from riskloom.sources.workspace import materialize

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Lookup:
    """A materialized table with unique keys, plus upper bounds on its row count and its size in a join."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @classmethod
    def store(cls, df: DataFrame, name: str, extra_bytes: Column | int = 0) -> "Lookup":
        """Materialize ``df``, count its rows and estimate its size.

        ``extra_bytes`` is the per-row size beyond a key and a few numeric columns.
        """
        table = materialize(df, name)
        n_rows, n_bytes = table.agg(
            F.count("*"), F.sum(F.lit(extra_bytes) + BYTES_PER_ROW)
        ).first()
        return cls(table, n_rows, n_bytes or 0)

    def where(self, condition: str) -> "Lookup":
        """Return a copy filtered by ``condition``."""
        return replace(self, table=self.table.where(condition))

    def renamed(self, **renames: str) -> "Lookup":
        """Return a copy with columns renamed, given as ``old="new"``."""
        return replace(
            self,
            table=self.table.toDF(
                *(renames.get(name, name) for name in self.table.columns)
            ),
        )

    def join(
        self, fact_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``fact_df`` to this table, broadcasting the lookup if it is small and salting hot keys otherwise."""
        return lookup_join(fact_df, self.table, join_keys, how, self.n_bytes)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, for steps that materialize their results.

    Otherwise shuffle files accumulate on executor disks until garbage collection triggers their removal.
    """
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP) == "true"
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(SHUFFLE_CLEANUP, "false")
