"""Jobs that build a feature config, model input tables and TFRecord folders from a raw feature table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.columns import (
    LABELS,
    ROW_COLUMNS,
    SPLIT,
    TRAIN,
    VALIDATION,
    VECTORS,
    quoted,
    require_columns,
)
from riskloom.operators.feature_config import (
    MOMENTS,
    FeatureConfig,
    fit_config,
    fit_config_on_edges,
    load_config,
    save_config,
)
from riskloom.operators.feature_selection import (
    CORRELATION_LIMIT,
    KEPT,
    select_features,
)
from riskloom.operators.feature_vectors import feature_vectors, pack_vectors
from riskloom.operators.quantiles import approximate_quantile_edges
from riskloom.operators.validation import (
    validate_feature_schema,
    count_failures,
    find_invalid_rows,
)
from riskloom.session import run_concurrently, setting
from riskloom.sources import filesystem
from riskloom.sources.shards import (
    EXAMPLE_SETS,
    DEFAULT_SHARDS,
    UnfinishedFolder,
    filter_example_set,
    estimate_example_set_bytes,
    shard_count,
)
from riskloom.sources.tables import register_table, row_sequence_number, write_table
from riskloom.sources.tfrecord.folders import resolve_folder
from riskloom.sources.tfrecord.reader import RecordFiles, parent_folder
from riskloom.sources.tfrecord.writer import SHARD_SEQUENCE_COLUMN, write_examples

OUTPUTS = ("config", "vectors", "packed", *EXAMPLE_SETS)

# Partition column of the prepared tables: train, testA or other. The raw split tags can be arbitrary strings.
SUBSET = "subset"

# Allowing more open files than subsets lets a task write them concurrently, which avoids a sort.
MAX_OPEN_FILES = 4


def validate_features(
    table: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Write invalid rows to ``output/quarantine`` and return the failure count for each check."""
    quarantined = write_table(
        find_invalid_rows(table, features), f"{output}/quarantine"
    )
    return count_failures(quarantined).withColumn(
        "total_rows", F.lit(table.count()).cast("long")
    )


def run_feature_selection(
    table: DataFrame,
    candidates: Sequence[str],
    output: str,
    label: str = LABELS[0],
    threshold: float = CORRELATION_LIMIT,
) -> DataFrame:
    """Select features on the training split, write them to ``output/features`` and return each candidate's result.

    Use :func:`load_feature_list` to load the selected features for :func:`prepare_training_sets`.
    """
    require_columns(table, [SPLIT])
    results = select_features(
        filter_example_set(table, TRAIN), candidates, label, threshold
    )
    selected = results.where(F.col("status") == KEPT).select("pos", "feature")
    write_table(selected.coalesce(1).sortWithinPartitions("pos"), f"{output}/features")
    return results


def load_feature_list(spark: SparkSession, path: str) -> list[str]:
    """Load the features that :func:`run_feature_selection` wrote to ``path``, in candidate order."""
    return [
        feature
        for _, feature in sorted(
            spark.read.parquet(path).select("pos", "feature").collect()
        )
    ]


def fit_and_save_config(
    table: DataFrame, features: Sequence[str], output: str
) -> FeatureConfig:
    """Fit a config on ``table``, save it to ``output/config`` and reload it to match what downstream jobs read."""
    save_config(table.sparkSession, fit_config(table, features), f"{output}/config")
    return load_config(table.sparkSession, f"{output}/config")


def fit_approximate_config(
    table: DataFrame, features: Sequence[str], output: str, rank_error: float
) -> DataFrame:
    """Fit and save a ``config`` with quantile edges accurate to ``rank_error``, without shuffling feature values.

    Returns each approximate ``edge``, including duplicates, with its index ``i`` and its feature's exact moments.
    """
    edges_df = write_table(
        approximate_quantile_edges(table, features, [], rank_error), f"{output}/edges"
    )
    edges = dict(edges_df.select("pos", "edges").collect())
    config = fit_config_on_edges(
        table, {feature: edges.get(pos, []) for pos, feature in enumerate(features)}
    )
    config_df = save_config(table.sparkSession, config, f"{output}/config")
    exploded_edges = edges_df.select(
        "pos", "n_values", F.posexplode("edges").alias("i", "edge")
    )
    return config_df.join(exploded_edges, "pos").select(
        "feature", "i", "edge", "n_values", *MOMENTS
    )


def build_vectors(
    table: DataFrame,
    features: Sequence[str],
    output: str,
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Write ``config`` and ``vectors`` under ``output`` and return the vectors.

    The config is fitted on ``fit_on`` if given (e.g. the training split), otherwise on the whole table.
    """
    validate_feature_schema(table, features)
    config = fit_and_save_config(table if fit_on is None else fit_on, features, output)
    return write_table(feature_vectors(table, config, ROW_COLUMNS), f"{output}/vectors")


@dataclass(frozen=True)
class RunProgress:
    """Tracks which outputs the latest run has completed. Outputs of an earlier run may be complete but stale."""

    spark: SparkSession
    output: str

    def mark(self, name: str, done: bool) -> None:
        filesystem.write_bytes(
            self.spark, f"{self.output}/_progress/{name}", b"done" if done else b""
        )

    def is_done(self, name: str) -> bool:
        path = f"{self.output}/_progress/{name}"
        return (
            filesystem.exists(self.spark, path)
            and filesystem.size_in_bytes(self.spark, path) > 0
        )

    def settle_input(self, fingerprint: str) -> None:
        """Record the input fingerprint, or raise if completed outputs were built from a different input."""
        path = f"{self.output}/_progress/input"
        if not self.is_done("config"):
            filesystem.write_bytes(self.spark, path, fingerprint.encode())
        elif (
            not filesystem.exists(self.spark, path)
            or filesystem.read_bytes(self.spark, path) != fingerprint.encode()
        ):
            raise ValueError(
                f"cannot resume: {self.output} was prepared from other rows or other features"
            )


def prepare_training_sets(
    table: DataFrame,
    features: Sequence[str],
    output: str,
    shards: int | None = None,
    resume: bool = False,
    exports: Sequence[str] = ("packed", *EXAMPLE_SETS),
    table_names: Mapping[str, str] | None = None,
) -> list[str]:
    """Write ``config``, ``vectors`` and the ``exports`` under ``output``, and return the names of those written.

    Exports are the ``packed`` table and the TFRecord folders ``train``, ``testA`` and ``dataset``. Unless ``shards``
    is set, each folder gets 10 shards; folders too large for that get one per input split, without a shuffle.
    ``vectors`` and ``packed`` are partitioned by ``subset``; use ``table_names`` to register them in the catalog.
    A run overwrites all previous output; ``resume`` reuses outputs completed by an interrupted run on the same input.
    """
    spark = table.sparkSession
    validate_feature_schema(table, features)
    if set(exports) & set(EXAMPLE_SETS):
        resolve_folder(
            spark, output
        )  # Fail fast, before fitting, if tasks cannot write to this location.
    progress = RunProgress(spark, output)
    if not resume:
        for name in reversed(OUTPUTS):
            progress.mark(name, done=False)
    progress.settle_input(_fingerprint(table, [*ROW_COLUMNS, *features]))
    pending = [
        name for name in ("config", "vectors", *exports) if not progress.is_done(name)
    ]

    if "config" in pending:
        save_config(spark, fit_config(table, features), f"{output}/config")
        progress.mark("config", done=True)
    subset = F.when(F.col(SPLIT).isin(TRAIN, VALIDATION), F.col(SPLIT)).otherwise(
        "other"
    )
    transformed = feature_vectors(
        table, load_config(spark, f"{output}/config"), ROW_COLUMNS
    ).withColumn(SUBSET, subset)
    if "vectors" in pending:
        _write_by_subset(transformed, f"{output}/vectors")
        progress.mark("vectors", done=True)
    vectors = spark.read.schema(transformed.schema).parquet(f"{output}/vectors")
    estimated_bytes = estimate_example_set_bytes(vectors, len(features))

    def export(name: str) -> None:
        if name == "packed":
            _write_by_subset(
                pack_vectors(vectors, load_config(spark, f"{output}/config")),
                f"{output}/packed",
            )
        else:
            examples = filter_example_set(
                vectors.withColumn(SHARD_SEQUENCE_COLUMN, row_sequence_number()),
                name,
                SUBSET,
            )
            n_shards = shard_count(estimated_bytes[name], shards)
            write_examples(
                examples,
                output,
                name,
                n_shards if shards or n_shards == DEFAULT_SHARDS else None,
            )
        progress.mark(name, done=True)

    run_concurrently(spark, export, [name for name in exports if name in pending])
    for output_name, name in (table_names or {}).items():
        register_table(spark, name, f"{output}/{output_name}")
    return pending


def _write_by_subset(df: DataFrame, path: str) -> None:
    with setting(
        df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(MAX_OPEN_FILES)
    ):
        write_table(df, path, [SUBSET])


def _fingerprint(table: DataFrame, columns: Sequence[str]) -> str:
    """Fingerprint a table by column names, row count and sum of row hashes, independent of its physical layout."""
    row_hash = F.xxhash64(*(F.xxhash64(quoted(name)) for name in columns)).cast(
        "decimal(20)"
    )
    return repr([*columns, *table.agg(F.count("*"), F.sum(row_hash)).first()])


def read_training_sets(spark: SparkSession, output: str) -> DataFrame:
    """Read all three TFRecord folders, adding a ``folder`` column. Fails on an incomplete folder or a corrupt frame."""
    incomplete = [
        name for name in EXAMPLE_SETS if not RunProgress(spark, output).is_done(name)
    ]
    if incomplete:
        raise UnfinishedFolder(f"{output}/{incomplete[0]}")
    records = RecordFiles.below(spark, output, EXAMPLE_SETS).sound_frames()
    return records.select(parent_folder().alias("folder"), *ROW_COLUMNS, *VECTORS)
