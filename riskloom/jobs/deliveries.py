"""Ingest externally prepared examples from packed strings or TFRecord files."""

import hashlib
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import KEYS, PACKED, VECTORS
from riskloom.operators.joins import lookup_join
from riskloom.operators.validation import (
    TRAINABLE_STATUSES,
    validate_packed_examples,
    example_status,
    is_scorable,
    rejected_examples,
    scoring_examples,
    training_examples,
)
from riskloom.session import run_concurrently
from riskloom.sources.shards import (
    EXAMPLE_SETS,
    filter_example_set,
    estimate_example_set_bytes,
    read_parquet_shards,
    shard_count,
    write_parquet_shards,
)
from riskloom.sources.tables import inline_table, write_table
from riskloom.sources.tfrecord.frames import BAD_HEADER, COMPLETE, ENDINGS
from riskloom.sources.tfrecord.messages import FIELDS
from riskloom.sources.tfrecord.reader import (
    BAD_CHECKSUM,
    BAD_MESSAGE,
    SOUND,
    RecordFiles,
    parent_folder,
    is_shard,
)
from riskloom.sources.tfrecord.writer import write_messages
from riskloom.sources.workspace import materialize

# Delivered folder names are untrusted. Names that don't match this pattern are replaced with a hash in output paths.
SAFE_NAME_PATTERN = re.compile(r"(?!part)[A-Za-z0-9][A-Za-z0-9_.=-]{0,99}")


def split_packed_by_status(packed: DataFrame, width: int, output: str) -> DataFrame:
    """Write ``training``, ``scoring`` and ``quarantine`` under ``output`` and return all rows with their status."""
    validated_df = materialize(validate_packed_examples(packed, width), "checked")
    filters = {
        "training": training_examples,
        "scoring": scoring_examples,
        "quarantine": rejected_examples,
    }
    run_concurrently(
        packed.sparkSession,
        lambda name: write_table(filters[name](validated_df), f"{output}/{name}"),
        filters,
    )
    return validated_df.withColumns(
        {
            "scorable": is_scorable(),
            "trainable": F.col("status").isin(*TRAINABLE_STATUSES),
        }
    )


def export_shards(
    packed: DataFrame, width: int, output: str, shards: int | None = None
) -> DataFrame:
    """Write scorable examples to three folders of Parquet shards and read them back with a ``folder`` column."""
    spark = packed.sparkSession
    examples_df = materialize(
        validate_packed_examples(packed, width)
        .where(is_scorable())
        .drop("status", *PACKED),
        "examples",
    )
    bytes_by_set = estimate_example_set_bytes(examples_df, width)

    def export_example_set(name: str) -> DataFrame:
        write_parquet_shards(
            filter_example_set(examples_df, name),
            f"{output}/{name}",
            shard_count(bytes_by_set[name], shards),
        )
        return read_parquet_shards(
            spark, f"{output}/{name}", examples_df.schema
        ).withColumn("folder", F.lit(name))

    return reduce(
        DataFrame.unionByName, run_concurrently(spark, export_example_set, EXAMPLE_SETS)
    )


def validate_records(
    files: RecordFiles, width: int, columns: Sequence[str] = tuple(FIELDS)
) -> DataFrame:
    """Return all frames with a ``status``: the example status if intact, else the corruption or end-of-file status."""
    status = F.when(F.col("frame") == SOUND, example_status(width)).otherwise(
        F.col("frame")
    )
    return files.frames(columns).withColumn("status", status).drop("frame")


def load_valid_records(
    files: RecordFiles, width: int, accepted_statuses: Sequence[str], quarantine: str
) -> DataFrame:
    """Return records with an accepted status. Write rejected records and file truncation points to ``quarantine``."""
    return quarantine_rejected(
        validate_records(files, width, ["message", *FIELDS]),
        accepted_statuses,
        quarantine,
    )


def quarantine_rejected(
    validated_df: DataFrame, accepted_statuses: Sequence[str], quarantine: str
) -> DataFrame:
    """Quarantine rejected rows with their raw ``message`` and return the accepted rows.

    The input comes from :func:`validate_records` and is materialized so that it is computed only once.
    """
    is_accepted = F.col("status").isin(*accepted_statuses)
    frames_df = validated_df.where(F.col("status") != COMPLETE)
    records_df = materialize(
        frames_df.withColumn("message", F.when(~is_accepted, F.col("message"))),
        "records",
    )
    write_table(
        records_df.where(~is_accepted).select("path", "record_no", "status", "message"),
        quarantine,
    )
    return records_df.where(is_accepted).drop("message")


def audit_records(files: RecordFiles, width: int) -> DataFrame:
    """Report the end-of-file status and the total, corrupt, scorable and trainable frame counts per ``path``."""
    status = F.col("status")
    is_end_marker = F.col("status").isin(*ENDINGS)
    count_conditions = {
        "frames": ~is_end_marker,
        "bad_checksum": status == BAD_CHECKSUM,
        "bad_message": status == BAD_MESSAGE,
        "scorable": is_scorable(),
        "trainable": status.isin(*TRAINABLE_STATUSES),
    }
    file_status = F.max(
        F.when(status == BAD_HEADER, "bad_length").when(is_end_marker, status)
    )
    shard_stats_df = (
        validate_records(files, width)
        .groupBy("path")
        .agg(
            file_status.alias("status"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    ignored_files_df = files.files.where(~is_shard()).select(
        "path", F.lit("ignored").alias("status")
    )
    return shard_stats_df.unionByName(
        ignored_files_df, allowMissingColumns=True
    ).fillna(0)


def reshard_records(
    files: RecordFiles, width: int, output: str, shards: int | None = None
) -> DataFrame:
    """Reshard each folder's scorable records under ``output``, preserving every message byte for byte.

    Returns ``folder`` and ``message`` as read back from the new shards, with all checksums verified.
    """
    spark = files.files.sparkSession
    scorable_df = validate_records(files, width, ["message", *KEYS, *VECTORS]).where(
        is_scorable()
    )
    messages_df = materialize(
        scorable_df.select(
            parent_folder().alias("source"), "path", "record_no", "message"
        ),
        "messages",
    )
    source_sizes = (
        messages_df.groupBy("source").agg(F.sum(F.length("message"))).collect()
    )
    layout = [
        (source, _folder_name(source), shard_count(size, shards))
        for source, size in source_sizes
    ]
    folders_df = inline_table(spark, layout, "source string, folder string, shards int")
    lookup_bytes = sum(
        4 * (len(source) + len(folder) + 16) for source, folder, _ in layout
    )

    routed_df = lookup_join(
        messages_df, folders_df, ["source"], lookup_bytes=lookup_bytes
    )
    shard_counts = {folder: count for _, folder, count in layout}
    write_messages(
        routed_df.withColumn(
            "shard", F.pmod(F.xxhash64("path", "record_no"), "shards")
        ),
        output,
        shard_counts,
    )
    resharded_df = (
        RecordFiles.below(spark, output, list(shard_counts))
        .sound_frames(["message"])
        .withColumn("folder", parent_folder())
    )
    return lookup_join(
        resharded_df, folders_df, ["folder"], lookup_bytes=lookup_bytes
    ).selectExpr("source AS folder", "message")


def _folder_name(source: str) -> str:
    if all(SAFE_NAME_PATTERN.fullmatch(segment) for segment in source.split("/")):
        return source
    return "folder-" + hashlib.sha256(source.encode()).hexdigest()[:32]
