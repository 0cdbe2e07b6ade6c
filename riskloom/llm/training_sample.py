"""Size-limited stratified sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import quoted, require_columns
from riskloom.llm.documents import text_or_empty
from riskloom.sources.tables import inline_table
from riskloom.sources.workspace import materialize

MAX_LABELS = 1000


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes of a training sample. Both limits are split evenly across labels."""

    rows: int = 4000
    n_bytes: int = 16 << 20


def draw_sample(
    labelled: DataFrame, label_col: str, limits: SampleLimits
) -> tuple[list[bytes], list]:
    """Return untruncated UTF-8 texts and their labels, sampled and ordered by hash so partitioning has no effect.

    Rows with a null label or a null or empty text are dropped, and texts are deduplicated within each label.
    """
    require_columns(labelled, ["text", label_col])
    spark = labelled.sparkSession
    examples = labelled.select(
        text_or_empty(), F.col(quoted(label_col)).alias("label")
    ).where("label IS NOT NULL AND text != ''")
    examples = examples.withColumn("ticket", F.xxhash64("text", "label"))
    keys = examples.select(
        "ticket",
        F.xxhash64("label").alias("kind"),
        F.octet_length("text").alias("n_bytes"),
    )
    distinct_keys = materialize(keys.distinct(), "tickets")

    label_counts = distinct_keys.groupBy("kind").count().limit(MAX_LABELS + 1).collect()
    if len(label_counts) > min(MAX_LABELS, limits.rows):
        raise ValueError(
            f"{label_col} has more than {min(MAX_LABELS, limits.rows)} values"
        )
    if not label_counts:
        return [], []
    rows_per_label = limits.rows // len(label_counts)
    bytes_per_label = limits.n_bytes // len(label_counts)

    # Sort by each hash's expected rank within its label, so the lowest hashes of even the rarest labels come first.
    expected_rank = (F.col("ticket") / 2.0**64 + 0.5) * F.col("count")
    eligible_keys = distinct_keys.where(F.col("n_bytes") <= bytes_per_label)
    keys_with_counts = eligible_keys.join(
        F.broadcast(inline_table(spark, label_counts, "kind long, count long")), "kind"
    )
    candidates = (
        keys_with_counts.orderBy(expected_rank, "ticket")
        .limit(2 * limits.rows)
        .toArrow()
    )
    sampled_keys = []
    for label_hash, _ in label_counts:
        label_candidates = candidates.filter(
            candidates["kind"].to_numpy() == label_hash
        )[:rows_per_label]
        sampled_keys += (
            label_candidates["ticket"]
            .to_numpy()[
                np.cumsum(label_candidates["n_bytes"].to_numpy()) <= bytes_per_label
            ]
            .tolist()
        )

    sampled_keys_df = F.broadcast(inline_table(spark, zip(sampled_keys), "ticket long"))
    sample = (
        examples.join(sampled_keys_df, "ticket", "left_semi")
        .distinct()
        .toArrow()
        .sort_by("ticket")
    )
    return sample["text"].cast("binary").to_pylist(), sample["label"].to_pylist()
