"""Interpretability tools for a trained network: feature ablation, prediction explanations and attention weights.

All ablations of an example are scored within its own task, so only small partial aggregates are shuffled.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import VECTORS, quoted, require_columns
from riskloom.models.arrays import (
    to_list_array,
    rebatch,
    example_batches,
    matrix,
    model_columns,
    model_inputs,
    sum_over_partitions,
)
from riskloom.models.network.layers import BatchPass, weighted_cross_entropy
from riskloom.models.network.scoring import (
    MAX_INPUT_MAGNITUDE,
    ROWS_PER_BATCH,
    predict,
    broadcast_weights,
)
from riskloom.models.network.weights import Weights, feature_count
from riskloom.sources.tables import inline_table
from riskloom.sources.workspace import materialize

ABLATION_SUM_COLUMNS = ("n_rows", "total_loss", "prob_change", "prob2_change")

# The values of f, f_nan and f_qcut that encode a missing feature.
MISSING_FEATURE_INPUTS = np.array([[0.0], [1.0], [0.0]])


def _predict_ablated(
    weights: Weights, inputs: np.ndarray, positions: list[int]
) -> np.ndarray:
    """Predict both probabilities for each row with the features at ``positions`` set to missing."""
    ablated = inputs.clip(-MAX_INPUT_MAGNITUDE, MAX_INPUT_MAGNITUDE).reshape(
        len(inputs), 3, inputs.shape[1] // 3
    )
    ablated[:, :, positions] = MISSING_FEATURE_INPUTS
    return predict(weights, ablated.reshape(inputs.shape))


def _compute_ablation_sums(
    weights: Weights, batches: Iterator[pa.RecordBatch], ablations: Sequence[list[int]]
) -> np.ndarray:
    """Compute ``ABLATION_SUM_COLUMNS`` for each list of ablated positions, using the first as the baseline."""
    sums = np.zeros((len(ablations), len(ABLATION_SUM_COLUMNS)))
    for inputs, labels, row_weights in example_batches(
        batches, ROWS_PER_BATCH, 3 * feature_count(weights)
    ):
        predictions = [
            _predict_ablated(weights, inputs, positions) for positions in ablations
        ]
        for row, probabilities in zip(sums, predictions):
            loss = weighted_cross_entropy(probabilities, labels, row_weights).sum()
            row += [
                len(probabilities),
                loss,
                *np.abs(probabilities - predictions[0]).sum(axis=0),
            ]
    return sums


def feature_ablation(examples: DataFrame, weights: Weights) -> DataFrame:
    """Return ``total_loss`` and each probability's mean absolute change per ablated ``pos`` (-1 is the baseline)."""
    weights_bc = broadcast_weights(examples, weights)
    ablations = [[], *([pos] for pos in range(feature_count(weights)))]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = _compute_ablation_sums(weights_bc.value, batches, ablations)
        if sums[0, 0]:
            yield pa.record_batch(
                [np.arange(len(ablations), dtype=np.int32) - 1, *sums.T],
                ["pos", *ABLATION_SUM_COLUMNS],
            )

    schema = "pos int, " + ", ".join(f"{name} double" for name in ABLATION_SUM_COLUMNS)
    means = [
        (F.sum(name) / F.sum("n_rows")).alias(name) for name in ABLATION_SUM_COLUMNS[1:]
    ]
    partial_sums = examples.select(model_columns()).mapInArrow(sum_partition, schema)
    return partial_sums.groupBy("pos").agg(
        F.sum("n_rows").cast("long").alias("n_rows"), *means
    )


def greedy_elimination(examples: DataFrame, weights: Weights) -> DataFrame:
    """At each ``step``, eliminate the ``pos`` whose removal gives the lowest ``total_loss``. Runs one pass per step."""
    weights_bc = broadcast_weights(examples, weights)
    examples_df = materialize(examples.select(model_columns()), "examples")
    n_partitions = examples_df.rdd.getNumPartitions()

    def evaluate_ablations(ablations: Sequence[list[int]]) -> np.ndarray:
        like = [np.empty((len(ablations), len(ABLATION_SUM_COLUMNS)))]
        return sum_over_partitions(
            examples_df,
            n_partitions,
            lambda batches: [
                _compute_ablation_sums(weights_bc.value, batches, ablations)
            ],
            like,
        )[0]

    remaining = list(range(feature_count(weights)))
    eliminated = []
    steps = []
    while remaining:
        n_rows, loss = evaluate_ablations([[*eliminated, pos] for pos in remaining]).T[
            :2
        ]
        if not n_rows[0]:
            break
        eliminated.append(remaining.pop(loss.argmin()))
        steps.append((len(eliminated), eliminated[-1], loss.min() / n_rows[0]))
    return inline_table(
        examples.sparkSession, steps, "step int, pos int, total_loss double"
    )


def explain_predictions(
    examples: DataFrame, weights: Weights, most: int = 3
) -> DataFrame:
    """Return the features that raise each example's ``prob`` the most, as reason codes for declined applicants.

    A feature's ``effect`` is the drop in ``prob`` when it is set to missing. The feature arrays are replaced by one
    row for each of the top ``most`` features (``pos``) with a positive effect, with its 1-based rank in ``place``.
    An example with no positive effects gets a single row in which these three columns are null.
    """
    require_columns(examples, VECTORS)
    weights_bc = broadcast_weights(examples, weights)
    n_features = feature_count(weights)

    @F.arrow_udf("prob double, effects array<double>")
    def explain(inputs: pa.Array) -> pa.Array:
        rows = matrix(inputs, 3 * n_features)
        ablations = [[], *([pos] for pos in range(n_features))]
        scores = np.column_stack(
            [
                _predict_ablated(weights_bc.value, rows, positions)[:, 0]
                for positions in ablations
            ]
        )
        return pa.StructArray.from_arrays(
            [scores[:, 0], to_list_array(scores[:, :1] - scores[:, 1:])],
            ["prob", "effects"],
        )

    ranked = "sort_array(transform(explained.effects, (effect, pos) -> struct(-effect AS change, pos)))"
    reasons = F.expr(f"slice(filter({ranked}, each -> each.change < 0), 1, {most})")
    passthrough_columns = [
        quoted(name) for name in examples.columns if name not in VECTORS
    ]
    return (
        examples.select(
            *passthrough_columns, explain(model_inputs()).alias("explained")
        )
        .select(
            *passthrough_columns,
            "explained.prob",
            F.posexplode_outer(reasons).alias("rank", "reason"),
        )
        .selectExpr(
            *passthrough_columns,
            "prob",
            "rank + 1 AS place",
            "reason.pos",
            "-reason.change AS effect",
        )
    )


def mean_attention(examples: DataFrame, weights: Weights) -> DataFrame:
    """Return the mean attention weight over all examples for each ``head``, ``query_pos`` and ``key_pos``."""
    weights_bc = broadcast_weights(examples, weights)
    width = 3 * feature_count(weights)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n_rows = 0, 0
        for batch in rebatch(batches, ROWS_PER_BATCH):
            inputs = matrix(batch["inputs"], width).clip(
                -MAX_INPUT_MAGNITUDE, MAX_INPUT_MAGNITUDE
            )
            total = total + BatchPass(weights_bc.value).attention_sums(inputs)
            n_rows = n_rows + len(batch)
        if n_rows:
            head, query, key = np.indices(total.shape, np.int32).reshape(3, -1)
            columns = [head + 1, query, key, total.ravel(), np.full(total.size, n_rows)]
            yield pa.record_batch(
                columns, ["head", "query_pos", "key_pos", "total", "n_rows"]
            )

    return (
        examples.select(model_inputs())
        .mapInArrow(
            sum_partition,
            "head int, query_pos int, key_pos int, total double, n_rows long",
        )
        .groupBy("head", "query_pos", "key_pos")
        .agg((F.sum("total") / F.sum("n_rows")).alias("mean_attention"))
    )
