"""Score examples with a trained network. Scoring is a projection, so it also supports streaming DataFrames."""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.columns import PROBABILITIES, VECTORS, require_columns
from riskloom.models.arrays import matrix, model_inputs, unbuffered
from riskloom.models.network.layers import BatchPass, sigmoid
from riskloom.models.network.weights import Weights, feature_count
from riskloom.sources.workspace import distribute_package

# Matrix kernel results can differ in the last bit depending on shape. Padding every batch to this size makes each
# row's result independent of how the rows are batched.
ROWS_PER_BATCH = 384

# The network saturates well below this magnitude, and products of larger inputs could overflow.
MAX_INPUT_MAGNITUDE = 1e100


def broadcast_weights(df: DataFrame, weights: Weights) -> Broadcast:
    """Distribute the package to the executors and broadcast the weights in double precision."""
    distribute_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(
        {name: array.astype(np.float64) for name, array in weights.items()}
    )


@unbuffered()
def predict(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Predict both probabilities for each row, using the stored normalisation statistics and no dropout."""
    padded = np.pad(
        inputs.clip(-MAX_INPUT_MAGNITUDE, MAX_INPUT_MAGNITUDE),
        [(0, -len(inputs) % ROWS_PER_BATCH), (0, 0)],
    )
    logits = np.empty((len(padded), len(PROBABILITIES)))
    for start in range(0, len(padded), ROWS_PER_BATCH):
        logits[start : start + ROWS_PER_BATCH] = BatchPass(weights).logits(
            padded[start : start + ROWS_PER_BATCH]
        )[0]
    return sigmoid(logits[: len(inputs)])


def score(examples: DataFrame, weights: Weights) -> DataFrame:
    """Replace the feature arrays of scorable examples with ``prob`` and ``prob2``. Only the arrays leave the JVM."""
    require_columns(examples, VECTORS)
    weights_bc = broadcast_weights(examples, weights)
    width = 3 * feature_count(weights)

    @F.arrow_udf("prob double, prob2 double")
    def predict_udf(inputs: pa.Array) -> pa.Array:
        probabilities = predict(weights_bc.value, matrix(inputs, width))
        return pa.StructArray.from_arrays(list(probabilities.T), PROBABILITIES)

    return (
        examples.withColumn("scored", predict_udf(model_inputs()))
        .select("*", "scored.*")
        .drop("scored", *VECTORS)
    )
