"""Stream deduplication and watermark-based state eviction."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVENT_TIME = "event_time"


def with_optional_watermark(
    df: DataFrame, time_col: str, delay: str | None
) -> DataFrame:
    """Add ``time_col`` as a watermarked ``EVENT_TIME``. State keyed on it expires ``delay`` behind the latest event.

    If ``delay`` is None, ``df`` is returned unchanged and state never expires.
    """
    if delay is None:
        return df
    return df.withColumn(EVENT_TIME, F.col(time_col).cast("timestamp")).withWatermark(
        EVENT_TIME, delay
    )


def deduplicate_by_key(
    df: DataFrame, key_col: str, time_col: str, watermark_delay: str | None = None
) -> DataFrame:
    """Deduplicate a stream on ``key_col``, keeping the first row received for each key.

    By default every key is retained, so no row is dropped as late and state grows with the number of keys. If the
    source guarantees a maximum lateness in ``time_col``, pass it as ``watermark_delay`` (e.g. ``"14 days"``) to
    evict older keys.

    A stream cannot pre-aggregate before its stateful operator, so the read tasks drop duplicates locally first.
    This stops a message that a faulty producer keeps resending from overloading the task that holds its key.
    Only the key column is sent to Python for this step.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(ids, ids), pa.array(range(len(ids)), pa.int32()))

    prefiltered_df = with_optional_watermark(
        df.where(is_first_in_batch.asNondeterministic()(key_col)),
        time_col,
        watermark_delay,
    )
    return prefiltered_df.dropDuplicates(
        [key_col] if watermark_delay is None else [key_col, EVENT_TIME]
    )
