"""SparkSession creation, configuration and parallelism helpers."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MIN_TASK_BYTES = 8 << 20

# The JVM does not JIT-compile methods over 8,000 bytes, and whole-stage codegen exceeds that on a scan of about
# 30 columns. With this limit Spark falls back to smaller methods, which is several times faster.
RUNTIME_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

DEFAULT_SETTINGS = {
    **RUNTIME_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds every message ID, so it must not be limited by the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression dominates planning time on wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_conf_override_lock = threading.Lock()
_previous_conf_values: dict[tuple[SparkSession, str], list[str]] = {}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results are the same on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply ``RUNTIME_SETTINGS`` to an existing session without overriding values that are already set."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster runs concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_parallelism(spark)
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Choose a partition count for ``df``, between one per core and :func:`get_shuffle_partitions`.

    Spark never coalesces a shuffle with an explicit partition count, so this uses the optimizer's size estimate.
    """
    spark = df.sparkSession
    n_bytes = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return min(
        max(n_bytes // MIN_TASK_BYTES, get_parallelism(spark)),
        get_shuffle_partitions(spark),
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring the original value when the last thread exits."""
    with _conf_override_lock:
        _previous_conf_values.setdefault((spark, key), []).append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _conf_override_lock:
            spark.conf.set(key, _previous_conf_values[spark, key].pop())
            if not _previous_conf_values[spark, key]:
                del _previous_conf_values[spark, key]


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup after each query. Intended for steps that materialize their results."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 4,
) -> list[Result]:
    """Run the independent Spark jobs ``func(item)`` in a thread pool to make use of idle executors."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
