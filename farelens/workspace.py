"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import pickle
import shutil
import tempfile
import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from dataclasses import dataclass
from typing import Any, TypeVar

from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from farelens.filesystem import hadoop_path, make_temporary_folder
from farelens.names import quote
from farelens.session import session_settings

# Maximum measured size of a table that may be broadcast.
BROADCAST_BYTES = 32 * 2**20

_setup_lock = threading.Lock()
_intermediate_folders: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)
T = TypeVar("T")


def get_shared_folder(spark: SparkSession) -> str:
    """This application's part of the folder named by `spark.checkpoint.dir`.

    Where the setting is absent, a single-machine session gets a temporary folder that is removed
    at exit. On a cluster that would be invisible to the executors, so the setting is required.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(checkpoint_dir or _create_local_temp_folder())
        return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return make_temporary_folder(spark, get_shared_folder(spark), label)


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as Parquet and read it back, so it is never recomputed."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark, "stage")
    _track_intermediate_folder(folder)
    df.write.mode("append").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


class IntermediateFolders:
    """Tracks the folders that `stage` and `measure` create for one unit of work."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._created: list[str] = []

    @contextmanager
    def collecting(self) -> Iterator[IntermediateFolders]:
        """Track the intermediate folders created inside the `with` block."""
        token = _intermediate_folders.set(self._created)
        try:
            yield self
        finally:
            _intermediate_folders.reset(token)

    def release(self) -> None:
        """Delete the tracked folders. DataFrames backed by them can no longer be used."""
        while self._created:
            filesystem, path = hadoop_path(self._spark, self._created.pop())
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate folders created inside the `with` block when it exits."""
    with IntermediateFolders(spark).collecting() as folders:
        try:
            yield
        finally:
            folders.release()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame inside the `with` block. Lineage is kept, so lost blocks are recomputed."""
    # Without this setting, AQE cannot coalesce the small shuffle partitions of a cached plan.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with _setup_lock, session_settings(df.sparkSession, coalesce_settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@dataclass(frozen=True)
class CheckpointedTable:
    """A checkpointed DataFrame with the row count, size and metrics observed while writing it."""

    table: DataFrame
    rows: int
    size_bytes: int
    metrics: Mapping[str, Any]

    def for_join(self, where: str | None = None) -> DataFrame:
        """Return the table, optionally filtered, with a broadcast hint if it is small enough."""
        if where is None:
            return broadcast_if_small(self.table, self.size_bytes)
        filtered_df = self.table.where(where)
        return (
            broadcast(filtered_df)
            if can_broadcast(self.size_bytes)
            else measure(filtered_df).for_join()
        )


def measure(df: DataFrame, **metrics: Column) -> CheckpointedTable:
    """Checkpoint a DataFrame, collecting its size and the given aggregates in the same pass.

    Spark cannot reliably estimate the size of an aggregate, so joining one back to its source
    shuffles the whole source. Measuring first allows a broadcast join when the result is small.
    When it is large, the checkpoint leaves a plain shuffle join, whose skewed partitions AQE can
    split.
    """
    get_shared_folder(df.sparkSession)
    observation = Observation()
    checkpointed_df = df.observe(
        observation,
        expr("count(1) AS _rows"),
        expr(f"sum({_build_row_size_sql(df.schema)}) AS _bytes"),
        *(metric.alias(name) for name, metric in metrics.items()),
    ).checkpoint()
    _track_intermediate_folder(
        checkpointed_df._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
    )
    observed_metrics = observation.get
    return CheckpointedTable(
        checkpointed_df,
        rows=observed_metrics.get("_rows") or 0,
        size_bytes=observed_metrics.get("_bytes") or 0,
        metrics={name: observed_metrics.get(name) for name in metrics},
    )


def broadcast_if_small(df: DataFrame, size_bytes: float) -> DataFrame:
    """Add a broadcast hint if `size_bytes`, an upper bound on the size, is within the threshold."""
    return broadcast(df) if can_broadcast(size_bytes) else df


def can_broadcast(size_bytes: float) -> bool:
    """Return whether `size_bytes` is within the broadcast threshold."""
    return size_bytes <= BROADCAST_BYTES


def share(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a bounded-size object with its code, so executors need not install the package."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(value)))


@dataclass(frozen=True)
class _PickledByValue:
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently, so that short stages do not leave cores idle."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as pool:
        futures = {
            name: pool.submit(copy_context().run, inherit_session(task))
            for name, task in tasks.items()
        }
        return {name: future.result() for name, future in futures.items()}


def _create_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="farelens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _track_intermediate_folder(folder: str) -> None:
    if (tracked_folders := _intermediate_folders.get()) is not None:
        tracked_folders.append(folder)


def _build_row_size_sql(schema: StructType) -> str:
    """Build a SQL expression that estimates the in-memory size of a row in bytes."""
    size_exprs = [f"{8 * (len(schema) + 1)}L"]
    for field in schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(
                f"4L * coalesce(octet_length(to_json({quote(field.name)})), 0)"
            )
    return " + ".join(size_exprs)
