"""Cluster utilities: shared scratch space, checkpoints, broadcast hints and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_LOOKUP_BYTES = 8 * 2**20


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="sheetpress-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder, for jobs that are given no output folder."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it on exit."""
    folder = new_temp_folder(spark, label)
    try:
        yield folder
    finally:
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, so they survive executor loss."""
    shared_folder(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if _estimated_bytes(checkpointed) < 2**63:
        return checkpointed
    # A checkpoint inherits its plan's size estimate, and each join multiplies these estimates. In a loop, their digit
    # count would double every iteration until planning hangs, so rebuild the DataFrame to drop an inflated estimate.
    spark, jdf = rows.sparkSession, checkpointed._jdf
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        jdf.queryExecution().toRdd(), jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its estimated size is small; otherwise its join will shuffle.

    Lookups have few keys, such as a handful of languages, so shuffling by them would be badly skewed.
    """
    return (
        lookup.hint("broadcast")
        if _estimated_bytes(lookup) <= MAX_LOOKUP_BYTES
        else lookup
    )


def task_count(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy steps, which AQE would coalesce into too few tasks."""
    cores = spark.sparkContext.defaultParallelism
    # A cluster may not have all its executors yet.
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, propagating any failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
