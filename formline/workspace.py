"""Materialize intermediate results to shared storage and run independent jobs concurrently.

Reused results are written as Parquet tables under ``spark.checkpoint.dir``. No data is stored only on executors, so
losing an executor costs only its running tasks.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from formline.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
CONCURRENT_JOBS_SETTING = "spark.formline.concurrentJobs"
DEFAULT_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="formline-")
        files.remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/formline-{purpose}-{uuid.uuid4().hex}"
    )


def write_and_read(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back, so that downstream steps do not recompute it."""
    df.write.partitionBy(*partition_by).parquet(path)
    stored_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored_df.select(*df.columns) if partition_by else stored_df


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """Yield a unique scratch path, then register it for deletion when the application exits."""
    path = new_scratch_path(spark, "scratch")
    yield path
    files.remove_at_exit(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and return that table."""
    with scratch_path(df.sparkSession) as path:
        return write_and_read(df, path)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item in a thread pool, so that concurrent jobs fill each other's scheduling gaps."""
    max_workers = int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, str(DEFAULT_CONCURRENT_JOBS))
    )
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_parallel_jobs(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order."""
    return map_concurrently(spark, lambda job: job(), jobs)
