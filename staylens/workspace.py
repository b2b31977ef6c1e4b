"""Shared storage for checkpoints and intermediate results that must survive executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"
_SCRATCH = "short-lived"


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    A single-process session without that setting gets a temporary folder. On a cluster the
    setting is required, because executors could not see one machine's disk.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if f"{urlparse(configured_dir).path.rstrip('/')}/" not in current_dir:
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_single_process(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylens-"))
    return sc.getCheckpointDir()


def new_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def get_persistent_folder(spark: SparkSession) -> str:
    """Return the top-level shared folder, which is unaffected by scratch space cleanup."""
    return get_shared_folder(spark).partition(f"/{_SCRATCH}-")[0]


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary path in the shared folder and delete it recursively on exit."""
    scratch_dir = new_unique_path(spark, _SCRATCH)
    try:
        yield scratch_dir
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def released_afterwards(spark: SparkSession) -> Iterator[None]:
    """Redirect checkpoints and scratch tables to a temporary folder that is deleted on exit.

    Use this around an entire job: it changes the checkpoint directory for all application threads.
    """
    parent_dir = get_shared_folder(spark).rpartition("/")[0]
    with scratch_space(spark) as scratch_dir:
        spark.sparkContext.setCheckpointDir(scratch_dir)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(parent_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate the named SQL aggregates over it in the same pass."""
    observed_df, observation = _observe(df, metrics)
    return checkpoint(observed_df), observation.get


def stored(df: DataFrame, name: str, scratch_dir: str | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder or ``scratch_dir`` and read it back.

    Unlike a checkpoint, the result has accurate size statistics and supports column pruning.
    """
    path = (
        f"{scratch_dir}/{name}"
        if scratch_dir
        else new_unique_path(df.sparkSession, name)
    )
    return _write_and_reread(df, path)


def store_with_metrics(
    df: DataFrame, name: str, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named SQL aggregates over it in the same pass."""
    observed_df, observation = _observe(df, metrics)
    return stored(observed_df, name), observation.get


class IterationState:
    """Persists the state of an iterative job between iterations.

    Writes alternate between two Parquet folders, so storage does not grow with the iteration
    count. Checkpoints are unsuitable because they inherit the upstream plan's size estimate,
    which grows across repeated joins until planning takes longer than execution.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._folder = new_unique_path(spark, name)
        self._steps = 0

    def save(self, df: DataFrame, **metrics: str) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next state and collect its metrics. ``df`` may read the previous state."""
        path = f"{self._folder}/{self._steps % 2}"
        self._steps += 1
        observed_df, observation = _observe(df, metrics)
        return _write_and_reread(observed_df, path), observation.get


def _write_and_reread(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _observe(df: DataFrame, metrics: dict[str, str]) -> tuple[DataFrame, Observation]:
    observation = Observation()
    columns = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    return df.observe(observation, *columns), observation
