"""Scratch space and checkpoints on storage shared by all cluster nodes.

Intermediate results are written as tables, so losing an executor only reruns its active tasks.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trialweave import folders

_checkpoints_to_remove: ContextVar[list[str]] = ContextVar("steps_to_remove")
_compression: ContextVar[str | None] = ContextVar("compression", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else one in the session's warehouse.

    A cluster whose warehouse is a local path must name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if (
        warehouse_dir.startswith(("/", "file:"))
        and sc.master.partition("[")[0] != "local"
    ):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return f"{warehouse_dir.rstrip('/')}/checkpoints"


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's directory under the checkpoint root."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_root(spark)}/trialweave-{app_id}/{name}-{uuid.uuid4().hex}"


def store(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table at ``location`` and read it back."""
    rows.write.parquet(location, compression=_compression.get())
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage by writing to Parquet.

    Unlike ``DataFrame.checkpoint``, this allows column pruning downstream and gives the optimizer
    the actual table size instead of an estimate that compounds with every join in a loop.
    """
    return store(rows, _new_checkpoint_path(rows.sparkSession))


class IterationCheckpointer:
    """Checkpoint each iteration of a loop, keeping only the latest on disk."""

    def __init__(self) -> None:
        self._newest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, which must not be read again."""
        previous_path, self._newest = self._newest, _new_checkpoint_path(
            rows.sparkSession
        )
        checkpointed_df = store(rows, self._newest)
        if previous_path:
            _remove_checkpoint(rows.sparkSession, previous_path)
        return checkpointed_df


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the checkpoints that :func:`materialize` created inside the block.

    A job's result may depend on these checkpoints, so write it out before the block exits.
    """
    checkpoint_paths: list[str] = []
    token = _checkpoints_to_remove.set(checkpoint_paths)
    try:
        yield
    finally:
        _checkpoints_to_remove.reset(token)
        for checkpoint_path in checkpoint_paths:
            _remove_checkpoint(spark, checkpoint_path)


@contextmanager
def compact_steps() -> Iterator[None]:
    """Use Zstandard compression for tables written by :func:`store` inside the block."""
    token = _compression.set("zstd")
    try:
        yield
    finally:
        _compression.reset(token)


def _new_checkpoint_path(spark: SparkSession) -> str:
    checkpoint_path = new_scratch_path(spark, "step")
    _checkpoints_to_remove.get([]).append(checkpoint_path)
    return checkpoint_path


def _remove_checkpoint(spark: SparkSession, step: str) -> None:
    fs, path = folders.resolve_hadoop_path(spark, step)
    fs.delete(path, True)
