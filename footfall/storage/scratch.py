"""Intermediate tables in the cluster's shared checkpoint folder.

Materialized tables truncate lineage, freeze non-deterministic values and survive executor loss. Unlike a cache,
they also give the optimizer accurate size statistics and allow column pruning.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from footfall.storage.files import Folder, unique_folder_name

_WIDE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
    "parquet.block.size": 8 << 20,
    "parquet.block.row.count.limit": 1024,
}

_run_folders: dict[tuple[str, str], str] = {}
_scoped_folders: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_folders", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch folder, which is deleted on application exit."""
    root = get_shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        folder = f"{root}/footfall-{uuid4().hex}"
        Folder(spark, folder).create_for_this_run()
        _run_folders[run_key] = folder
    path = f"{_run_folders[run_key]}/{unique_folder_name(label)}"
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(Folder(spark, path))
    return path


def output_path(spark: SparkSession, output: str | None) -> str:
    """Return the persistent path ``output``, which must not exist yet, or a scratch path if it is None."""
    if output is None:
        return scratch_path(spark, "output")
    Folder(spark, output).require_new()
    return output


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch tables that this thread writes inside the block and delete them on exit."""
    token = _scoped_folders.set([])
    try:
        yield
    finally:
        folders = _scoped_folders.get()
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove_own()


def write_and_read(rows: DataFrame, path: str, wide_rows: bool = False) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back.

    Parquet I/O buffers thousands of rows at a time. Set ``wide_rows`` if that many might not fit in memory.
    """
    rows.write.options(**(_WIDE_ROW_OPTIONS if wide_rows else {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, wide_rows: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation."""
    return write_and_read(rows, scratch_path(rows.sparkSession, "table"), wide_rows)


def materialize_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also compute table-level aggregate metrics in the same pass."""
    return _write_and_measure(rows, scratch_path(rows.sparkSession, "table"), metrics)


class IterationCheckpoint:
    """Checkpoint for iterative jobs. Keeps only the latest iteration's scratch table to bound disk usage."""

    def __init__(self):
        self._folder: Folder | None = None

    def write(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_and_measure`, then delete the previous checkpoint. ``rows`` may safely depend on it."""
        path = scratch_path(rows.sparkSession, "step")
        result = _write_and_measure(rows, path, metrics)
        if self._folder:
            self._folder.remove_own()
        self._folder = Folder(rows.sparkSession, path)
        return result


def _write_and_measure(
    rows: DataFrame, path: str, metrics: dict[str, Column]
) -> tuple[DataFrame, dict[str, Any]]:
    if not metrics:
        return write_and_read(rows, path), {}
    observation = Observation()
    df = write_and_read(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return df, observation.get
