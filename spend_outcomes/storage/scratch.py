"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several steps is materialized once as Parquet. This tolerates executor loss,
allows column pruning downstream, and gives the planner accurate size statistics.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from spend_outcomes.errors import ConfigurationError
from spend_outcomes.storage.folders import hadoop_path

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_run_folders: dict[tuple[str, str], str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir`` and enable checkpoints in it.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not root:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = f"file://{tempfile.mkdtemp(prefix='spend-outcomes-')}"
        fs, jvm_path = hadoop_path(spark, root)
        fs.deleteOnExit(jvm_path)
    if not active_dir:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the application or enclosing scope exits."""
    return f"{_scope.get() or _run_folder(spark)}/{uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back. ``path`` defaults to a scratch path."""
    spark = rows.sparkSession
    path = path or scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(rows: DataFrame, agg_expr: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and return the result with the value of ``agg_expr`` over it."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(agg_expr).first()[0]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not leak storage."""
    folder = scratch_path(spark)
    fs, jvm_path = hadoop_path(spark, folder)
    fs.mkdirs(jvm_path)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs.delete(jvm_path, True)


def _run_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch folder, which is deleted on exit."""
    root = checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _run_folders:
        folder = f"{root.rstrip('/')}/spend-outcomes-{uuid4().hex}"
        fs, jvm_path = hadoop_path(spark, folder)
        fs.mkdirs(jvm_path)
        fs.deleteOnExit(jvm_path)
        _run_folders[cache_key] = folder
    return _run_folders[cache_key]
