"""Scratch storage for intermediate results, shared by all executors and safe from executor loss.

Each application creates its own directory under `spark.checkpoint.dir`. Only that directory is
deleted when the application exits.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from trendweir.sources import filesystem

_application_dirs: dict[str, str] = {}
_scoped_dirs: ContextVar[list[str] | None] = ContextVar("scoped_folders", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application exits."""
    path = f"{_get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    if (scoped_paths := _scoped_dirs.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so streaming jobs do not accumulate them."""
    scoped_paths: list[str] = []
    token = _scoped_dirs.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for path in scoped_paths:
            fs, hadoop_path = filesystem.resolve(spark, path)
            fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back to truncate its lineage.

    Unlike a cache, the table survives executor loss and gives Spark accurate size statistics.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block, so that multiple actions can reuse it."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="trendweir-"))
    return sc.getCheckpointDir()


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        path = f"{shared_dir}/trendweir-{uuid.uuid4().hex}"
        fs, hadoop_path = filesystem.resolve(spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_dirs[shared_dir] = path
    return _application_dirs[shared_dir]
