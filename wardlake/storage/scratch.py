"""Scratch storage for intermediate tables, shared by all executors and retained until the application ends."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from tempfile import gettempdir
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardlake.storage.folders import Folder

# Each application's scratch directory, keyed by (application ID, checkpoint directory).
_scratch_folders: dict[tuple[str, str], str] = {}

# Paths allocated in the current thread's innermost `scratch_scope`.
_scoped_paths: ContextVar[list[str]] = ContextVar("scoped_paths")

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_conf_lock = Lock()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing has used yet, under `spark.checkpoint.dir`."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_folders:
        _scratch_folders[cache_key] = Folder(spark, checkpoint_dir).create_temporary(
            "wardlake"
        )
    path = f"{_scratch_folders[cache_key]}/{label}-{uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the scope, so long-running jobs do not leak them."""
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            Folder(spark, path).remove()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives Spark accurate
    size statistics for planning downstream joins.
    """
    path = scratch_path(rows.sparkSession, label)
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured unless Spark runs in local mode."""
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can read and write"
        )
    return Path(gettempdir()).as_uri()


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as a write finishes, instead of waiting for JVM garbage collection."""
    if not _cleanup_conf_lock.acquire(blocking=False):
        yield
        return
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    try:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        _cleanup_conf_lock.release()
