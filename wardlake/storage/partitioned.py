"""Configuration for partitioned writes that skip Spark's pre-write sort."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_OPEN_FILES = 64

# Each open file buffers one compressed row group or stripe in memory, so keep them small.
SMALL_BUFFER_OPTIONS = dict.fromkeys(
    ["parquet.block.size", "orc.stripe.size"], 16 * 2**20
)

_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Per-session reference count of the writes that depend on the config override.
_active_writes: Counter = Counter()
_conf_lock = Lock()


@contextmanager
def without_sorting(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers, so each task keeps one file open per partition instead of sorting.

    By default, Spark first sorts each task's uncompressed rows by partition. In this context, a task
    sorts its remaining rows only if it exceeds `MAX_OPEN_FILES` partitions. A limit already set on
    the session is preserved; otherwise, the default is restored when the last active context exits.
    """
    java_session = spark._jsparkSession
    with _conf_lock:
        is_overridden = (
            java_session in _active_writes or spark.conf.get(_MAX_WRITERS_CONF) == "0"
        )
        if is_overridden:
            spark.conf.set(_MAX_WRITERS_CONF, MAX_OPEN_FILES)
            _active_writes[java_session] += 1
    try:
        yield
    finally:
        if is_overridden:
            with _conf_lock:
                _active_writes[java_session] -= 1
                if not _active_writes[java_session]:
                    del _active_writes[java_session]
                    spark.conf.unset(_MAX_WRITERS_CONF)
