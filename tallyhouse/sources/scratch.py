"""Intermediate results, kept in the shared folder that the cluster names in `spark.checkpoint.dir`.

Nothing is kept on an executor's own disk or in its memory, so losing one costs only its running tasks.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.filesystem import TemporaryFolder

_innermost_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_active_writes: Counter[SparkSession] = Counter()
_active_writes_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyhouse-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


@cache
def _session_scope(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(spark, get_shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data written inside the block when the block exits, rather than on application exit."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _innermost_scope.set(folder)
    try:
        yield
    finally:
        _innermost_scope.reset(token)
        folder.remove()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch storage."""
    folder = _innermost_scope.get() or _session_scope(spark)
    return f"{folder.path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session configures it explicitly."""
    with _active_writes_lock:
        manages_conf = (
            _active_writes[spark] > 0
            or spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
        )
        if manages_conf:
            _active_writes[spark] += 1
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _active_writes_lock:
            if manages_conf:
                _active_writes[spark] -= 1
                if not _active_writes[spark]:
                    del _active_writes[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, using `read_session` if given or else its own session.

    This truncates lineage, enables column pruning downstream, and replaces the optimizer's size estimate with
    the actual size. Upstream shuffle files are removed from the executors immediately instead of waiting for
    garbage collection.
    """
    spark = read_session or df.sparkSession
    path = scratch_path(spark, "table")
    with _shuffle_cleanup_enabled(df.sparkSession):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
