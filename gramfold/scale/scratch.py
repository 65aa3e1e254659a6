"""Intermediate tables in the cluster's shared checkpoint directory.

A table materialized there survives executor loss, truncates lineage, lets several consumers share
one scan of the corpus, and gives the planner accurate size statistics.
"""

import functools
import re
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from gramfold.sources.filesystem import FileSystem, join
from gramfold.sources.tables import save_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    shared = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared:
        return shared
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


@functools.cache
def _application_folder(shared: str, application_id: str) -> str:
    fs = FileSystem(SparkSession.active(), shared)
    return fs.folder_until_exit(shared, f"gramfold-{application_id}")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path that is cleaned up when the application or ``scratch_scope`` exits."""
    folder = _scope_folder.get() or _application_folder(
        _shared_folder(spark), spark.sparkContext.applicationId
    )
    return join(folder, f"{label}-{uuid.uuid4().hex[:12]}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context on exit, for long-running jobs."""
    shared = _shared_folder(spark)
    with FileSystem(spark, shared).temporary_folder(shared, "gramfold-scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to scratch storage and return a DataFrame backed by the result."""
    return save_table(df, scratch_path(df.sparkSession, label))


def make_iteration_materializer(
    spark: SparkSession, label: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a ``materialize`` function for iterative jobs that keeps only the last two results."""
    folder = scratch_path(spark, label)
    recent_names = deque(maxlen=2)
    fs = FileSystem(spark, folder)

    def materialize_iteration(df: DataFrame) -> DataFrame:
        recent_names.append(fs.new_name(folder, "pass"))
        materialized = save_table(df, join(folder, recent_names[-1]))
        fs.remove_own(folder, keep=recent_names)
        return materialized

    return materialize_iteration
