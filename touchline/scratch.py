"""Materialize intermediate results as Parquet in shared storage.

Writing a table truncates lineage, and the data survives executor loss. Unlike a checkpoint, it is
columnar and has accurate size statistics, so downstream steps benefit from column pruning and
Spark can tell whether it is small enough to broadcast.
"""

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from touchline.folders import hadoop_path, new_scratch_path

_ROWS_PER_FILE = 100_000
_CURRENT_SCOPE: ContextVar["Scope | None"] = ContextVar("scratch_scope", default=None)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_LOCK = Lock()
_previous_cleanup_settings: dict[SparkSession, list[str]] = defaultdict(list)


class Scope:
    """Tracks the scratch folders created within a ``scratch_scope``."""

    def __init__(self, outer: "Scope | None"):
        self._outer = outer
        self.folders: list[ScratchFolder] = []

    def keep(self, folder: "ScratchFolder") -> None:
        """Exclude a folder from this scope's cleanup and move it to the enclosing scope, if any."""
        self.folders.remove(folder)
        if self._outer:
            self._outer.folders.append(folder)


@contextmanager
def scratch_scope() -> Iterator[Scope]:
    """Delete the block's scratch folders on exit. Write or collect results before exiting."""
    scope = Scope(_CURRENT_SCOPE.get())
    token = _CURRENT_SCOPE.set(scope)
    try:
        yield scope
    finally:
        _CURRENT_SCOPE.reset(token)
        for folder in scope.folders:
            folder.discard()


class ScratchFolder:
    """A temporary folder in shared storage, deleted on ``scratch_scope`` or application exit."""

    def __init__(self, spark: SparkSession):
        self.path = new_scratch_path(spark, "scratch")
        self._file_system, self._location = hadoop_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)
        if scope := _CURRENT_SCOPE.get():
            scope.folders.append(self)

    def discard(self) -> None:
        """Delete the folder immediately. It must not be read afterwards."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


class ScratchTable(ScratchFolder):
    """A DataFrame written eagerly and read back as ``rows``. A ``with`` block deletes it on exit."""

    def __init__(
        self,
        rows: DataFrame,
        *,
        partition_by: str | None = None,
        compression: str | None = None,
        **metrics: Column,
    ):
        super().__init__(rows.sparkSession)
        self._observation = Observation()
        aggregates = [expr.alias(name) for name, expr in metrics.items()]
        observed = rows.observe(
            self._observation, F.count("*").alias("_count"), *aggregates
        )
        observed.write.parquet(self.path, "append", partition_by, compression)
        self.rows = rows.sparkSession.read.schema(rows.schema).parquet(self.path)

    @cached_property
    def metrics(self) -> dict[str, Any]:
        """The named aggregate metrics observed during the write."""
        return self._observation.get

    @property
    def count(self) -> int:
        """The number of rows."""
        return self.metrics["_count"]

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_exc_info) -> None:
        self.discard()


@contextmanager
def enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files as soon as each write in the block completes.

    The setting is session-wide but does not affect results. The last writer to exit restores it.
    """
    with _CLEANUP_LOCK:
        _previous_cleanup_settings[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _CLEANUP_LOCK:
            spark.conf.set(
                _SHUFFLE_CLEANUP_KEY, _previous_cleanup_settings[spark].pop()
            )


def limit_partitions(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce ``rows`` based on ``max_rows``, an upper bound on its row count.

    Without this, an iterative job over a small or shrinking table would write one file per shuffle
    partition on every iteration.
    """
    return rows.coalesce(max_rows // _ROWS_PER_FILE + 1)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back so downstream steps avoid recomputing it."""
    return ScratchTable(rows).rows
