"""A merge-on-read Parquet table with one row per key, updated through numbered commits.

Plain Parquet cannot be updated in place, and rewriting a table for every batch costs as much as a
full rebuild. Each commit therefore writes only its own rows to a new folder, without reading
existing rows::

    0000000000-snapshot-<id>/    full table snapshot
    0000000001-changes-<id>/     inserts, updates and deletes by key
    0000000064-merged-<id>/      all changes since the snapshot, compacted to one per key

A folder becomes visible once Spark writes its ``_SUCCESS`` marker and is immutable from then on. An
interrupted write therefore leaves the table unchanged, and readers are isolated from the writer.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from touchline.folders import list_child_names, folder_size, hadoop_path, is_file
from touchline.operators.ranking import latest_per_key
from touchline.operators.unions import union_all
from touchline.scratch import ScratchTable
from touchline.sources.key_ranges import find_files_for_keys, partition_by_key_range

_COMMIT, _REMOVED = "_commit", "_removed"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-(snapshot|merged|changes)-\w+")

# Compaction rewrites the snapshot only once the changes reach this fraction of its size.
_REWRITE_THRESHOLD = 0.5


class _Part(NamedTuple):
    number: int
    kind: str
    path: str


class KeyedTable:
    """A table in ``folder`` with non-null ``key`` columns. Supports one writer at a time.

    Args:
        version: Columns that order a key's rows. The highest version wins regardless of commit
            order, and null is the oldest. If empty, the latest commit wins.
        ranged_by: An integer key column used to range-partition snapshots, so that ``lookup``
            can prune files.
        compact_every: The number of change folders that triggers compaction.
        keep_commits: If set, folders written by this instance are deleted once no longer needed to
            read the table as of that many commits ago. Folders from earlier runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        version: Sequence[str] = (),
        ranged_by: str | None = None,
        compact_every: int = 64,
        keep_commits: int | None = None,
    ):
        if keep_commits is not None and keep_commits < 1:
            raise ValueError(
                "One earlier commit must stay readable, to repeat a stopped batch."
            )
        self.spark = spark
        self.folder = folder
        self.key = list(key)
        self.version = list(version)
        self.ranged_by = ranged_by
        self.compact_every = compact_every
        self.keep_commits = keep_commits
        self._complete: set[str] = set()
        self._written: set[str] = set()

    def last_commit(self) -> int | None:
        """Return the latest commit number, or ``None`` if there are no commits."""
        return next((part.number for part in self._parts()), None)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.last_commit() is not None

    def is_repeat(self, number: int) -> bool:
        """Return whether ``number`` is the latest commit, as when a stream replays a batch."""
        return number == self.last_commit()

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table at commit ``as_of``, which defaults to the latest."""
        *change_parts, snapshot = self._required_parts(as_of)
        snapshot_df = self._scan([snapshot.path])
        if not change_parts:
            return snapshot_df.drop(_REMOVED, _COMMIT)
        candidates_df = changes_df = self._scan([part.path for part in change_parts])
        if self.version:
            candidates_df = union_all(
                changes_df, snapshot_df.join(changes_df, self.key, "left_semi")
            )
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti").drop(
            _REMOVED, _COMMIT
        )
        return union_all(self._resolve(candidates_df), unchanged_df)

    def lookup(self, keys: DataFrame, as_of: int | None = None) -> DataFrame:
        """Like ``read``, but return only rows matching ``keys``, which should be materialized."""
        paths = []
        for part in self._required_parts(as_of):
            is_range_partitioned = self.ranged_by and part.kind != "changes"
            paths += (
                find_files_for_keys(part.path, keys, self.ranged_by)
                if is_range_partitioned
                else [part.path]
            )
        return self._resolve(self._scan(paths).join(keys, self.key, "left_semi"))

    def committed_rows(self, number: int) -> DataFrame:
        """Return the rows passed to commit ``number``, which must not be the initial commit."""
        paths = [part.path for part in self._parts() if part[:2] == (number, "changes")]
        return self.spark.read.parquet(*paths).drop(_REMOVED, _COMMIT)

    def initialise(self, df: DataFrame) -> None:
        """Write ``df`` as commit 0, unless the table already exists."""
        if not self.exists():
            self.commit(df)

    def commit(
        self,
        df: DataFrame,
        delete_condition: Column | None = None,
        number: int | None = None,
    ) -> None:
        """Commit ``df`` (at most one row per key), treating ``delete_condition`` rows as deletes.

        ``number`` defaults to the next commit number. Replaying the latest commit is a no-op.
        """
        is_delete = lit(False) if delete_condition is None else delete_condition
        parts = self._current_parts()
        if not parts:
            self._write(df.where(~is_delete), number or 0, "snapshot")
            return
        last_number = parts[0].number
        number = last_number + 1 if number is None else number
        if number < last_number:
            raise ValueError(
                f"{self.folder} is at commit {last_number} and cannot go back to {number}."
            )
        if number == last_number:
            return
        changes_df = df.withColumns(
            {_REMOVED: is_delete, _COMMIT: lit(number).cast("long")}
        )
        commit_path = self._write(changes_df.to(self._change_schema), number, "changes")
        if len(parts) >= self.compact_every:
            self._compact([commit_path, *(part.path for part in parts)], number)
        if self.keep_commits is not None:
            for path in self._written.intersection(
                self.superseded(number - self.keep_commits)
            ):
                file_system, location = hadoop_path(self.spark, path)
                file_system.delete(location, True)
                self._written.remove(path)

    def upsert(self, df: DataFrame) -> None:
        """Commit the highest version of each key. Calls are idempotent and order-independent."""
        self.commit(latest_per_key(df, self.key, self.version))

    @contextmanager
    def newer_rows(
        self, df: DataFrame, as_of: int | None = None
    ) -> Iterator[DataFrame]:
        """Yield the highest version of each key in ``df``, where it is newer than the stored row.

        The stored row is included as the ``replaced`` struct. The result is valid only inside the
        ``with`` block.
        """
        with ScratchTable(latest_per_key(df, self.key, self.version)) as incoming_df:
            existing_df = self.lookup(incoming_df, as_of)
            replaced_df = existing_df.select(*self.key, struct("*").alias("replaced"))
            # For a new key this is a struct of nulls, which sorts before any version.
            existing_version = struct(*(f"replaced.{name}" for name in self.version))
            yield incoming_df.join(replaced_df, self.key, "left").where(
                struct(*self.version) > existing_version
            )

    def superseded(self, as_of: int | None = None) -> list[str]:
        """Return the folders no longer needed to read commit ``as_of`` or any later commit."""
        active_parts = self._current_parts(as_of)
        return [part.path for part in self._parts(as_of) if part not in active_parts]

    def _compact(self, paths: list[str], number: int) -> None:
        *change_sizes, snapshot_size = (folder_size(self.spark, path) for path in paths)
        if sum(change_sizes) >= _REWRITE_THRESHOLD * snapshot_size:
            self._write(self.read(), number, "snapshot")
        else:
            self._write(self._newest(self._scan(paths[:-1])), number, "merged")

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self._change_schema).parquet(*paths)

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, [*self.version, _COMMIT])

    def _resolve(self, df: DataFrame) -> DataFrame:
        return (
            self._newest(df).where(f"{_REMOVED} IS NOT TRUE").select(self._schema.names)
        )

    @cached_property
    def _schema(self) -> StructType:
        return self.spark.read.parquet(self._required_parts()[-1].path).schema

    @cached_property
    def _change_schema(self) -> StructType:
        return StructType([*self._schema]).add(_REMOVED, "boolean").add(_COMMIT, "long")

    def _parts(self, as_of: int | None = None) -> Iterator[_Part]:
        """Yield committed folders, newest first. A compaction precedes the changes it replaces."""
        for name in sorted(list_child_names(self.spark, self.folder), reverse=True):
            name_match = _FOLDER_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            is_candidate = name_match and (as_of is None or int(name_match[1]) <= as_of)
            if is_candidate and (
                path in self._complete or is_file(self.spark, f"{path}/_SUCCESS")
            ):
                self._complete.add(path)
                yield _Part(int(name_match[1]), name_match[2], path)

    def _current_parts(self, as_of: int | None = None) -> list[_Part]:
        parts = []
        for part in self._parts(as_of):
            if part.kind == "snapshot":
                return [*parts, part]
            if not parts or parts[-1].kind != "merged":
                parts.append(part)
        return []

    def _required_parts(self, as_of: int | None = None) -> list[_Part]:
        if parts := self._current_parts(as_of):
            return parts
        raise FileNotFoundError(f"No table has been committed in {self.folder}")

    def _write(self, df: DataFrame, number: int, kind: str) -> str:
        if self.ranged_by and kind != "changes":
            df = partition_by_key_range(df, self.ranged_by)
        path = f"{self.folder}/{number:010d}-{kind}-{uuid.uuid4().hex}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(path)
        self._written.add(path)
        return path
