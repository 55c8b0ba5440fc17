"""Versioned Parquet tables with atomic writes."""

import logging
import re
import time
from collections.abc import Callable, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.operators.joins import (
    lookup_join_null_safe,
    bloom_prefilter,
    hint_shuffle_join,
)
from reelmart.operators.picking import last_per_key
from reelmart.session import materialize
from reelmart.sources.files import glob_paths, get_size_bytes

_log = logging.getLogger(__name__)

_LOAD_DIR_GLOB = "version=*/load_no=*"
_LOAD_PATH_PATTERN = re.compile(r"/version=(\d+)/load_no=(\d+)(?:/_SUCCESS)?$")
_LOADS_PER_VERSION = 16
_LARGE_TABLE_BYTES = 2 * 2**20


class Table:
    """A table of Parquet files in ``<path>/version=V/load_no=N``, never overwritten or deleted.

    An append adds the next ``load_no`` to the current version, and a replace starts a new version.
    A load is committed once Spark writes its ``_SUCCESS`` marker, so failed writes have no effect.
    Each DataFrame is a snapshot of the table at read time. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.name = name
        self.path = f"{folder.rstrip('/')}/{name}"
        self._ddl = self._stored_ddl = schema
        self._partition_by = list(partition_by)
        self._last_read: tuple[list[str], DataFrame] | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def exists(self) -> bool:
        return bool(self._current())

    def is_large(self) -> bool:
        """Return whether the table is too large to shuffle all its keys on every load."""
        # Measure only committed loads: an in-progress write can move files during the listing.
        sizes = (get_size_bytes(self.spark, load_path) for load_path in self._loads())
        return any(total > _LARGE_TABLE_BYTES for total in accumulate(sizes))

    def read(self) -> DataFrame:
        """Read the current rows, or an empty DataFrame if the table does not exist."""
        return self._current_rows().selectExpr(*self.schema.names)

    def read_numbered(self) -> DataFrame:
        """Read the current version, including the ``load_no`` of the write that added each row."""
        # Committed loads are immutable, so all readers can reuse the same file listing.
        load_paths = self._loads()
        last_read = self._last_read
        if last_read is None or last_read[0] != load_paths:
            last_read = self._last_read = load_paths, self._scan(load_paths)
        return last_read[1]

    def read_newest(self) -> DataFrame:
        """Read the most recent non-empty load."""
        for load_path in reversed(self._loads()[1:]):
            if not (df := self._scan([load_path])).isEmpty():
                return df.selectExpr(*self.schema.names)
        return self.read()

    def create(self, rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, from ``rows`` or with a schema-only load 0."""
        if not self.exists():
            load_no = 0 if rows is None else 1
            self._write(
                self.read() if rows is None else rows, self._next_version(), load_no
            )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as the next load, creating the table if it does not exist."""
        current_loads = self._current()
        version = current_loads[0][0] if current_loads else self._next_version()
        used_load_nos = [
            load_no for v, load_no in self._numbers(_LOAD_DIR_GLOB) if v == version
        ]
        self._write(rows, version, max(used_load_nos, default=0) + 1)

    def missing(
        self,
        rows: DataFrame,
        key: Sequence[str],
        partition_filter: Column | None = None,
    ) -> DataFrame:
        """Anti-join ``rows`` with the stored keys. Appending only the result is idempotent.

        ``partition_filter`` limits the scan to the partitions that could contain the keys.
        """
        existing_df = (
            self.keys_for(rows, key)
            if partition_filter is None
            else self.read().filter(partition_filter)
        )
        return rows.join(
            hint_shuffle_join(existing_df.select(*key)), list(key), "left_anti"
        )

    def missing_wide(
        self, rows: DataFrame, key: str, new_keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``missing``, but for wide rows: only keys are shuffled for rows in a large table.

        If the keys to insert are already known, pass ``new_keys_df`` to avoid scanning a large table.
        """
        if not self.is_large():
            return self.missing(rows, [key])
        if new_keys_df is None:
            new_keys_df = materialize(self.missing(rows.select(key), [key]).distinct())
        return lookup_join_null_safe(
            bloom_prefilter(rows, new_keys_df, [key]),
            hint_shuffle_join(new_keys_df),
            key,
            "left_semi",
        )

    def keys_for(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return a superset of the stored keys that match ``rows``, for use in a join.

        For a large table, a Bloom filter drops most non-matching keys during the scan, so shuffle
        size scales with the load rather than the table. The filter uses the key columns present in
        ``rows`` and reads them twice.
        """
        keys_df = self.read().select(*key)
        common_cols = [name for name in key if name in rows.columns]
        if not self.is_large():
            return keys_df
        # Cast to the stored types: equal keys only hash to the same value if their types match.
        return bloom_prefilter(
            keys_df,
            rows.select(*common_cols).to(keys_df.select(*common_cols).schema),
            common_cols,
        )

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with ``rows``, which may be derived from this table."""
        self._write(rows, self._next_version(), 1)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``transform`` to the current rows and write a new version, if the table exists."""
        if self.exists():
            self.replace(transform(self._current_rows()))

    def compact(self) -> None:
        """Compact the small files from multiple loads into one load of evenly sized files."""
        if len(self._loads()) > 1:
            self.rewrite(lambda rows: rows.hint("rebalance", *self._partition_by))

    def superseded(self) -> list[str]:
        """List the directories of old versions, which only jobs still in progress may need."""
        current_version = max((version for version, _ in self._current()), default=0)
        old_versions = {
            version
            for version, _ in self._numbers(_LOAD_DIR_GLOB)
            if version < current_version
        }
        return [f"{self.path}/version={version}" for version in sorted(old_versions)]

    @cached_property
    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(self._stored_ddl)

    def _current_rows(self) -> DataFrame:
        return self.read_numbered().drop("load_no")

    def _scan(self, load_paths: Sequence[str]) -> DataFrame:
        read_schema = f"{self._stored_ddl}, load_no int"
        if not load_paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS array<struct<{read_schema}>>)) LIMIT 0"
            )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*load_paths)
        )
        return df.selectExpr(*self._stored_schema.names, "load_no")

    def _write(self, rows: DataFrame, version: int, load_no: int) -> None:
        load_path = self._folder(version, load_no)
        start_time = time.monotonic()
        candidate_cols = {*self.schema.names, *rows.columns}
        selected_cols = [
            name for name in self._stored_schema.names if name in candidate_cols
        ]
        typed_df = rows.selectExpr(*selected_cols).to(self._stored_schema)
        writer = typed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(load_path, partitionBy=self._partition_by or None)
        _log.info("wrote %s in %.1f s", load_path, time.monotonic() - start_time)

    def _folder(self, version: int, load_no: int) -> str:
        return f"{self.path}/version={version}/load_no={load_no}"

    def _numbers(self, pattern: str) -> list[tuple[int, int]]:
        matches = map(
            _LOAD_PATH_PATTERN.search, glob_paths(self.spark, self.path, pattern)
        )
        return sorted((int(match[1]), int(match[2])) for match in matches if match)

    def _current(self) -> list[tuple[int, int]]:
        committed_loads = self._numbers(f"{_LOAD_DIR_GLOB}/_SUCCESS")
        return [load for load in committed_loads if load[0] == committed_loads[-1][0]]

    def _loads(self) -> list[str]:
        return [
            self._folder(version, load_no)
            for version, load_no in self._current()
            if load_no > 0
        ]

    def _next_version(self) -> int:
        return (
            max((version for version, _ in self._numbers(_LOAD_DIR_GLOB)), default=0)
            + 1
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per ``key``. Upsert cost scales with the changed rows.

    Upserts are appended, and reads keep each key's highest row by ``order``, by default the last
    one written. Superseded rows are removed by periodic compaction rather than on every load.
    ``hidden`` declares columns used only for ordering: they are not exposed to readers, and rows
    without them sort first.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str] = ("load_no",),
        hidden: str | None = None,
    ) -> None:
        super().__init__(spark, folder, name, schema)
        self._stored_ddl = f"{schema}, {hidden}" if hidden else schema
        self._key = key
        self._order = order

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows matching the key columns in ``keys_df``, merging only those keys."""
        matched_df = self.read_numbered().join(keys_df, keys_df.columns, "left_semi")
        return self._merged(matched_df).selectExpr(*self.schema.names)

    def upsert(self, updates_df: DataFrame) -> None:
        """Update or insert rows. ``updates_df`` must have at most one row per key."""
        self.append(updates_df)
        if len(self._loads()) >= _LOADS_PER_VERSION:
            self.compact()

    def _current_rows(self) -> DataFrame:
        return self._merged(self.read_numbered()).drop("load_no")

    def _merged(self, rows: DataFrame) -> DataFrame:
        return (
            last_per_key(rows, self._key, self._order)
            if len(self._loads()) > 1
            else rows
        )
