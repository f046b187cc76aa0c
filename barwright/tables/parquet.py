"""Versioned Parquet tables with atomic writes.

Each write is staged in a new folder under `_data` and committed by publishing a numbered manifest
under `_versions` that lists the table's current folders. Files are never modified or deleted, so
a DataFrame read before a write still sees its original snapshot. Reading the table root as plain
Parquet fails instead of returning partial data; use `expose` to query the table from SQL.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from barwright.operators.pick import get_earliest_per_key, compute_value_ranges
from barwright.operators.skew import lookup_join, salted_join
from barwright.runtime.files import SharedPath
from barwright.runtime.literals import empty_frame
from barwright.runtime.sizing import is_small_input
from barwright.schemas import Schema, to_ddl, require_columns
from barwright.tables.versions import Version, VersionLog

_FILE_COL = "_file"


@dataclass(frozen=True)
class TimePartition:
    """A partition column for a calendar period, derived from a SQL expression."""

    name: str
    sql: str


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, key (also its sort order) and partitioning.

    Large writes are range-partitioned so that each file holds one key range. A `dense` table skips
    that shuffle, because its input is already clustered by key.
    """

    schema: Schema
    key: tuple[str, ...]
    period: TimePartition | None = None
    dense: bool = False


class ParquetTable:
    """A versioned, single-writer table. Columns are always resolved by name."""

    def __init__(self, spark: SparkSession, location: str, layout: TableLayout):
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout
        self.versions = VersionLog(spark, self.location)
        self._base_schemas: dict[str, StructType] = {}

    def version(self) -> Version:
        return self.versions.latest()

    def exists(self) -> bool:
        return self.version() != Version()

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the table. A missing table reads as empty; any other read error is raised."""
        version = version or self.version()
        return self._scan(version, with_files=bool(version.retired)).drop(_FILE_COL)

    def expose(self, view_name: str) -> None:
        """Register the table as a temp view that is refreshed after each write in this session."""
        self.spark.conf.set(f"spark.barwright.view.{view_name}", self._views_setting)
        self.spark.conf.set(
            self._views_setting, " ".join({*self._view_names(), view_name})
        )
        self.read().createOrReplaceTempView(view_name)

    def no_rows(self) -> DataFrame:
        return empty_frame(self.spark, self.layout.schema)

    def read_near(
        self, keys_df: DataFrame, version: Version | None = None
    ) -> DataFrame:
        """Read the table, pruned to the min/max range of each key column present in `keys_df`.

        The bounds are literals, so Spark can skip files outside them. Small tables are not pruned.
        """
        return self._near(self.read(version), keys_df)

    def copy_from(self, source: "ParquetTable") -> None:
        """Create this table as a shallow clone of `source`. Later writes do not affect `source`.

        The source files are referenced rather than copied, so they must outlive the clone. This is
        also how to import a folder of plain Parquet.
        """
        if self.exists():
            raise FileExistsError(f"There already is a table at {self.location}")
        if (snapshot := source.version()) != Version():
            folders = [source._path(folder).absolute() for folder in snapshot.folders]
            self._publish(
                Version(), base=snapshot.base, folders=folders, retired=snapshot.retired
            )

    def append(self, df: DataFrame, source_version: int | None = None) -> DataFrame:
        """Append `df`, creating the table if needed, and return the written rows."""
        return self._append(df, replace(self.version(), source_version=source_version))

    def append_unseen(self, df: DataFrame, first_by: str | None = None) -> DataFrame:
        """Append rows whose key is not yet in the table, and return the written rows.

        The first write of a key wins, so reruns are idempotent. If `first_by` is given, `df` is
        deduplicated to the row with its lowest value per key; otherwise duplicates are kept.
        """
        current = self.version()
        if not current.is_empty:
            df = self._without_keys_of(df, self.read_near(df, current))
        if first_by:
            df = get_earliest_per_key(df, self.layout.key, first_by)
        return self._append(df, current)

    def overwrite(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        source_version: int | None = None,
    ) -> DataFrame:
        """Overwrite the table with `df` and return the written rows.

        `check` validates the staged rows before the commit; if it raises, the table is unchanged.
        """
        current = self.version()
        folders, written_df = self._write(df)
        if check:
            check(written_df)
        self._publish(
            current,
            base=None,
            folders=folders,
            retired=[],
            source_version=source_version,
        )
        return written_df.select(*self.layout.schema)

    def rewrite(self, check: Callable[[DataFrame, DataFrame], None]) -> DataFrame:
        """Compact the table into one folder per partition, with one key range per file.

        `check` compares the existing and rewritten rows before the commit. Returns the rewritten
        rows, including the partition column.
        """
        current = self.version()
        existing_df = self.read(current)
        folders, written_df = self._write(existing_df, always_arrange=True)
        check(existing_df, written_df)
        self._publish(current, base=None, folders=folders, retired=[])
        return written_df

    def overwrite_periods(self, df: DataFrame, periods: Collection[object]) -> None:
        """Overwrite the partitions for `periods` with `df`, leaving other partitions untouched."""
        current = self.version()
        is_other_period = ~expr(self.layout.period.sql).isin(*periods)
        retained_base_df = self.read(replace(current, folders=[])).filter(
            is_other_period
        )
        self.replace_folders(
            current, current.folders_of(periods), df.unionByName(retained_base_df)
        )

    def upsert(self, df: DataFrame, source_version: int | None = None) -> None:
        """Upsert `df` by key using copy-on-write.

        Only files containing a matched row are rewritten. `df` must have unique keys and be cheap
        to recompute.
        """
        current = replace(self.version(), source_version=source_version)
        key = self.layout.key
        existing_df = self._scan(current, with_files=True)
        keys_df = df.select(*key)
        matched_df = lookup_join(
            self._near(existing_df, keys_df), keys_df, key, "left_semi"
        )
        matched_files = sorted(
            row[_FILE_COL] for row in matched_df.select(_FILE_COL).distinct().collect()
        )
        if matched_files:
            unmatched_df = lookup_join(
                existing_df.filter(col(_FILE_COL).isin(matched_files)),
                keys_df,
                key,
                "left_anti",
            )
            df = unmatched_df.drop(_FILE_COL).unionByName(
                self._conform(df).select(*self.layout.schema)
            )
        self._append(df, self._retiring(current, matched_files))

    def replace_folders(
        self, current: Version, old_folders: Sequence[str], df: DataFrame
    ) -> None:
        """Replace `old_folders` and any `base` data in the `current` version with `df`."""
        new_folders, _ = self._write(df)
        retained = [folder for folder in current.folders if folder not in old_folders]
        retired = [
            file
            for file in current.retired
            if _parent_folder(file) in set(map(_relative_data_path, retained))
        ]
        self._publish(
            current, base=None, folders=retained + new_folders, retired=retired
        )

    def unused_paths(self) -> list[str]:
        """List replaced or uncommitted paths for a retention job. Do not call during a write."""
        current = self.version()
        active_folders = set(current.folders)
        write_roots = [f"_data/{name}" for name in self._path("_data").visible_names()]
        folders = (
            folder
            for root in write_roots
            for folder in self._folders_in(root) or [root]
        )
        files = (
            file for file in current.retired if _parent_folder(file) in active_folders
        )
        return [
            self._resolve(path)
            for path in (*folders, *files)
            if path not in active_folders
        ]

    def _near(self, existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if is_small_input(existing_df):
            return existing_df
        key_cols = [name for name in self.layout.key if name in keys_df.columns]
        for name, (min_value, max_value) in compute_value_ranges(
            keys_df.select(*key_cols)
        ).items():
            existing_df = existing_df.filter(
                col(name).between(lit(min_value), lit(max_value))
            )
        return existing_df

    def _conform(self, df: DataFrame) -> DataFrame:
        """Convert incoming rows. Subclasses override this when a plain cast is not enough."""
        return df

    def _retiring(self, current: Version, files: Sequence[str]) -> Version:
        """Return `current` with `files` logically deleted, dropping folders with no active files."""
        retired, dropped_folders = {*current.retired, *files}, set()
        affected_folders = set(map(_parent_folder, files))
        for folder in (
            folder
            for folder in current.folders
            if _relative_data_path(folder) in affected_folders
        ):
            retired_in_folder = {
                file
                for file in retired
                if _parent_folder(file) == _relative_data_path(folder)
            }
            if retired_in_folder >= {
                f"{_relative_data_path(folder)}/{name}"
                for name in self._path(folder).visible_names()
            }:
                retired, dropped_folders = (
                    retired - retired_in_folder,
                    dropped_folders | {folder},
                )
        folders = [
            folder for folder in current.folders if folder not in dropped_folders
        ]
        return replace(current, folders=folders, retired=sorted(retired))

    def _without_keys_of(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return salted_join(df, existing_df, self.layout.key, "left_anti")

    def _append(self, df: DataFrame, current: Version) -> DataFrame:
        folders, written_df = self._write(df)
        self._publish(current, folders=current.folders + folders)
        return written_df.select(*self.layout.schema)

    def _write(
        self, df: DataFrame, always_arrange: bool = False
    ) -> tuple[list[str], DataFrame]:
        """Stage `df` without committing it, and return the new folders and their contents."""
        if self.versions.get(0).base:
            raise FileExistsError(
                f"{self.location} holds plain Parquet, whose readers would miss what is written"
                " here. Adopt it into a new location with copy_from."
            )
        df = self._conform(df)
        key = self.layout.key
        period = self.layout.period
        partition_cols = [period.name] if period else []
        if period:
            df = df.withColumn(period.name, expr(period.sql))
        if always_arrange or not (self.layout.dense or is_small_input(df)):
            # The row hash acts as a salt, so a skewed key can be split across range partitions.
            df = df.repartitionByRange(*partition_cols, *key, xxhash64(*df.columns))
        df = df.selectExpr(*self._typed(), *partition_cols)
        folder = f"_data/{uuid4().hex}"
        path = self._resolve(folder)
        df.sortWithinPartitions(*partition_cols, *key).write.partitionBy(
            partition_cols
        ).parquet(path)
        return self._folders_in(folder), self.spark.read.schema(df.schema).parquet(path)

    def _folders_in(self, write_root: str) -> list[str]:
        if not self.layout.period:
            return [write_root]
        return sorted(
            f"{write_root}/{name}" for name in self._path(write_root).visible_names()
        )

    def _publish(self, current: Version, **changes) -> None:
        self.versions.publish_after(current, **changes)
        for view_name in self._view_names():
            self.read().createOrReplaceTempView(view_name)

    def _view_names(self) -> list[str]:
        """List the table's temp views, tracked in the session config so any writer can find them."""
        conf_key = self._views_setting
        get_conf = self.spark.conf.get
        return [
            n
            for n in get_conf(conf_key, "").split()
            if get_conf(f"spark.barwright.view.{n}") == conf_key
        ]

    @cached_property
    def _views_setting(self) -> str:
        return f"spark.barwright.viewsOf.{SharedPath(self.spark, self.location).absolute()}"

    def _scan(self, version: Version, with_files: bool) -> DataFrame:
        """Scan `version`, optionally adding `_FILE_COL`. Filters on that column prune files."""

        def file_col_exprs(path_expr: str) -> list[str]:
            return [f"{path_expr} AS {_FILE_COL}"] if with_files else []

        dfs = (
            [self._read_base(version.base, file_col_exprs("_metadata.file_path"))]
            if version.base
            else []
        )
        if version.folders:
            reader = self.spark.read.schema(to_ddl(self.layout.schema))
            written_df = reader.parquet(*map(self._resolve, version.folders))
            relative_path = (
                "'_data/' || substring_index(_metadata.file_path, '/_data/', -1)"
            )
            dfs.append(
                written_df.selectExpr(
                    *self.layout.schema, *file_col_exprs(relative_path)
                )
            )
        df = reduce(
            DataFrame.union,
            dfs or [self.no_rows().selectExpr("*", *file_col_exprs("''"))],
        )
        return (
            df.filter(~col(_FILE_COL).isin(version.retired)) if version.retired else df
        )

    def _read_base(self, location: str, extra_columns: list[str]) -> DataFrame:
        """Read plain Parquet and cast it to the table schema, converting timestamps to UTC dates.

        Key columns are required. Any other missing column fails only the queries that use it.
        """
        if location not in self._base_schemas:
            base_df = require_columns(
                self.spark.read.parquet(location), self.layout.key, location
            )
            self._base_schemas[location] = base_df.schema
        schema = self._base_schemas[location]
        base_types = {
            field.name.lower(): field.dataType.simpleString() for field in schema
        }

        def column_expr(name: str, dtype: str) -> str:
            if name not in base_types:
                return (
                    f"CAST(raise_error('The table lacks the column {name}') AS {dtype})"
                )
            return (
                f"convert_timezone('UTC', {name})"
                if base_types[name] == "timestamp"
                else name
            )

        columns = (
            f"{column_expr(name, dtype)} AS {name}"
            for name, dtype in self.layout.schema.items()
        )
        base_df = self.spark.read.schema(schema).parquet(location)
        df = self._conform(base_df.selectExpr(*columns, *extra_columns))
        return df.selectExpr(*self._typed(), *df.columns[len(self.layout.schema) :])

    def _typed(self) -> list[str]:
        return [
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in self.layout.schema.items()
        ]

    def _resolve(self, folder: str) -> str:
        """Return the full path of `folder`.

        A table's own folders are relative so that it can be moved; cloned folders are absolute.
        """
        return f"{self.location}/{folder}" if folder.startswith("_data") else folder

    def _path(self, folder: str) -> SharedPath:
        return SharedPath(self.spark, self._resolve(folder))


def _relative_data_path(folder: str) -> str:
    """Return the folder's path starting at `_data`, which is independent of the table location."""
    return "_data/" + folder.rpartition("_data/")[2]


def _parent_folder(file: str) -> str:
    return file.rpartition("/")[0]
