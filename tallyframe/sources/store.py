"""Named Parquet tables in a directory on any Hadoop file system.

Overwriting Parquet in place deletes the old files first, so a job that fails midway loses the table, and a table
cannot be rewritten from itself. Instead, every write goes to a new directory, ``<table>/<version>-<mode>-<id>``, and is
committed only once Spark adds the ``_SUCCESS`` marker. A table is its last committed ``replace`` plus any later
``append``s. Alternatively, a stream may write a table through Spark's file sink. Each table must have only one writer
at a time.
"""

import re
import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from os import PathLike
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyframe.functions.columns import quoted
from tallyframe.operators.reshape import union_by_name
from tallyframe.operators.structure import shape
from tallyframe.runtime import create_local_df, new_scratch_path
from tallyframe.sources.filesystem import FileSystem

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*")
_WRITE_DIR_PATTERN = re.compile(
    r"(?P<version>\d+)-(?P<mode>replace|append)-(?:(?P<key>\w+)-(?P<count>\d+)-)?[0-9a-f]+"
)


class BucketSpec(NamedTuple):
    """The key column and bucket count of a hash-bucketed table."""

    key: str
    count: int


class _TableWrite(NamedTuple):
    version: int
    mode: str
    folder: str


def _version_prefix(version: int) -> str:
    return f"{version:010d}-"


def _validate_table_name(name: str) -> str:
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A name is a letter followed by letters, digits and underscores, not {name!r}."
        )
    return name


def _parse_bucket_spec(paths: list[str]) -> BucketSpec | None:
    match = _WRITE_DIR_PATTERN.fullmatch(paths[0].rpartition("/")[2])
    return (
        BucketSpec(match["key"], int(match["count"]))
        if len(paths) == 1 and match and match["key"]
        else None
    )


class Store:
    """A directory of named tables. ``root`` defaults to a new scratch path in the session's shared directory."""

    def __init__(self, spark: SparkSession, root: str | PathLike | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark)).rstrip("/")
        self._files = FileSystem(spark, self.root)

    def section(self, name: str) -> "Store":
        """Return a separate store rooted at a subdirectory."""
        return Store(self.spark, self.location(name))

    def location(self, name: str) -> str:
        """Return the table's directory."""
        return f"{self.root}/{_validate_table_name(name)}"

    def stream_folder(self, name: str) -> str:
        """Return the output directory for the table's streaming file sink."""
        return f"{self.location(name)}/stream"

    def replace(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored result. ``df`` may be derived from the table itself.

        With ``buckets``, joins on the bucket key avoid shuffling the table. ``df`` should already be partitioned to
        match, or every task writes a file for every bucket. Empty tables are stored unbucketed.
        """
        path = self._write(name, df, "replace", version, buckets)
        if buckets and not self._files.names_in(path, "part-"):
            # Empty buckets produce no files, so there would be nothing to infer the schema from.
            return self.replace(name, df.limit(0))
        return self.spark.read.schema(df.schema).parquet(path)

    def append(self, name: str, df: DataFrame, version: int | None = None) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self._write(name, df, "append", version)

    def read(self, name: str) -> DataFrame:
        """Return the table's current snapshot. Later writes do not change the result."""
        paths = self.folders(name)
        df = self.spark.read.parquet(*paths)
        if not (buckets := _parse_bucket_spec(paths)):
            return df
        bucket_clause = (
            f"CLUSTERED BY ({quoted(buckets.key)}) INTO {buckets.count} BUCKETS"
        )
        with self._catalog_entry() as temp_table:
            ddl = f"CREATE TABLE {temp_table} ({df.schema.toDDL()}) USING parquet {bucket_clause} LOCATION :folder"
            self.spark.sql(ddl, args={"folder": self._files.qualified(paths[0])})
            return self.spark.table(temp_table)

    def buckets(self, name: str) -> BucketSpec | None:
        """Return the table's bucket spec, or None if it is not bucketed."""
        return _parse_bucket_spec(self.folders(name))

    def folders(self, name: str) -> list[str]:
        """List the Parquet directories in the table's current snapshot, newest first."""
        if self._is_streamed(name):
            return [self.stream_folder(name)]
        paths_by_version = {}
        for write in filter(self._is_finished, self._writes(name)):
            paths_by_version.setdefault(write.version, write.folder)
            if write.mode == "replace":
                break
        if not paths_by_version:
            raise KeyError(f"There is no table {name!r} in {self.root}.")
        return list(paths_by_version.values())

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query, resolving each ``{name}`` placeholder to a table in this store."""
        names = {name for _, name, _, _ in string.Formatter().parse(query) if name}
        return self.spark.sql(query, **{name: self.read(name) for name in names})

    def has_table(self, name: str) -> bool:
        """Return whether the table has any committed write."""
        return self._is_streamed(name) or any(
            map(self._is_finished, self._writes(name))
        )

    def has_version(self, name: str, version: int) -> bool:
        """Return whether this version is already committed, so a retry can skip the write."""
        return any(map(self._is_finished, self._writes(name, _version_prefix(version))))

    def tables(self) -> list[str]:
        """List the tables in this store."""
        names = filter(_TABLE_NAME_PATTERN.fullmatch, self._files.names_in(self.root))
        return sorted(filter(self.has_table, names))

    def inventory(self) -> DataFrame:
        """Return (table_name, row_count, column_count) for every table in this store."""
        shape_dfs = [
            shape(self.read(name)).select(lit(name).alias("table_name"), "*")
            for name in self.tables()
        ]
        return union_by_name(
            create_local_df(
                self.spark, [], "table_name string, row_count long, column_count int"
            ),
            *shape_dfs,
        )

    def publish(self, database: str) -> None:
        """Register each table's current snapshot as a view in a Spark catalog database."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
        for name in self.tables():
            union_query = " UNION ALL ".join(
                f"SELECT * FROM parquet.{quoted(path)}" for path in self.folders(name)
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {quoted(database)}.{quoted(name)} AS {union_query}"
            )

    def unused_folders(self, name: str) -> list[str]:
        """List a table's superseded and uncommitted directories. Those of earlier runs are left to a retention job."""
        active_paths = set(self.folders(name))
        return [
            write.folder
            for write in self._writes(name)
            if write.folder not in active_paths
        ]

    def discard_replaced(self, name: str) -> None:
        """Delete the unused directories written by this instance. This invalidates DataFrames that read them."""
        self._files.discard_own(self.unused_folders(name))

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        version: int | None,
        buckets: BucketSpec | None = None,
    ) -> str:
        if self._is_streamed(name):
            raise FileExistsError(
                f"The table {name!r} in {self.root} belongs to a stream."
            )
        if version is None:
            version = max(
                (write.version + 1 for write in self._writes(name)), default=0
            )
        bucket_tag = (
            f"{_validate_table_name(buckets.key)}-{buckets.count}-" if buckets else ""
        )
        path = self._files.new_folder(
            f"{self.location(name)}/{_version_prefix(version)}{mode}-{bucket_tag}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if not buckets:
            writer.parquet(path)
            return path
        with self._catalog_entry() as temp_table:
            bucketed_writer = writer.bucketBy(buckets.count, buckets.key)
            bucketed_writer.saveAsTable(
                temp_table, "parquet", path=self._files.qualified(path)
            )
        return path

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, since bucketing requires a catalog entry.

        The table is dropped on exit, but its files remain.
        """
        temp_table = f"tallyframe_{uuid.uuid4().hex}"
        try:
            yield temp_table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _is_streamed(self, name: str) -> bool:
        return bool(
            self._files.names_in(f"{self.stream_folder(name)}/_spark_metadata", "[0-9]")
        )

    def _writes(self, name: str, prefix: str = "") -> list[_TableWrite]:
        """List a table's committed and uncommitted writes, newest first."""
        table_dir = self.location(name)
        matches = filter(
            None,
            map(_WRITE_DIR_PATTERN.fullmatch, self._files.names_in(table_dir, prefix)),
        )
        return sorted(
            (
                _TableWrite(int(m["version"]), m["mode"], f"{table_dir}/{m[0]}")
                for m in matches
            ),
            reverse=True,
        )

    def _is_finished(self, write: _TableWrite) -> bool:
        return self._files.exists(f"{write.folder}/_SUCCESS")
