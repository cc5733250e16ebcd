"""Table abstractions backed by a Spark catalog or by plain folders.

Both implementations use Spark's native save modes, so executor loss never leaves partial output.
Concurrent writers to the same table are not supported.
"""

import re
import threading
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from feiralake.session import OVERWRITE_MODE, compression
from feiralake.sources.folders import Folder

Check = Callable[[DataFrame], None]

WRITE_MODES = ("append", "overwrite")

_VERSION_PATTERN = re.compile(r"v\d{8}")
_METADATA_FILE = "_table.json"
_OVERWRITE_OPTION = "partitionOverwriteMode"
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")
_TEMP_MARKER = "__spare_"
_SWAP_LOCK = threading.Lock()
# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table(ABC):
    """Table interface used by the jobs. All write methods create the table if it is missing."""

    @abstractmethod
    def exists(self) -> bool: ...

    @abstractmethod
    def read(self) -> DataFrame: ...

    @abstractmethod
    def read_stream(self, schema: StructType) -> DataFrame:
        """Stream appended rows using `schema`, which must not include partition columns."""

    @abstractmethod
    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None: ...

    @abstractmethod
    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table with a DataFrame that does not read from it."""

    @abstractmethod
    def rewrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        """Overwrite the table with a DataFrame derived from the table itself.

        `check` validates the staged data and can raise to abort, preserving the existing data.
        """

    @abstractmethod
    def overwrite_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        """Overwrite the partitions present in `df`, leaving other partitions' files untouched.

        Partitions are committed after all tasks succeed, so `df` may read from this table.
        """

    @abstractmethod
    def clear_partition(
        self, column: str, value: str | None, **subpartitions: str
    ) -> None:
        """Truncate one partition. `subpartitions` gives values for nested partition columns."""

    @abstractmethod
    def superseded(self) -> list[str]:
        """List obsolete table versions for cleanup by the storage retention policy."""

    def save(self, df: DataFrame, mode: str, partition_by: Sequence[str] = ()) -> None:
        """Append to or overwrite the table, depending on `mode`."""
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        write = self.append if mode == "append" else self.overwrite
        write(df, partition_by)


@dataclass(frozen=True)
class CatalogTable(Table):
    """A Spark catalog table. Atomicity of appends and overwrites depends on `table_format`.

    A rewrite populates a staging table and swaps it in by renaming. The staging table is external,
    so its files are not moved. An interrupted swap is completed on the next access. The previous
    table is retained under a name listed by `superseded`.
    """

    spark: SparkSession
    database: str
    name: str
    table_format: str = "parquet"

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.name}"

    def exists(self) -> bool:
        self._finish_swap()
        return self._is_listed()

    def read(self) -> DataFrame:
        self._finish_swap()
        # Streaming queries write in a separate session, so the cached file listing may be stale.
        self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def read_stream(self, schema: StructType) -> DataFrame:
        self._finish_swap()
        return self.spark.readStream.table(self.full_name).select(schema.names)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._save_as_table(df, "append", partition_by)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._save_as_table(df, "overwrite", partition_by)

    def rewrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        self._finish_swap()
        staging_table = self._spare()
        staging_table._save_as_table(df, "append", partition_by, external=True)
        if check:
            check(staging_table.read())
        staging_table._rename(self._successor)
        self._finish_swap()

    def overwrite_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        if not self.exists():
            self.append(df, partition_by)
        elif self._inserts_dynamically(df.sparkSession):
            df.select(self.read().columns).write.insertInto(
                self.full_name, overwrite=True
            )
        else:
            # A static overwrite would truncate all other partitions. This preserves them or fails.
            df.writeTo(self.full_name).overwritePartitions()

    def clear_partition(
        self, column: str, value: str | None, **subpartitions: str
    ) -> None:
        partition_values = {column: value} | subpartitions
        partition_spec = ", ".join(f"{name} = :{name}" for name in partition_values)
        self.spark.sql(
            f"INSERT OVERWRITE {self.full_name} PARTITION ({partition_spec}) TABLE {{nothing}}",
            args=partition_values,
            nothing=self.spark.createDataFrame(
                [], self.read().drop(*partition_values).schema
            ),
        )

    def superseded(self) -> list[str]:
        old_tables = self.spark.catalog.listTables(
            self.database, f"{self.name}{_TEMP_MARKER}*"
        )
        return sorted(f"{self.database}.{table.name}" for table in old_tables)

    @property
    def _successor(self) -> "CatalogTable":
        """The table that holds fully written, validated data until it is swapped in."""
        return replace(self, name=f"{self.name}__next")

    def _spare(self) -> "CatalogTable":
        return replace(self, name=f"{self.name}{_TEMP_MARKER}{uuid.uuid4().hex[:8]}")

    def _finish_swap(self) -> None:
        with _SWAP_LOCK:
            if self._successor._is_listed():
                if self._is_listed():
                    self._rename(self._spare())
                self._successor._rename(self)

    def _is_listed(self) -> bool:
        return self.spark.catalog.tableExists(self.full_name)

    def _rename(self, target: "CatalogTable") -> None:
        # The new name must not include the catalog prefix.
        names = {"old": self.full_name, "new": target.full_name.split(".", 1)[1]}
        self.spark.sql("ALTER TABLE IDENTIFIER(:old) RENAME TO IDENTIFIER(:new)", names)

    def _inserts_dynamically(self, spark: SparkSession) -> bool:
        if spark.conf.get(OVERWRITE_MODE).lower() == "dynamic":
            return True
        details = spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": self.full_name}
        )
        options = [
            value
            for name, value, _ in details.collect()
            if name == "Storage Properties"
        ]
        return f"{_OVERWRITE_OPTION}=dynamic" in "".join(options)

    def _save_as_table(
        self,
        df: DataFrame,
        mode: str,
        partition_by: Sequence[str],
        external: bool = False,
    ) -> None:
        self._finish_swap()
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": self.database}
        )
        writer = (
            df.write.format(self.table_format).partitionBy(*partition_by).mode(mode)
        )
        writer.options(**compression(self.spark, self.table_format))
        if self.table_format in _FILE_FORMATS:
            # This option is persisted with the table and overrides the session config.
            writer.option(_OVERWRITE_OPTION, "dynamic")
        if external and (
            location := self.spark.catalog.getDatabase(self.database).locationUri
        ):
            writer.option("path", f"{location}/{self.name}")
        writer.saveAsTable(self.full_name)


@dataclass(frozen=True)
class FolderTable(Table):
    """A table stored as data files in numbered version folders, with no metastore.

    An overwrite writes a new version and commits it as the final step. Readers use the latest
    committed version, so an interrupted overwrite leaves the table unchanged. Older versions are
    retained for active readers; `superseded` lists them for the storage retention policy.
    """

    folder: Folder
    table_format: str = "parquet"

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        version = self._require_current()
        return self._load(
            version, StructType.fromJson(version.read_note(_METADATA_FILE)["schema"])
        )

    def read_stream(self, schema: StructType) -> DataFrame:
        reader = self.folder.spark.readStream.option("recursiveFileLookup", True)
        return reader.load(self._require_current().path, self.table_format, schema)

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._write_into_current(df, "append", partition_by)

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self.rewrite(df, partition_by)

    def rewrite(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Check | None = None,
    ) -> None:
        last_version_no = max(
            (int(name[1:]) for name in self._version_names()), default=0
        )
        version = self.folder / f"v{last_version_no + 1:08d}"
        version.create()
        self._writer(df, partition_by).mode("append").save(version.path)
        if check:
            check(self._load(version, df.schema))
        metadata = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
        version.write_note(_METADATA_FILE, metadata)

    def overwrite_partitions(self, df: DataFrame, partition_by: Sequence[str]) -> None:
        if not partition_by:
            raise ValueError("name the partition columns, or overwrite the whole table")
        self._write_into_current(df, "overwrite", partition_by)

    def clear_partition(
        self, column: str, value: str | None, **subpartitions: str
    ) -> None:
        folder, partition_values = (
            self._require_current(),
            {column: value} | subpartitions,
        )
        for col_name, col_value in partition_values.items():
            subfolders = {unquote(name): name for name in folder.names()}
            name = subfolders.get(
                f"{col_name}={_NULL_PARTITION if col_value is None else col_value}"
            )
            if name is None:
                return
            folder /= name
        empty_df = self.read().drop(*partition_values).limit(0)
        self._writer(empty_df, ()).mode("overwrite").save(folder.path)

    def superseded(self) -> list[str]:
        """Return the paths of version folders older than the current one."""
        paths = [(self.folder / name).path for name in self._version_names()]
        return paths[: paths.index(self._require_current().path)]

    def discard_own_superseded(self) -> None:
        """Delete superseded versions written by the current application."""
        versions = (Folder(self.folder.spark, path) for path in self.superseded())
        for version in filter(Folder.is_own, versions):
            version.discard()

    def _write_into_current(
        self, df: DataFrame, mode: str, partition_by: Sequence[str]
    ) -> None:
        version = self._current()
        if version is None:
            self.rewrite(df, partition_by)
            return
        metadata = version.read_note(_METADATA_FILE)
        stored = (
            _column_types(StructType.fromJson(metadata["schema"])),
            metadata["partition_by"],
        )
        incoming = (_column_types(df.schema), list(partition_by))
        if incoming != stored:
            raise ValueError(
                f"{self.folder.path} is laid out as {stored}, not as {incoming}"
            )
        writer = self._writer(df, partition_by).option(_OVERWRITE_OPTION, "dynamic")
        # With the default attempt ID, this job would also commit files left by a killed job.
        writer.option("mapreduce.job.application.attempt.id", uuid.uuid4().int % 2**31)
        writer.mode(mode).save(version.path)

    def _version_names(self) -> list[str]:
        return [
            name for name in self.folder.names() if _VERSION_PATTERN.fullmatch(name)
        ]

    def _current(self) -> Folder | None:
        newest_first = (self.folder / name for name in reversed(self._version_names()))
        return next(
            (version for version in newest_first if version.holds(_METADATA_FILE)), None
        )

    def _require_current(self) -> Folder:
        version = self._current()
        if version is None:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        return version

    def _writer(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        writer = df.write.format(self.table_format).partitionBy(*partition_by)
        return writer.options(**compression(self.folder.spark, self.table_format))

    def _load(self, version: Folder, schema: StructType) -> DataFrame:
        return self.folder.spark.read.load(version.path, self.table_format, schema)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
