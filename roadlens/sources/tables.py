"""Versioned Parquet tables that a job can safely read and overwrite, even if it is interrupted.

Overwriting a Parquet folder deletes it before the new rows are written. To avoid that, each table is a
folder of numbered versions: an overwrite creates the next version, and readers use the latest one with a
``_SUCCESS`` marker. Nothing is ever deleted; old versions are left for a retention policy to expire.
Each table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from itertools import chain, islice

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, concat_ws, lit
from pyspark.sql.types import StructType

from roadlens.operators.joins import anti_join
from roadlens.operators.rows import last_per_key, create_local_dataframe, union_all
from roadlens.schemas import Schema
from roadlens.sources.folders import Folder

# Suffixes of incremental versions, which overwrite or append to only the partitions they contain.
_PARTIAL, _ADDED = "-partial", "-added"
_VERSION_NAME_PATTERN = re.compile(rf"v([0-9]{{8}})({_PARTIAL}|{_ADDED})?")
_SUCCESS_MARKER = "_SUCCESS"
# Holds each row's target partition. DataFrames with this column are written without rebalancing.
_PLACEMENT_MARKER = "_placed_in"

# A partition is identified by its path within a version, such as ``bucket=3/period=2022``.
Partition = str


def conform_to_schema(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns in order. NaN becomes null because it sorts above all numbers."""
    return rows.selectExpr(
        *(
            (
                f"nanvl(double(`{column}`), NULL) AS `{column}`"
                if data_type == "double"
                else f"CAST(`{column}` AS {data_type}) AS `{column}`"
            )
            for column, data_type in schema.types.items()
        )
    )


class VersionedTable:
    """A table that supports snapshot reads and atomic overwrites.

    With a ``schema``, rows are conformed on write and a table that was never written reads as empty.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._folder = Folder(spark, self.path)

    def folders(self) -> list[str]:
        """Return the folders containing the current rows, or an empty list if the table was never written."""
        return list(islice(self._complete_versions(), 1))

    def exists(self) -> bool:
        return any(self._complete_versions())

    def version(self) -> str:
        """Return the name of the latest committed version, or an empty string if there is none."""
        return next(self._complete_versions(), "").rpartition("/")[2]

    def superseded(self) -> list[str]:
        """Return older versions with no current rows. They can be expired once they have no readers."""
        current_folders = self.folders()
        older = (
            version
            for version in self._versions()
            if version < max(current_folders, default="")
        )
        return [
            version
            for version in older
            if not any(folder.startswith(version) for folder in current_folders)
        ]

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later appends or overwrites."""
        return self._scan(self.folders())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Atomically overwrite the table with ``rows`` and return them, read back from storage."""
        return self._write(rows, self._next_version())

    def replace_owners(
        self, key_column: str, keys_df: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Delete all rows whose ``key_column`` value is in ``keys_df`` and insert ``rows``, which may be empty."""
        retained_df = anti_join(self.read(), keys_df, [key_column])
        return self.replace(retained_df.unionByName(rows.select(*retained_df.columns)))

    def reset(self) -> None:
        """Truncate the table by committing an empty version."""
        Folder(self.spark, self._next_version()).mark(_SUCCESS_MARKER)

    def _versions(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in sorted(self._folder.names())
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]

    def _complete_versions(self) -> Iterator[str]:
        """Iterate over committed versions, newest first."""
        return (
            version
            for version in reversed(self._versions())
            if Folder(self.spark, version).holds(_SUCCESS_MARKER)
        )

    def _next_version(self) -> str:
        numbers = (
            int(match[1])
            for match in map(_VERSION_NAME_PATTERN.fullmatch, self._folder.names())
            if match
        )
        return f"{self.path}/v{max(numbers, default=0) + 1:08d}"

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (conform_to_schema(rows, self.schema) if self.schema else rows).write

    def _write(self, rows: DataFrame, folder: str) -> DataFrame:
        self._save(rows, folder)
        return self._scan([folder], rows.schema)

    def _save(self, rows: DataFrame, folder: str, mode: str = "error") -> None:
        self._writer(rows).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder, mode)

    def _scan(
        self, folders: Sequence[str], fallback_schema: StructType | None = None
    ) -> DataFrame:
        read_schema = self.schema.ddl if self.schema else fallback_schema
        if not folders:
            if read_schema is None:
                raise FileNotFoundError(f"No table has been written at {self.path}")
            return create_local_dataframe(self.spark, [], read_schema)
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(read_schema) if read_schema else reader).parquet(*folders)


class AppendableTable(VersionedTable):
    """A versioned table that also supports appends without rewriting existing data."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and return only those rows, read back from storage.

        Each append is staged in its own folder, hidden from readers by a leading underscore until the
        write completes. In a shared folder, Spark's committer would publish the leftover task output of
        a killed job together with the output of its rerun.
        """
        if not self.exists():
            self.reset()
        version = self.folders()[0]
        folder_name = f"append-{uuid.uuid4().hex}"
        self._save(rows, f"{version}/_{folder_name}")
        Folder(self.spark, version).rename(f"_{folder_name}", folder_name)
        return self._scan([f"{version}/{folder_name}"], rows.schema)


class PartitionedTable(VersionedTable):
    """A versioned table whose partitions can be read and overwritten independently.

    ``levels`` maps each partition column to an expression over the schema's columns, which must produce a
    non-null, path-safe string. ``bucket`` comes first and depends only on the row's entity ID (site or
    sensor); the time ``period`` comes last. Unless they come from ``in_place`` or ``clustered``, rows are
    rebalanced before writing to avoid small files and split large partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        levels: Mapping[str, Column],
    ):
        super().__init__(spark, path, schema)
        self.levels = levels
        self._listed: dict[str, set[Partition]] = {}

    def partitions(self) -> dict[Partition, list[str]]:
        """Map each stored partition to the folders containing its current rows."""
        folders_by_partition: dict[Partition, list[str]] = {}
        overwritten: set[Partition] = set()
        for version in self._complete_versions():
            version_partitions = self._held_by(version)
            for partition in sorted(version_partitions - overwritten):
                folders_by_partition.setdefault(partition, []).append(
                    f"{version}/{partition}"
                )
            if version.endswith(_PARTIAL):
                overwritten |= version_partitions
            elif not version.endswith(_ADDED):
                break
        return folders_by_partition

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the partitions that ``rows`` belong to. The number of buckets and periods bounds the result size."""
        path_segments = (
            concat(lit(f"{level}="), value) for level, value in self.levels.items()
        )
        return {
            row[0]
            for row in rows.select(concat_ws("/", *path_segments)).distinct().collect()
        }

    def in_place(self, rows: DataFrame) -> DataFrame:
        """Mark ``rows`` to be written without a shuffle, producing one file per task and table partition."""
        return rows.withColumn(_PLACEMENT_MARKER, concat_ws("/", *self.levels.values()))

    def clustered(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Range-partition ``rows`` by table partition and ``key`` so ``distinct`` and the write share one shuffle.

        All rows for a key reach one task before deduplication, which is fine when the response size bounds
        the duplicates. Range boundaries are sampled, so the last stage of ``rows`` runs twice.
        """
        return self.in_place(rows).repartitionByRange(_PLACEMENT_MARKER, *key)

    def last_per_key(
        self, rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Return each key's last row by ``order_by``, clustered for writing. ``key`` must determine the partition."""
        return last_per_key(
            self.clustered(rows, key), [_PLACEMENT_MARKER, *key], order_by
        )

    def folders(self) -> list[str]:
        latest_folders = super().folders()
        if latest_folders and latest_folders[0].endswith((_PARTIAL, _ADDED)):
            return sorted(chain(*self.partitions().values())) or latest_folders
        return latest_folders

    def read_partitions(
        self, partitions: Collection[Partition], invert: bool = False
    ) -> DataFrame:
        """Read ``partitions``, or all others if ``invert`` is set. Files in pruned partitions are not listed."""
        return self._read_where(lambda partition: (partition in partitions) != invert)

    def read_periods(self, periods: Collection[str]) -> DataFrame:
        """Read the given periods across all buckets."""
        return self._read_where(
            lambda partition: partition.rpartition("period=")[2] in periods
        )

    def replace_partitions(
        self, partitions: Collection[Partition], rows: DataFrame
    ) -> DataFrame:
        """Atomically overwrite ``partitions`` and any others in ``rows``; return the rows read back from storage.

        A partition left without rows gets an empty folder as a tombstone that hides its older versions.
        """
        if self.partitions().keys() <= set(partitions):
            return self.replace(rows)
        version = self._next_version() + _PARTIAL
        for partition in partitions:
            Folder(self.spark, f"{version}/{partition}").create()
        self._save(rows, version, "append")
        return self._scan([version])

    def replace_owners(
        self, key_column: str, keys_df: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Replace the rows matching ``keys_df``. Only the affected buckets are read, rewritten and returned."""
        buckets = {
            f"bucket={row[0]}"
            for row in keys_df.select(self.levels["bucket"]).distinct().collect()
        }
        affected_partitions = {
            partition
            for partition in self.partitions()
            if partition.partition("/")[0] in buckets
        }
        retained_df = anti_join(
            self.read_partitions(affected_partitions), keys_df, [key_column]
        )
        return self.replace_partitions(
            affected_partitions,
            retained_df.unionByName(rows.select(*retained_df.columns)),
        )

    def _held_by(self, version: str) -> set[Partition]:
        """List the partitions in ``version``. The result is cached because committed versions are immutable."""
        if version not in self._listed:
            folders = [version]
            for level in self.levels:
                children = (
                    (folder, name)
                    for folder in folders
                    for name in Folder(self.spark, folder).names()
                )
                folders = [
                    f"{folder}/{name}"
                    for folder, name in children
                    if name.startswith(f"{level}=")
                ]
            self._listed[version] = {
                folder.removeprefix(f"{version}/") for folder in folders
            }
        return self._listed[version]

    def _read_where(self, predicate: Callable[[Partition], bool]) -> DataFrame:
        stored_partitions = self.partitions()
        selected = [
            folders
            for partition, folders in stored_partitions.items()
            if predicate(partition)
        ]
        return (
            self.read()
            if len(selected) == len(stored_partitions)
            else self._scan(list(chain(*selected)))
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        conformed_df = conform_to_schema(rows, self.schema).withColumns(
            dict(self.levels)
        )
        output_df = (
            conformed_df
            if _PLACEMENT_MARKER in rows.columns
            else conformed_df.hint("rebalance", *self.levels)
        )
        return output_df.write.partitionBy(*self.levels)


class AppendablePartitionedTable(PartitionedTable):
    """A partitioned table that also supports appends without rewriting existing data."""

    def append(self, rows: DataFrame) -> DataFrame:
        """Atomically append ``rows`` and return only those rows, read back from storage."""
        return self._write(rows, self._next_version() + _ADDED)

    def not_stored(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return distinct ``rows`` with new keys, clustered for writing. ``key`` must determine the partition."""
        stored_keys_df = self.read().select(*key, lit(True).alias("_is_stored"))
        combined_df = self.clustered(union_all([rows, stored_keys_df]), key)
        is_stored = F.max("_is_stored").over(
            Window.partitionBy(_PLACEMENT_MARKER, *key)
        )
        return (
            combined_df.withColumn("_is_stored", is_stored)
            .filter("_is_stored IS NULL")
            .drop("_is_stored")
            .distinct()
        )


class UpsertTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Changed rows are appended with an increasing revision number, and reads return the latest row per key.
    Writing the same revision again, as a restarted job does, is therefore idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.schema = schema
        self._log = AppendableTable(
            spark,
            path,
            Schema(schema.name, {**schema.types, "revision": "bigint"}, schema.key),
        )

    def exists(self) -> bool:
        return self._log.exists()

    def read(self) -> DataFrame:
        return self._newest().drop("revision")

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` (one per key) and return them, read back from storage."""
        return self._log.replace(rows.withColumn("revision", lit(-1))).drop("revision")

    def upsert(self, rows: DataFrame, revision: int | None = None) -> None:
        """Insert or update ``rows`` (one per key). ``revision`` defaults to the highest stored revision plus one."""
        if revision is None:
            revision = (
                self._log.read().agg(coalesce(F.max("revision") + 1, lit(0))).first()[0]
            )
        self._log.append(rows.withColumn("revision", lit(revision)))

    def compact(self) -> None:
        """Rewrite the table without superseded rows to keep reads fast."""
        self._log.replace(self._newest())

    def _newest(self) -> DataFrame:
        return last_per_key(self._log.read(), self.schema.key, ["revision"])
