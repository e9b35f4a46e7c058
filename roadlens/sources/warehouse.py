"""Storage for job output: tables under one root folder, exposed to SQL users as one database."""

import hashlib
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit, substring

from roadlens import schemas
from roadlens.session import run_concurrently
from roadlens.sources.folders import Folder
from roadlens.sources.tables import (
    AppendablePartitionedTable,
    PartitionedTable,
    AppendableTable,
    UpsertTable,
    VersionedTable,
)

DEFAULT_BUCKETS = 8
# Sentinel period values for crashes with a null or out-of-range year.
_NO_YEAR, _OTHER_YEARS = 0, -1


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:12]


def _get_path_or_glob(table: VersionedTable) -> str:
    """Return the table's current data path, or a glob pattern if its partitions span multiple versions."""
    subpaths = [folder.removeprefix(f"{table.path}/") for folder in table.folders()]
    return (
        f"{table.path}/{subpaths[0]}"
        if len(subpaths) == 1
        else f"{table.path}/{{{','.join(subpaths)}}}"
    )


class Warehouse:
    """Manages the sites table, the four stored tables and any additional job output.

    All state is kept in files, so a new session on the same ``location`` resumes where the previous one
    stopped. ``database`` defaults to a name derived from the location.

    Weather, crashes and ozone are hash-bucketed by site or sensor ID, so refreshing a few sites rewrites
    only their buckets. ``buckets`` can only be set before the first of those tables is written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        # The catalog would resolve a relative path against its own folder and find no files there.
        self.location = Folder(spark, str(location)).absolute()
        self.database = database or f"roadlens_{_short_hash(self.location)}"
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"Not a valid database name: {self.database!r}")

        self.buckets = self._fix_buckets(buckets)
        by_site = {"bucket": self._bucket_of("site_id")}
        by_sensor = {"bucket": self._bucket_of("sensor_id")}
        # Merges affect only recent years, so crashes and ozone are also partitioned by year.
        case_year = expr(
            f"if(year NOT BETWEEN 1900 AND 2200, {_OTHER_YEARS}, coalesce(year, {_NO_YEAR}))"
        )
        by_case_year = by_site | {"period": case_year.cast("string")}
        by_reading_year = by_sensor | {
            "period": coalesce(substring("datetime", 1, 4), lit("other"))
        }

        self.sites = self.table(schemas.SITES)
        self.weather = AppendablePartitionedTable(
            spark, self.path("weather"), schemas.WEATHER, by_site
        )
        self.crashes = PartitionedTable(
            spark, self.path("crashes"), schemas.CRASHES, by_case_year
        )
        self.case_specifics = self.table(schemas.CASE_SPECIFICS)
        self.ozone = PartitionedTable(
            spark, self.path("ozone"), schemas.OZONE, by_reading_year
        )
        self.core: dict[str, VersionedTable] = {
            table.schema.name: table
            for table in (
                self.sites,
                self.weather,
                self.crashes,
                self.case_specifics,
                self.ozone,
            )
        }

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def table(self, schema_or_name: schemas.Schema | str) -> AppendableTable:
        """Return a table by schema or name. Given only a name, its schema is inferred from the written data."""
        if isinstance(schema_or_name, str):
            return AppendableTable(self.spark, self.path(schema_or_name))
        return AppendableTable(
            self.spark, self.path(schema_or_name.name), schema_or_name
        )

    def upsert_table(self, schema: schemas.Schema) -> UpsertTable:
        return UpsertTable(self.spark, self.path(schema.name), schema)

    def set_aside(self, schema: schemas.Schema, rejected_df: DataFrame) -> None:
        """Append rejected rows to ``NAME_quarantine``, skipping duplicates so that reruns are idempotent."""
        quarantine_table = self.table(
            schemas.Schema(f"{schema.name}_quarantine", schema.types, key=())
        )
        quarantine_table.append(
            rejected_df.select(*schema.columns)
            .distinct()
            .subtract(quarantine_table.read())
        )

    def load(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Overwrite the named core tables. A failed write raises and leaves that table unchanged."""
        run_concurrently(
            self.spark,
            [partial(self.core[name].replace, df) for name, df in dfs_by_table.items()],
        )

    def recreate(self) -> None:
        """Drop the four stored tables from the catalog and recreate them empty with their declared schemas."""
        self._create_database()
        for schema in schemas.STORED_TABLES:
            self._unregister(schema.name)
            self.core[schema.name].reset()
        self.register()

    def register(self) -> None:
        """Point the catalog's external tables at the current versions without modifying any data.

        SQL users see the previous versions until this is called, so a load interrupted between two
        overwrites exposes neither. Appended crash dates need no new version and are visible immediately.
        """
        self._create_database()
        for table in self.core.values():
            if not table.exists():
                table.reset()
        tasks = (
            partial(self._register_files, table)
            for table in self.core.values()
            if table is not self.crashes
        )
        run_concurrently(self.spark, [self._register_crashes, *tasks])

    def save_bucketed(
        self, name: str, df: DataFrame, key: Sequence[str], buckets: int | None = None
    ) -> DataFrame:
        """Save ``df`` bucketed and sorted by ``key`` so that repeated joins on that key don't shuffle it."""
        self._create_database()
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self._unregister(name)
        writer = (
            df.repartition(buckets, *key)
            .write.bucketBy(buckets, list(key))
            .sortBy(list(key))
        )
        writer.saveAsTable(
            self.qualified(name),
            format="parquet",
            path=self.path(f"{name}/{uuid.uuid4().hex}"),
        )
        return self.query(name)

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def query(self, name: str) -> DataFrame:
        """Read a registered table or published view through the catalog."""
        return self.spark.table(self.qualified(name))

    def _fix_buckets(self, requested: int | None) -> int:
        metadata_folder = Folder(self.spark, self.path("buckets"))
        recorded = [int(name) for name in metadata_folder.names()]
        if requested in (None, *(recorded or [DEFAULT_BUCKETS])):
            return min(recorded, default=DEFAULT_BUCKETS)
        if (
            requested < 1
            or recorded
            or {"weather", "crashes", "ozone"}
            & set(Folder(self.spark, self.location).names())
        ):
            raise ValueError(f"{self.location} cannot be given {requested} buckets")
        metadata_folder.mark(str(requested))
        return requested

    def _bucket_of(self, key_column: str) -> Column:
        return expr(
            f"if({key_column} IS NULL, 'none', string(pmod(xxhash64(bigint({key_column})), {self.buckets})))"
        )

    def _register_files(self, table: VersionedTable) -> None:
        qualified_name = self.qualified(table.schema.name)
        location = _quote_sql_string(_get_path_or_glob(table))
        if self._is_registered(table.schema.name):
            self.spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        else:
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({table.schema.ddl}) USING parquet "
                f"OPTIONS (recursiveFileLookup 'true') LOCATION {location}"
            )

    def _register_crashes(self) -> None:
        """Create the ``crashes`` view of this version, deriving ``year`` from ``period`` for partition pruning."""
        schema = self.crashes.schema
        partitions = self.crashes.partitions()
        base_table = (
            f"{schema.name}_{_short_hash(self.crashes.path + self.crashes.version())}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(base_table)} ({schema.ddl}, bucket string, period bigint) "
            f"USING parquet PARTITIONED BY (bucket, period) LOCATION {_quote_sql_string(self.crashes.path)}"
        )
        if partitions:
            partition_specs = (
                "PARTITION (bucket = '{}', period = {})".format(
                    *re.findall("=([^/]+)", partition)
                )
                + f" LOCATION {_quote_sql_string(folder)}"
                for partition, (folder,) in partitions.items()
            )
            self.spark.sql(
                f"ALTER TABLE {self.qualified(base_table)} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

        columns = (
            f"nullif(period, {_NO_YEAR}) AS year" if column == "year" else column
            for column in schema.columns
        )
        view_sql = f"SELECT {', '.join(columns)} FROM {self.qualified(base_table)} WHERE period <> {_OTHER_YEARS}"
        if any(
            partition.endswith(f"period={_OTHER_YEARS}") for partition in partitions
        ):
            raw_year_sql = (
                f"SELECT {', '.join(schema.columns)} FROM {self.qualified(base_table)}"
            )
            view_sql += f" UNION ALL {raw_year_sql} WHERE period = {_OTHER_YEARS}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(schema.name)} AS {view_sql}"
        )
        for table in self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE '{schema.name}_*'"
        ).collect():
            if (
                re.fullmatch(rf"{schema.name}_[0-9a-f]{{12}}", table.tableName)
                and table.tableName != base_table
            ):
                self._unregister(table.tableName)

    def _is_registered(self, name: str) -> bool:
        """Check if ``name`` is in the catalog. Raise for managed tables, as dropping or moving them loses data."""
        qualified_name = self.qualified(name)
        if not self.spark.catalog.tableExists(qualified_name):
            return False
        if self.spark.catalog.getTable(qualified_name).tableType == "MANAGED":
            raise ValueError(
                f"{qualified_name} exists and isn't an external table; choose another database."
            )
        return True

    def _unregister(self, name: str) -> None:
        if self._is_registered(name):
            self.spark.sql(
                f"DROP {'VIEW' if name == schemas.CRASHES.name else 'TABLE'} {self.qualified(name)}"
            )

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.path('catalog'))}"
        )
