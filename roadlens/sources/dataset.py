"""Reader for a directory of input tables."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roadlens import schemas
from roadlens.sources.folders import Folder
from roadlens.sources.responses import Responses
from roadlens.sources.warehouse import Warehouse

# Number of partitions to repartition responses into before decoding. Payloads compress so well that a table
# too small to split can still be slow to decode. This session setting adds a shuffle that large tables don't need.
DECODE_TASKS_SETTING = "roadlens.decodeTasks"


@dataclass(frozen=True)
class Dataset:
    """Input tables stored as ``NAME.parquet`` files or directories and read with explicit schemas.

    If ``folder`` points to a warehouse, the current versions of its sites and stored tables are read.
    """

    spark: SparkSession
    folder: str

    def path(self, schema: schemas.Schema) -> str:
        return f"{str(self.folder).rstrip('/')}/{schema.name}.parquet"

    def read(self, schema: schemas.Schema) -> DataFrame:
        if schema in schemas.CORE_TABLES and self._is_warehouse:
            return Warehouse(self.spark, self.folder).core[schema.name].read()
        return self.spark.read.schema(schema.ddl).parquet(self.path(schema))

    @cached_property
    def _is_warehouse(self) -> bool:
        folder = Folder(self.spark, str(self.folder))
        return folder.holds(schemas.CRASHES.name) and not folder.holds(
            f"{schemas.CRASHES.name}.parquet"
        )

    def _read_payloads(self, schema: schemas.Schema) -> DataFrame:
        num_partitions = self.spark.conf.get(DECODE_TASKS_SETTING, None)
        return (
            self.read(schema).repartition(int(num_partitions))
            if num_partitions
            else self.read(schema)
        )

    @property
    def sites(self) -> DataFrame:
        return self.read(schemas.SITES)

    @property
    def sensors(self) -> DataFrame:
        return self.read(schemas.SENSORS)

    @property
    def weather(self) -> DataFrame:
        return self.read(schemas.WEATHER)

    @property
    def crashes(self) -> DataFrame:
        return self.read(schemas.CRASHES)

    @property
    def case_specifics(self) -> DataFrame:
        return self.read(schemas.CASE_SPECIFICS)

    @property
    def ozone(self) -> DataFrame:
        return self.read(schemas.OZONE)

    @property
    def weather_responses(self) -> DataFrame:
        return self._read_payloads(schemas.WEATHER_RESPONSES)

    @property
    def crash_responses(self) -> DataFrame:
        return self._read_payloads(schemas.CRASH_RESPONSES)

    @property
    def detail_responses(self) -> DataFrame:
        return self._read_payloads(schemas.DETAIL_RESPONSES)

    @property
    def sensor_responses(self) -> DataFrame:
        return self._read_payloads(schemas.SENSOR_RESPONSES)

    @property
    def responses(self) -> Responses:
        return Responses(
            self.weather_responses,
            self.crash_responses,
            self.detail_responses,
            self.sensor_responses,
        )
