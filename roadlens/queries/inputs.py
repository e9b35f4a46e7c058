"""Input loaders and scratch warehouse helpers shared by the named queries."""

from pyspark.sql import DataFrame, SparkSession

from roadlens.analytics import facts
from roadlens.schemas import Schema
from roadlens.session import new_scratch_path
from roadlens.sources.dataset import Dataset
from roadlens.sources.tables import PartitionedTable
from roadlens.sources.warehouse import Warehouse

# Used when a query is not given a run date. Queries never read the system clock.
DEFAULT_RUN_DATE = "2025-03-15"


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark))


def copy_to_scratch_warehouse(dataset: Dataset, *schemas: Schema) -> Warehouse:
    """Create a scratch warehouse seeded with the given dataset tables, copied without a shuffle."""
    warehouse = create_scratch_warehouse(dataset.spark)

    def read_source_table(schema: Schema) -> DataFrame:
        table = warehouse.core[schema.name]
        df = dataset.read(schema)
        return table.in_place(df) if isinstance(table, PartitionedTable) else df

    warehouse.load({schema.name: read_source_table(schema) for schema in schemas})
    return warehouse


def load_dated_crashes(dataset: Dataset) -> DataFrame:
    return facts.join_crash_dates(dataset.crashes, dataset.case_specifics)


def load_weather_days(dataset: Dataset) -> DataFrame:
    """Return site-days with their weather and crash totals."""
    return facts.aggregate_site_days_with_crashes(
        dataset.weather, load_dated_crashes(dataset)
    )


def load_weather_and_ozone_days(dataset: Dataset) -> DataFrame:
    """Return site-days with their weather, crash totals and ozone."""
    return facts.with_ozone(
        load_weather_days(dataset),
        dataset.sites,
        facts.aggregate_sensor_days(dataset.ozone),
    )
