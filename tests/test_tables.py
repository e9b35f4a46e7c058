import os
import re
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from roadlens import schemas
from roadlens.session import CHECKPOINT_SETTING, session_settings, get_shared_folder
from roadlens.sources.folders import Folder
from roadlens.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    crash_row,
    data_files,
    final_plan,
    make_dataframe,
    local_path,
    weather_row,
)

SCORES_SCHEMA = schemas.Schema(
    "scores", {"name": "string", "score": "double"}, key=("name",)
)


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    case_specifics_df = warehouse.case_specifics.read()
    assert case_specifics_df.dtypes == list(schemas.CASE_SPECIFICS.types.items())
    assert case_specifics_df.isEmpty()
    with pytest.raises(FileNotFoundError):
        warehouse.table("undeclared").read()


def test_replace_supports_reading_from_same_table(spark, warehouse):
    table = warehouse.table(SCORES_SCHEMA)
    original_df = table.replace(make_dataframe(spark, SCORES_SCHEMA, [("a", 1.0)]))
    table.replace(table.read().withColumn("score", col("score") + 1))
    assert_same_rows(table.read(), [("a", 2.0)])
    assert_same_rows(original_df, [("a", 1.0)])
    assert table.superseded() == [f"{table.path}/v00000001"]


def test_failed_or_uncommitted_replace_preserves_existing_rows(spark, warehouse):
    table = warehouse.table(SCORES_SCHEMA)
    table.replace(make_dataframe(spark, SCORES_SCHEMA, [("a", 1.0)]))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(3).selectExpr(
                "'b' AS name", "concat('not a number ', id) AS score"
            )
        )
    table.replace(make_dataframe(spark, SCORES_SCHEMA, [("half written", 0.0)]))
    (local_path(*table.folders()) / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 1.0)])

    table.replace(make_dataframe(spark, SCORES_SCHEMA, [("c", 3.0)]))
    assert_same_rows(table.read(), [("c", 3.0)])


def test_replace_conforms_rows_to_declared_schema(spark, warehouse):
    stored_df = warehouse.table(SCORES_SCHEMA).replace(
        spark.sql("SELECT 0 AS extra, double('NaN') AS score, 7 AS name")
    )
    assert_same_rows(stored_df, [("7", None)])


def test_append_returns_only_new_rows_and_preserves_existing_files(spark, warehouse):
    table = warehouse.table(SCORES_SCHEMA)
    table.append(make_dataframe(spark, SCORES_SCHEMA, [("a", 1.0)]))
    original_files = data_files(table.path)
    assert_same_rows(
        table.append(make_dataframe(spark, SCORES_SCHEMA, [("b", 2.0)])), [("b", 2.0)]
    )
    assert_same_rows(table.read(), [("a", 1.0), ("b", 2.0)])
    assert set(original_files) < set(data_files(table.path))


def test_partition_overwrite_writes_only_target_partition_and_is_visible_in_catalog(
    spark, warehouse
):
    table = warehouse.crashes
    unchanged_rows = [crash_row(1, "a", 2021), crash_row(1, "b", None)]
    table.replace(
        make_dataframe(
            spark, schemas.CRASHES, [*unchanged_rows, crash_row(1, "c", 2022)]
        )
    )
    original_files = set(data_files(table.path))
    for fatals in (2, 3):
        updated_df = table.read_periods(["2022"]).withColumn(
            "fatals", col("fatals") + 1
        )
        table.replace_partitions(table.partitions_of(updated_df), updated_df)
        warehouse.register()
        for df in (table.read(), warehouse.query("crashes")):
            assert_same_rows(
                df, [*unchanged_rows, crash_row(1, "c", 2022, fatals=fatals)]
            )

    assert original_files < set(data_files(table.path))
    assert {
        file.parent.name for file in set(data_files(table.path)) - original_files
    } == {"period=2022"}
    assert table.superseded() == [f"{table.path}/v00000002-partial"]
    table.replace(make_dataframe(spark, schemas.CRASHES, unchanged_rows[:1]))
    assert_same_rows(table.read_partitions([], invert=True), unchanged_rows[:1])


def test_append_is_not_visible_until_committed(spark, warehouse, monkeypatch):
    def fail_rename(*_):
        raise InterruptedError

    case_specifics_df = make_dataframe(
        spark, schemas.CASE_SPECIFICS, [(1, "a", 2022, "03", "01")]
    )
    warehouse.case_specifics.append(case_specifics_df)
    monkeypatch.setattr(Folder, "rename", fail_rename)
    with pytest.raises(InterruptedError):
        warehouse.case_specifics.append(case_specifics_df)
    warehouse.register()
    assert (
        warehouse.case_specifics.read().count()
        == warehouse.query("case_specifics").count()
        == 1
    )


def test_replace_owners_hides_base_and_appended_rows_even_with_empty_replacement(
    spark, warehouse
):
    base_rows, new_rows = (
        [weather_row(site, date, 0.0) for site in range(4)]
        for date in ("2022-03-01", "2022-03-02")
    )
    warehouse.weather.replace(make_dataframe(spark, schemas.WEATHER, base_rows))
    appended_df = warehouse.weather.append(
        make_dataframe(spark, schemas.WEATHER, new_rows)
    )
    warehouse.weather.replace_owners(
        "site_id", appended_df.filter("site_id > 0"), appended_df.limit(0)
    )
    warehouse.weather.append(appended_df.filter("site_id = 1"))
    warehouse.register()
    for df in (warehouse.weather.read(), warehouse.query("weather")):
        assert_same_rows(df, [base_rows[0], *new_rows[:2]])


def test_year_filter_on_registered_table_prunes_partitions(spark, warehouse):
    rows = [crash_row(1, "a", year) for year in (2022, 2021, None, 0, -1, 99999)]
    warehouse.crashes.replace(make_dataframe(spark, schemas.CRASHES, rows))
    warehouse.register()
    assert_same_rows(warehouse.query("crashes"), rows)

    # Corrupt the 2021 files so the query fails if that partition is scanned.
    for file in local_path(warehouse.crashes.path).rglob("period=2021/*.parquet"):
        file.write_text("not Parquet")
    filtered_df = warehouse.query("crashes").filter("year = 2022")
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(r"PartitionFilters: [^\]]*2022", final_plan(filtered_df))
    assert_same_rows(filtered_df, rows[:1])


def test_warehouse_persists_bucket_count(spark, warehouse, tmp_path):
    Warehouse(spark, str(tmp_path / "large"), buckets=512)
    assert Warehouse(spark, str(tmp_path / "large")).buckets == 512
    warehouse.weather.reset()
    for location in (str(tmp_path / "large"), warehouse.location):
        with pytest.raises(ValueError, match="64 buckets"):
            Warehouse(spark, location, buckets=64)


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, warehouse):
    table = warehouse.upsert_table(SCORES_SCHEMA)
    table.replace(
        make_dataframe(spark, SCORES_SCHEMA, [("a", 1.0), ("b", 1.0), (None, 1.0)])
    )
    for _ in range(2):
        table.upsert(
            make_dataframe(
                spark, SCORES_SCHEMA, [("b", None), (None, 2.0), ("c", 2.0)]
            ),
            revision=0,
        )
    table.compact()
    table.upsert(make_dataframe(spark, SCORES_SCHEMA, [("c", 0.0)]))
    assert_same_rows(table.read(), [("a", 1.0), ("b", None), (None, 2.0), ("c", 0.0)])


def test_recreate_registers_empty_typed_tables_at_relative_path_with_special_characters(
    spark, tmp_path
):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "team's data"))
    rows = [weather_row(1, "2022-03-01", 0.0)]
    warehouse.recreate()
    warehouse.load({"weather": make_dataframe(spark, schemas.WEATHER, rows)})
    warehouse.register()
    assert_same_rows(warehouse.query("weather"), rows)

    warehouse.recreate()
    for schema in schemas.STORED_TABLES:
        assert warehouse.query(schema.name).dtypes == list(schema.types.items())
        assert warehouse.query(schema.name).isEmpty()


def test_recreate_does_not_drop_managed_table_with_same_name(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.database}")
    spark.range(1).write.saveAsTable(warehouse.qualified("weather"))
    with pytest.raises(ValueError, match="external"):
        warehouse.recreate()
    assert warehouse.query("weather").count() == 1


def test_shared_folder_uses_config_and_falls_back_to_local_only_in_local_mode():
    def make_mock_session(settings, master="yarn"):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda folder: None,
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(make_mock_session({CHECKPOINT_SETTING: "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(make_mock_session({}))
    assert os.path.isdir(get_shared_folder(make_mock_session({}, master="local[2]")))


def test_session_settings_are_restored_on_exit(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    with session_settings(spark, settings):
        assert {name: spark.conf.get(name) for name in settings} == settings
    assert {name: spark.conf.get(name) for name in settings} == original_settings
