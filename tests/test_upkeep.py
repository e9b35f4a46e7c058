"""Test the side effects and idempotency of the ingestion and merge jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, lit

from roadlens.plans import audits, ingest, maintenance, merges, paging
from roadlens.queries.inputs import load_weather_and_ozone_days
from roadlens.sources import landing
from roadlens.sources.sensor_pages import Page
from roadlens.sources.tables import AppendableTable
from tests.odd_tables import LARGE_ID
from tests.support import (
    assert_same_rows,
    data_files,
    collect_sorted_rows,
    weather_body,
)


def test_ingest_overwrites_existing_rows_and_quarantines_rejects(odd, warehouse):
    warehouse.weather.replace(odd.weather)
    ingest.ingest_weather(odd.weather_responses, warehouse)
    assert_same_rows(
        warehouse.weather.read()
        .filter("site_id IN (1, 4)")
        .select("date", "precip_sum"),
        [("2022-03-01", 0.0), ("2022-03-02", 2.5), ("2022-03-16", None)],
    )
    rejects_df = (
        ingest.get_rejects_table(warehouse, "weather")
        .read()
        .filter("response_id IN (5, 8, 9, 10, 12, 14)")
    )
    assert_same_rows(
        rejects_df.select(
            "response_id", "status", "reason", "message", col("body").isNotNull()
        ),
        [
            (5, None, "no_response", None, False),
            (8, 200, "error_payload", None, True),
            (9, 200, "error_payload", "Out of range", True),
            (10, 200, "bad_shape", None, True),
            (12, 429, "http_status", None, True),
            (14, 200, "bad_payload", None, True),
        ],
    )


def test_page_number_and_size_are_configurable(odd, warehouse):
    loaded_df = ingest.ingest_ozone(odd.sensor_responses, warehouse, Page(3, 500))
    assert_same_rows(loaded_df.select("sensor_id", "datetime"), [(71, "2022-03-15")])
    page_df = paging.get_history_page(odd.sensor_responses, Page(2, 2)).filter(
        "sensor_id = 70"
    )
    assert_same_rows(
        page_df, [(70, "2022-03-15", 3, 0.07), (70, "2022-04-01", 4, 0.05)]
    )
    with pytest.raises(ValueError):
        Page(0, 1000)


def test_envelopes_round_trip_and_corrupt_records_are_quarantined(
    odd, warehouse, tmp_path
):
    folder = str(tmp_path / "landing")
    columns = ["response_id", "site_id", "fetched_at", "body"]
    landing.write_envelopes(odd.weather_responses, folder)
    successful_df = (
        odd.weather_responses.filter("status = 200 AND body <> ''")
        .select(*columns)
        .distinct()
    )
    assert_same_rows(
        landing.read_envelopes(odd.spark, folder).select(*columns), successful_df
    )

    # Intentionally truncated JSON record.
    corrupt_record = '{"response_id": 999, "body": "{'
    Path(folder, "damaged.json").write_text(corrupt_record)
    ingest.ingest_landed_weather(landing.read_envelopes(odd.spark, folder), warehouse)
    assert (corrupt_record,) in collect_sorted_rows(
        ingest.get_rejects_table(warehouse, "landed_weather").read().select("body")
    )


def test_ingest_supports_one_payload_per_file(spark, warehouse, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "7_1.json").write_text(weather_body({"2022-03-01": 0, "2022-03-02": 4}))
    (folder / "7_2.json").write_text("<html>")
    summary_df = ingest.ingest_landed_weather(
        landing.read_payload_files(spark, str(folder)), warehouse
    )
    assert_same_rows(
        summary_df,
        [
            (1, True, 2, "2022-03-01", "2022-03-02", 1),
            (2, False, None, None, None, None),
        ],
    )
    days_df = (
        warehouse.table("landed_weather")
        .read()
        .select("site_id", "date", "response_id")
    )
    assert_same_rows(days_df, [(7, "2022-03-01", 1), (7, "2022-03-02", 1)])


def test_weather_append_is_idempotent(odd, warehouse):
    warehouse.weather.replace(odd.weather)
    first_result = merges.append_new_weather_days(odd.weather_responses, warehouse)
    assert (
        merges.append_new_weather_days(odd.weather_responses, warehouse)
        .filter("is_new")
        .isEmpty()
    )
    assert_same_rows(warehouse.weather.read(), first_result.drop("is_new"))


def test_crash_upsert_is_idempotent_and_does_not_rewrite_old_partitions(odd, warehouse):
    merges.adopt_crashes(odd.crashes, warehouse)
    original_files = warehouse.crashes.read_periods(["2020"]).inputFiles()
    merged_rows = collect_sorted_rows(
        merges.upsert_crashes(odd.crash_responses, warehouse).drop("action")
    )
    merges.upsert_crashes(odd.crash_responses, warehouse)

    assert_same_rows(warehouse.crashes.read(), merged_rows)
    assert (
        original_files
        and original_files == warehouse.crashes.read_periods(["2020"]).inputFiles()
    )
    null_key_df = (
        warehouse.table("crashes_quarantine").read().select("state_case", "year")
    )
    assert_same_rows(null_key_df, [("no year", None), (None, 2022), (None, None)])


def test_ozone_backfill_is_idempotent(odd, warehouse):
    warehouse.ozone.replace(odd.ozone)
    merged_rows = collect_sorted_rows(
        merges.backfill_ozone(odd.sensor_responses, warehouse, "2025-03-15").drop(
            "is_fetched"
        )
    )
    merges.backfill_ozone(odd.sensor_responses, warehouse, "2025-03-15")
    assert_same_rows(warehouse.ozone.read(), merged_rows)


def test_report_update_is_idempotent_and_writes_only_affected_sites(odd, warehouse):
    warehouse.case_specifics.replace(odd.case_specifics)
    maintenance.store_precip_report(odd.weather, odd.crashes, warehouse)
    original_files = set(data_files(warehouse.path("precip_report")))

    def update_report():
        lookups_df = odd.detail_responses.filter("site_id = 1")
        return maintenance.update_precip_report(
            odd.weather, odd.crashes, lookups_df, warehouse
        )

    first_result = update_report()
    second_result = update_report()
    changed_df = first_result.filter("added_crashes <> 0").select(
        "site_id", "precipitation_buckets", "crash_count", "total_days"
    )
    assert_same_rows(changed_df, [(1, "0mm", 3, 3)])
    assert_same_rows(second_result, first_result.withColumn("added_crashes", lit(0)))
    written_df = odd.spark.read.parquet(
        *map(str, set(data_files(warehouse.path("precip_report"))) - original_files)
    )
    assert_same_rows(written_df.select("site_id"), [(1,)] * 6)


def test_daily_facts_support_single_month_read_and_overwrite(odd, warehouse):
    days_df = load_weather_and_ozone_days(odd)
    unchanged_rows = collect_sorted_rows(
        maintenance.write_daily_facts(days_df, warehouse).filter("date <> '2022-08-31'")
    )
    updated_df = maintenance.write_daily_facts(
        days_df.withColumn("fatals", lit(99)), warehouse, months=["2022-08"]
    )
    assert_same_rows(updated_df.filter("date <> '2022-08-31'"), unchanged_rows)
    august_df = maintenance.get_daily_facts_table(warehouse).read_periods(["2022-08"])
    assert_same_rows(
        august_df.select("site_id", "date", "fatals"), [(LARGE_ID, "2022-08-31", 99)]
    )


def test_invalid_rows_are_written_with_all_violated_rules(odd, warehouse):
    crashes_df = odd.crashes.filter("state_case IN ('b', '130001')").withColumn(
        "fatals", expr("if(site_id = 1, 1, 0)")
    )
    audits.validate_measurements({"crashes": crashes_df}, warehouse)
    violations_df = (
        warehouse.table("crashes_violations")
        .read()
        .select("state_case", "broken_rules")
    )
    assert_same_rows(violations_df, [("b", ["bad_position", "bad_count"])])
