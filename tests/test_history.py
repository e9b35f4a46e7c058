"""Tests for recurring jobs on a single warehouse: accumulating history and compacting the response logs."""

import re

import pytest

from roadlens import schemas
from roadlens.plans import maintenance, merges
from roadlens.queries.inputs import copy_to_scratch_warehouse
from roadlens.queries.loading import batch_refresh
from roadlens.sources.tables import PartitionedTable, AppendableTable
from tests.support import (
    assert_same_rows,
    data_files,
    make_dataframe,
    ozone_row,
    collect_sorted_rows,
    weather_row,
)


def test_merge_is_idempotent_and_does_not_rewrite_facts(odd):
    warehouse = copy_to_scratch_warehouse(odd, *schemas.CORE_TABLES)
    first = merges.merge_responses(odd.responses, "2025-03-15", warehouse)
    snapshot = {
        name: collect_sorted_rows(table.read())
        for name, table in warehouse.core.items()
    }
    fact_files = data_files(warehouse.path("daily_site_facts"))

    second = merges.merge_responses(odd.responses, "2025-03-15", warehouse)

    assert_same_rows(
        second, [(*row[:-1], "unchanged") for row in collect_sorted_rows(first)]
    )
    assert {
        name: collect_sorted_rows(table.read())
        for name, table in warehouse.core.items()
    } == snapshot
    assert data_files(warehouse.path("daily_site_facts")) == fact_files


def test_merge_writes_weather_crashes_and_facts_without_extra_shuffles(
    odd, monkeypatch
):
    shuffle_counts = []
    original_writer = PartitionedTable._writer

    def spy_writer(table, df):
        writer = original_writer(table, df)
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        shuffle_counts.append(
            (
                table.schema.name,
                len(re.findall(r"Exchange .*(?:date|state_case|bucket|period)#", plan)),
            )
        )
        return writer

    warehouse = copy_to_scratch_warehouse(odd, *schemas.CORE_TABLES)
    monkeypatch.setattr(PartitionedTable, "_writer", spy_writer)
    merges.merge_responses(odd.responses, "2025-03-15", warehouse)
    large_table_shuffles = {entry for entry in shuffle_counts if entry[0] != "ozone"}
    assert large_table_shuffles == {
        ("weather", 1),
        ("crashes", 1),
        ("daily_site_facts", 0),
    }


def test_update_daily_facts_reports_only_current_changes_and_drops_deleted_days(
    spark, warehouse
):
    def update(days, ozone):
        warehouse.weather.replace(
            make_dataframe(
                spark, schemas.WEATHER, [weather_row(1, day, 0.0) for day in days]
            )
        )
        warehouse.ozone.replace(
            make_dataframe(spark, schemas.OZONE, [ozone_row(70, "2022-02-01", ozone)])
        )
        return maintenance.update_daily_facts(warehouse).select(
            "date", "ozone_ppm", "change"
        )

    warehouse.sites.replace(
        make_dataframe(spark, schemas.SITES, [(1, 13, 121, 33.8, -84.4, 70)])
    )
    update(["2022-01-01", "2022-02-01", "2022-03-01"], 0.03)
    assert_same_rows(
        update(["2022-01-01", "2022-02-01", "2022-02-02"], 0.05),
        [
            ("2022-01-01", None, "unchanged"),
            ("2022-02-01", 0.05, "changed"),
            ("2022-02-02", None, "added"),
        ],
    )
