"""Test streaming jobs with input batches designed to exercise late data, revisions and restarts."""

from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from roadlens import schemas
from roadlens.operators.rows import create_local_dataframe
from roadlens.sources.dataset import Dataset
from roadlens.sources.tables import UpsertTable
from roadlens.streaming import monitoring, runtime, tables
from roadlens.streaming.replay import run_to_completion, replay
from roadlens.streaming.runtime import Feeds
from tests.support import (
    UNRELEASED_BODY,
    assert_same_rows,
    at,
    crash_body,
    crash_record,
    crash_response,
    detail_body,
    detail_response,
    make_dataframe,
    sensor_response,
    sensor_result,
    weather_body,
    weather_response,
    weather_row,
    write_rows,
)

DAY = 86_400


@pytest.fixture
def feeds(tmp_path):
    return Feeds(str(tmp_path / "landing"))


@pytest.fixture
def land(feeds):
    file_ids = count()
    return lambda schema, *rows: write_rows(
        f"{feeds.path(schema)}/{next(file_ids)}.parquet", schema, rows
    )


def lookup_response(response_id, second, body=UNRELEASED_BODY, **kwargs):
    return detail_response(response_id, 1, "a", body, second, **kwargs)


def test_late_arriving_response_does_not_overwrite_newer_data(feeds, land, warehouse):
    jobs = [tables.CURRENT_WEATHER_JOB, tables.WEATHER_REJECTS_JOB]
    malformed = weather_response(3, 1, "<html>", second=99)
    land(
        schemas.WEATHER_RESPONSES,
        weather_response(1, 1, weather_body({"2022-03-01": None}), second=50),
        malformed,
    )
    run_to_completion(jobs, feeds, warehouse)
    land(
        schemas.WEATHER_RESPONSES,
        weather_response(2, 1, weather_body({"2022-03-01": 7, "2022-03-02": 8})),
        malformed,
    )
    run_to_completion(jobs, feeds, warehouse)

    current_df = tables.CURRENT_WEATHER_JOB.read(warehouse).select(
        "date", "precip_sum", "response_id"
    )
    assert_same_rows(current_df, [("2022-03-01", None, 1), ("2022-03-02", 8.0, 2)])
    assert_same_rows(
        tables.WEATHER_REJECTS_JOB.read(warehouse).select("response_id", "body"),
        [(3, "<html>")],
    )


def test_revised_readings_lower_monthly_count_and_peak(feeds, land, warehouse):
    job = tables.MONTHLY_HIGH_OZONE_JOB
    for response_id, values, expected in (
        (1, (0.07, 0.05), (2, 2, 0.07)),
        (2, (0.01, None), (1, 0, 0.01)),
    ):
        results = [
            sensor_result(day, value)
            for day, value in zip(("2022-03-01", "2022-03-31"), values)
        ]
        land(schemas.SENSOR_RESPONSES, sensor_response(response_id, 70, results))
        run_to_completion([job], feeds, warehouse)
        assert_same_rows(job.read(warehouse), [(70, "2022-03", *expected)])


def test_late_event_merges_two_sessions(feeds, land, warehouse):
    def ingest_and_sessionize(*responses):
        land(schemas.DETAIL_RESPONSES, *responses)
        run_to_completion([monitoring.LOOKUP_BURSTS_JOB], feeds, warehouse)
        return monitoring.sessionize_bursts(
            monitoring.LOOKUP_BURSTS_JOB.read(warehouse)
        )

    initial_sessions_df = ingest_and_sessionize(
        lookup_response(1, 0), lookup_response(2, 4), lookup_response(3, 124)
    )
    assert_same_rows(
        initial_sessions_df, [(1, at(0), at(4), 2, 0), (1, at(124), at(124), 1, 0)]
    )
    assert_same_rows(
        ingest_and_sessionize(
            lookup_response(4, 64), lookup_response(5, 2), lookup_response(3, 124)
        ),
        [(1, at(0), at(124), 5, 2)],
    )


def test_sessions_span_midnight(spark):
    def to_timestamp(offset):
        return datetime(2025, 3, 9) + timedelta(seconds=offset)

    offsets_by_site = {
        1: [-60, 0],
        2: [-1, 60],
        3: [-500, -1, 1, 500, DAY - 1],
        4: range(-50, 2 * DAY + 1, 50),
    }
    events = [
        (site, to_timestamp(offset))
        for site, offsets in offsets_by_site.items()
        for offset in offsets
    ]
    rows = [
        (response_id, site, str(timestamp))
        for response_id, (site, timestamp) in enumerate(events)
    ]
    responses_df = create_local_dataframe(
        spark, rows, "response_id BIGINT, site_id BIGINT, fetched_at STRING"
    )
    responses_df = responses_df.withColumn(
        "fetched_at", responses_df.fetched_at.cast("timestamp_ntz")
    )

    isolated_events = [(2, -1), (2, 60), (3, -500), (3, 500), (3, DAY - 1)]
    sessions = [(1, -60, 0, 2, 0), (3, -1, 1, 2, 1), (4, -50, 2 * DAY, 3458, 0)]
    sessions += [(site, offset, offset, 1, 0) for site, offset in isolated_events]
    expected = [
        (site, to_timestamp(start), to_timestamp(end), *counts)
        for site, start, end, *counts in sessions
    ]
    assert_same_rows(
        monitoring.sessionize_bursts(monitoring.lookup_bursts(responses_df)), expected
    )


def test_written_but_uncommitted_batch_is_not_double_counted(
    feeds, land, warehouse, monkeypatch
):
    job = monitoring.LOOKUP_STATUS_JOB
    original_upsert = UpsertTable.upsert
    monkeypatch.setattr(runtime, "COMPACT_EVERY_BATCHES", 2)

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError

    land(schemas.DETAIL_RESPONSES, lookup_response(1, 10))
    run_to_completion([job], feeds, warehouse)
    land(
        schemas.DETAIL_RESPONSES,
        lookup_response(1, 10),
        lookup_response(2, 20, detail_body(2022, 3, 1)),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        run_to_completion([job], feeds, warehouse)
    land(schemas.DETAIL_RESPONSES, lookup_response(3, -400 * DAY, status=503))
    run_to_completion([job], feeds, warehouse)

    assert_same_rows(
        job.read(warehouse), [(1, 2022, "a", "resolved", 3, at(-400 * DAY), at(20))]
    )


def test_watermark_drops_only_rows_beyond_max_lateness(feeds, land, warehouse):
    watermarked_feeds = Feeds(feeds.folder, max_lateness="10 days")
    listings_job = tables.ANSWERED_LISTINGS_JOB
    status_job = monitoring.LOOKUP_STATUS_JOB

    def ingest_response_pairs(*days):
        listing = crash_body(crash_record("a"))
        land(
            schemas.CRASH_RESPONSES,
            *(crash_response(day, 1, listing, day * DAY) for day in days),
        )
        land(
            schemas.DETAIL_RESPONSES,
            *(
                lookup_response(day, (day + 1) * DAY, detail_body(2022, 3, 1))
                for day in days
            ),
        )
        run_to_completion([listings_job, status_job], watermarked_feeds, warehouse)

    ingest_response_pairs(30)
    ingest_response_pairs(1, 25, 30)
    assert_same_rows(
        listings_job.read(warehouse).select("crash_response_id", "wait_seconds"),
        [(25, DAY), (30, DAY)],
    )
    assert_same_rows(status_job.read(warehouse).select("attempts"), [(2,)])


def test_late_event_updates_its_hourly_window_after_restart(feeds, land, warehouse):
    job = monitoring.HOURLY_HEALTH_JOB
    for schema in job.inputs:
        land(schema)
    land(
        schemas.DETAIL_RESPONSES,
        lookup_response(1, 0),
        lookup_response(2, 1800, status=429),
    )
    run_to_completion([job], feeds, warehouse)
    land(
        schemas.DETAIL_RESPONSES,
        lookup_response(1, 0),
        lookup_response(3, 1799, status=None),
        lookup_response(4, -1800, status=500),
    )
    land(schemas.WEATHER_RESPONSES, weather_response(1, 1, "<html>"))
    run_to_completion([job], feeds, warehouse)

    first_hour, second_hour = at(-1800), at(1800)
    expected = [
        ("detail", first_hour, 3, 1, 0, 1, 1),
        ("detail", second_hour, 1, 0, 1, 0, 0),
        ("weather", first_hour, 1, 1, 0, 0, 0),
    ]
    assert_same_rows(job.read(warehouse), expected)


def test_crash_with_duplicate_date_lookup_is_counted_once_after_restart(
    spark, feeds, land, warehouse
):
    days = [
        weather_row(1, "2022-03-01", 0.0),
        weather_row(1, "2022-03-01", 2.5),
        weather_row(1, "2022-03-02", 9.9),
    ]
    job = tables.build_crashes_by_precipitation_job(
        make_dataframe(spark, schemas.WEATHER, days), warehouse
    )

    def ingest_and_read_counts(*lookups):
        responses = (
            detail_response(
                response_id, 1, case, detail_body(2022, 3, day), -response_id
            )
            for response_id, case, day in lookups
        )
        land(schemas.DETAIL_RESPONSES, *responses)
        run_to_completion([job], feeds, warehouse)
        return job.read(warehouse)

    assert_same_rows(
        ingest_and_read_counts((1, "a", 1), (2, "no weather", 3)),
        [(1, "2.5mm-10mm", 1, 1)],
    )
    assert_same_rows(
        ingest_and_read_counts((3, "a", 1), (4, "b", 1), (5, "c", 2)),
        [(1, "2.5mm-10mm", 3, 2)],
    )


@pytest.mark.parametrize("files", [1, 3, 12])
def test_replay_resumes_from_checkpoint_regardless_of_file_count(
    spark, feeds, land, warehouse, tmp_path, monkeypatch, files
):
    for file_index in range(files):
        land(
            schemas.DETAIL_RESPONSES,
            *(lookup_response(i, i) for i in range(file_index, 240, files)),
        )
    commits_at_start = []
    original_start = runtime.StreamJob.start

    def count_commits():
        return len(
            list(tmp_path.glob("warehouse/checkpoints/lookup_status/commits/[0-9]"))
        )

    def record_commits_and_start(*args):
        commits_at_start.append(count_commits())
        return original_start(*args)

    monkeypatch.setattr(runtime.StreamJob, "start", record_commits_and_start)
    replay(
        [monitoring.LOOKUP_STATUS_JOB],
        Dataset(spark, feeds.folder),
        warehouse,
        state_partitions=2,
    )

    assert (commits_at_start, count_commits()) == ([0, 1], 3)
    assert_same_rows(
        monitoring.LOOKUP_STATUS_JOB.read(warehouse),
        [(1, 2022, "a", "unreleased", 240, at(0), None)],
    )
