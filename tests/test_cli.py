import pytest

from roadlens import schemas
from roadlens.cli import main
from roadlens.queries import quality, reports
from roadlens.streaming import tables
from tests.support import assert_same_rows, detail_body, detail_response, write_rows


def test_list_prints_query_names_and_descriptions(capsys):
    main(["list"])
    assert "crashes_precip_freq              The main report" in capsys.readouterr().out


def test_query_writes_its_result(odd, tmp_path):
    output = str(tmp_path / "orphans")
    main(["query", "check_foreign_key", "--data", odd.folder, "--output", output])
    assert_same_rows(
        odd.spark.read.parquet(output), quality.check_foreign_key(odd.spark, odd.folder)
    )


def test_refresh_builds_warehouse_and_publish_shows_view(odd, warehouse, capsys):
    warehouse_args = ["--warehouse", warehouse.location, "--database", "cli_test"]
    main(["refresh", "--recorded", "--data", odd.folder, *warehouse_args])
    main(["publish", *warehouse_args, "--show", "crashes_precip_freq"])
    stdout = capsys.readouterr().out
    assert "cli_test" in stdout and "bad_payload" in stdout and "2.5mm-10mm" in stdout


def test_refresh_rejects_run_date_without_fetched_data(odd, warehouse):
    with pytest.raises(FileNotFoundError, match="2025-01-01"):
        main(
            [
                "refresh",
                "--data",
                odd.folder,
                "--warehouse",
                warehouse.location,
                "--run-date",
                "2025-01-01",
            ]
        )


def test_warehouse_retains_history_and_is_queryable_after_load_merge_and_repair(
    odd, warehouse
):
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--database",
        warehouse.database,
    ]
    main(["load", "--data", odd.folder, *warehouse_args])
    main(
        [
            "merge",
            "--recorded",
            "--run-date",
            "2025-03-15",
            "--data",
            odd.folder,
            *warehouse_args,
        ]
    )
    main(["repair", *warehouse_args])

    crashes = reports.crash_weather(odd.spark, warehouse.location)
    assert_same_rows(crashes, warehouse.query("crash_weather"))
    assert_same_rows(
        crashes.filter("state_case IN ('130004', '130007', '130010')").select(
            "state_case", "date"
        ),
        [("130004", "2022-03-04"), ("130007", "2022-03-02"), ("130010", "2022-03-16")],
    )


def test_stream_processes_available_files(warehouse, tmp_path):
    responses = [detail_response(1, 1, "a", detail_body(2022, 3, 1))]
    write_rows(
        tmp_path / "in" / "detail_responses.parquet" / "0.parquet",
        schemas.DETAIL_RESPONSES,
        responses,
    )
    main(
        [
            "stream",
            "case_cache",
            "--data",
            str(tmp_path / "in"),
            "--warehouse",
            warehouse.location,
        ]
    )
    assert_same_rows(
        tables.CASE_CACHE_JOB.read(warehouse), [(1, "a", 2022, "03", "01")]
    )
