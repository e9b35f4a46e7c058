"""Command-line interface. Run ``python -m roadlens COMMAND``, or pass ``roadlens/__main__.py`` to ``spark-submit``."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from roadlens import schemas
from roadlens.plans import compaction, enrichment, fetch, merges, views
from roadlens.plans.refresh import Refresh
from roadlens.queries.catalog import get_named_queries
from roadlens.session import create_session
from roadlens.sources.dataset import Dataset
from roadlens.sources.responses import Responses
from roadlens.sources.sensor_pages import DEFAULT_PAGE, Page, PagesInWindow
from roadlens.sources.warehouse import DEFAULT_BUCKETS, Warehouse
from roadlens.streaming import monitoring, tables
from roadlens.streaming.replay import run_to_completion
from roadlens.streaming.runtime import Feeds

STREAM_JOBS = {
    job.output.name: job
    for job in (
        tables.CURRENT_WEATHER_JOB,
        tables.WEATHER_REJECTS_JOB,
        tables.CASE_CACHE_JOB,
        tables.MONTHLY_HIGH_OZONE_JOB,
        tables.ANSWERED_LISTINGS_JOB,
        monitoring.HOURLY_HEALTH_JOB,
        monitoring.LOOKUP_STATUS_JOB,
        monitoring.LOOKUP_BURSTS_JOB,
    )
}


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = get_named_queries()[options.name].run(spark, options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows)


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    responses = fetch.fetch_sources(
        Dataset(spark, options.data).sites,
        warehouse.crashes.read(),
        warehouse.case_specifics.read(),
        warehouse,
        options.run_date,
        page=Page(options.page, options.page_size),
        to_the_end=options.to_the_end,
    )
    fetch.fetch_summary(responses).drop("owner_id").groupBy("source").sum().show()


def _read_responses(dataset: Dataset, options: argparse.Namespace) -> Responses:
    if options.recorded:
        return dataset.responses
    return fetch.stored_responses(
        Warehouse(dataset.spark, options.warehouse), options.run_date
    )


def _open_storage(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[Dataset, Warehouse]:
    return Dataset(spark, options.data), Warehouse(
        spark, options.warehouse, options.database, options.buckets
    )


def _build_pagination(options: argparse.Namespace) -> Page | PagesInWindow:
    if options.by_window:
        return PagesInWindow(options.run_date, options.page_size)
    return Page(options.page, options.page_size)


def _show_run_summary(run: Refresh) -> None:
    print(
        f"Run {run.run_id} published its views in the database {run.warehouse.database}."
    )
    run.site_status().groupBy(
        "ready", "weather_ok", "crashes_ok", "sensor_ok"
    ).count().show()
    run.rejects().groupBy("source", "reason").count().show()


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset, warehouse = _open_storage(spark, options)
    _show_run_summary(
        fetch.fetch_and_refresh(
            dataset.sites,
            warehouse,
            options.run_date,
            fetch.Services(),
            _build_pagination(options),
        )
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset, warehouse = _open_storage(spark, options)
    _show_run_summary(
        Refresh(
            dataset.sites,
            _read_responses(dataset, options),
            warehouse,
            options.run_id,
            _build_pagination(options),
        ).run()
    )


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset, warehouse = _open_storage(spark, options)
    warehouse.sites.replace_owners("site_id", dataset.sites, dataset.sites)
    merges.merge_responses(
        _read_responses(dataset, options), options.run_date, warehouse
    ).groupBy("change").count().show()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset, warehouse = _open_storage(spark, options)
    warehouse.load(
        {schema.name: dataset.read(schema) for schema in schemas.CORE_TABLES}
    )
    views.publish(warehouse)


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.database)
    enrichment.repair_cache(warehouse)
    views.publish(warehouse)


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse, options.database)
    views.publish(warehouse)
    for view_name in options.show:
        warehouse.query(view_name).show(options.rows)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    feeds = Feeds(options.data, options.max_lateness, options.interval)
    warehouse = Warehouse(spark, options.warehouse)
    jobs = [STREAM_JOBS[name] for name in options.jobs if name in STREAM_JOBS]
    if tables.CRASHES_BY_PRECIPITATION.name in options.jobs:
        jobs.append(
            tables.build_crashes_by_precipitation_job(
                warehouse.weather.read(), warehouse
            )
        )
    run_to_completion(jobs, feeds, warehouse)
    for job in jobs:
        job.compact(warehouse)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    retained_df = compaction.compact_logs(
        fetch.response_logs(Warehouse(spark, options.warehouse), options.run_date)
    )
    retained_df.groupBy("source", "is_usable").agg(
        {"*": "count", "archived": "sum"}
    ).show()


def _parse_iso_date(text: str) -> str:
    return date.fromisoformat(text).isoformat()


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "name": dict(choices=get_named_queries(), metavar="NAME"),
        "jobs": dict(
            nargs="+", choices=[*STREAM_JOBS, tables.CRASHES_BY_PRECIPITATION.name]
        ),
        "--data": dict(
            required=True, help="folder of tables called NAME.parquet, or a warehouse"
        ),
        "--warehouse": dict(required=True, help="folder that the jobs write to"),
        "--database": dict(
            default="roadlens", help="catalog database for the tables and views"
        ),
        "--buckets": dict(
            type=int,
            help=f"hash buckets of sites in a new warehouse; default: {DEFAULT_BUCKETS}",
        ),
        "--run-date": dict(
            type=_parse_iso_date,
            default=date.today().isoformat(),
            help="YYYY-MM-DD; default: today",
        ),
        "--run-id": dict(help="repeat the id of a stopped run to resume it"),
        "--recorded": dict(
            action="store_true",
            help="use the response tables in --data instead of fetched ones",
        ),
        "--page": dict(
            type=int, default=DEFAULT_PAGE.number, help="page of each sensor's history"
        ),
        "--to-the-end": dict(
            action="store_true",
            help="also fetch all later pages, for merge to choose days from",
        ),
        "--by-window": dict(
            action="store_true",
            help="load the pages that cover the weather window, not --page",
        ),
        "--page-size": dict(type=int, default=DEFAULT_PAGE.size),
        "--output": dict(
            help="new folder to write the result to as Parquet, instead of printing it"
        ),
        "--show": dict(
            nargs="+",
            default=[],
            choices=views.VIEWS,
            metavar="VIEW",
            help="views to print",
        ),
        "--rows": dict(type=int, default=20, help="how many rows to print"),
        "--interval": dict(help='keep running, with a batch every "5 minutes" or so'),
        "--max-lateness": dict(
            help='bound the state by ignoring rows later than "14 days" or so'
        ),
    }
    storage_args = "--data --warehouse --database --buckets"
    pagination_args = "--run-date --page --page-size"
    commands = (
        ("list", None, "list the named queries", ""),
        ("query", _query, "run a named query", "name --data --output --rows"),
        (
            "run",
            _run,
            "fetch, refresh and publish under one run date",
            f"{storage_args} {pagination_args} --by-window",
        ),
        (
            "fetch",
            _fetch,
            "store what the web services answer",
            f"--data --warehouse {pagination_args} --to-the-end",
        ),
        (
            "refresh",
            _refresh,
            "replace the sites' rows",
            f"{storage_args} {pagination_args} --by-window --recorded --run-id",
        ),
        (
            "merge",
            _merge,
            "merge the responses into the tables, keeping history",
            f"{storage_args} --run-date --recorded",
        ),
        ("load", _load, "fill a warehouse from existing tables", storage_args),
        (
            "compact",
            _compact,
            "keep one fetched response per request and archive the rest",
            "--warehouse --run-date",
        ),
        (
            "repair",
            _repair,
            "clear unusable rows from the cache of crash dates",
            "--warehouse --database",
        ),
        (
            "publish",
            _publish,
            "publish the views without loading anything",
            "--warehouse --database --show --rows",
        ),
        (
            "stream",
            _stream,
            "keep tables current as files land",
            "jobs --data --warehouse --interval --max-lateness",
        ),
    )
    parser = argparse.ArgumentParser(
        prog="roadlens", description="Road crashes against daily weather and ozone."
    )
    subparsers = parser.add_subparsers(required=True)
    for name, handler, summary, arg_names in commands:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.action is None:
        for name, query in get_named_queries().items():
            print(f"{name:32} {query.purpose}")
    else:
        options.action(SparkSession.getActiveSession() or create_session(), options)
