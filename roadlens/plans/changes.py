"""Change detection that compares API responses with their requests, the stored data and each other."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    is_variant_null,
    lag,
    lead,
    lit,
    posexplode_outer,
    row_number,
    schema_of_variant,
    struct,
    when,
)

from roadlens.analytics.facts import aggregate_site_days
from roadlens.functions import bands
from roadlens.functions.dates import case_date, case_years, two_digits
from roadlens.functions.payloads import read_integer
from roadlens.operators.joins import prevent_broadcast, semi_join
from roadlens.operators.rows import all_not_null, last_per_key
from roadlens.schemas import CASE_KEY, CASE_YEAR_KEY, SITE_DAY_KEY, WEATHER_MEASURES
from roadlens.session import materialize
from roadlens.sources import case_details, crash_lists, weather
from roadlens.sources.responses import (
    FETCH_ORDER,
    deduplicate_usable,
    select_latest_and_rejected,
    filter_usable,
)

CRASH_KEY = ["site_id", "year", "state_case"]
TRACKED_COLUMNS = ["fatals", "vehicles"]
_KEY_AND_TRACKED_COLUMNS = ["state_case", "year", *TRACKED_COLUMNS]


def extract_requested_records(responses: DataFrame) -> DataFrame:
    """Return the records in each usable response that match its requested state, county and year range."""
    columns = [*_KEY_AND_TRACKED_COLUMNS, "state_number", "county_number"]
    request_columns = [
        "response_id",
        "state_code",
        "county_code",
        "from_year",
        "to_year",
    ]
    usable_responses = deduplicate_usable(crash_lists.decode(responses, columns))
    return (
        crash_lists.parse_records(usable_responses, *request_columns, columns=columns)
        .filter(
            "state_number = state_code AND county_number = county_code AND year BETWEEN from_year AND to_year"
        )
        .select("response_id", "site_id", *_KEY_AND_TRACKED_COLUMNS)
    )


def build_change_feed(
    crashes: DataFrame, responses: DataFrame, run_date: str
) -> DataFrame:
    """Return the crashes in the run's case years that the API ``added``, ``removed`` or ``revised``.

    Only sites with a complete crash list are compared. Stored and fetched rows are unioned and compared in a
    single aggregation, which also reduces duplicates to their maximum values before the shuffle.
    """
    decoded = materialize(
        select_latest_and_rejected(
            crash_lists.decode(responses, _KEY_AND_TRACKED_COLUMNS), crash_lists.REQUEST
        )
    )
    old_df = crashes.select(
        "site_id", *_KEY_AND_TRACKED_COLUMNS, lit("old").alias("side")
    )
    new_df = crash_lists.parse_records(
        filter_usable(decoded), columns=_KEY_AND_TRACKED_COLUMNS
    ).withColumn("side", lit("new"))
    value_aggs = {
        f"{side}_{column}": F.max(when(col("side") == side, col(column)))
        for column in TRACKED_COLUMNS
        for side in ("old", "new")
    }
    compared = (
        old_df.unionByName(new_df)
        .filter(
            col("state_case").isNotNull()
            & col("year").between(*case_years(lit(run_date)))
        )
        .groupBy(*CRASH_KEY)
        .agg(
            bool_or(col("side") == "old").alias("was_stored"),
            bool_or(col("side") == "new").alias("is_listed"),
            *(expr.alias(name) for name, expr in value_aggs.items()),
        )
    )
    unchanged = F.expr(
        " AND ".join(f"old_{column} <=> new_{column}" for column in TRACKED_COLUMNS)
    )
    change_type = (
        when(~col("was_stored"), "added")
        .when(~col("is_listed"), "removed")
        .when(~unchanged, "revised")
    )
    changes = compared.select(
        *CRASH_KEY, change_type.alias("change"), *value_aggs
    ).filter(col("change").isNotNull())
    return semi_join(changes, crash_lists.get_complete_sites(decoded), ["site_id"])


def build_version_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a crash's reported fatality and vehicle counts.

    Duplicate records and responses are aggregated into one observation before the window is applied, so each
    window partition holds one small row per fetch that listed the crash.
    """
    usable_responses = filter_usable(
        crash_lists.decode(responses, _KEY_AND_TRACKED_COLUMNS)
    )
    observations = (
        crash_lists.parse_records(
            usable_responses, *FETCH_ORDER, columns=_KEY_AND_TRACKED_COLUMNS
        )
        .filter(all_not_null(CRASH_KEY))
        .groupBy(*CRASH_KEY, *FETCH_ORDER)
        .agg(*(F.max(column).alias(column) for column in TRACKED_COLUMNS))
    )
    window = Window.partitionBy(*CRASH_KEY).orderBy(*FETCH_ORDER)
    tracked = struct(*TRACKED_COLUMNS)
    versions = observations.withColumn(
        "starts", ~tracked.eqNullSafe(lag(tracked).over(window))
    ).filter("starts")
    return versions.select(
        *CRASH_KEY,
        row_number().over(window).cast("bigint").alias("version"),
        *TRACKED_COLUMNS,
        col("fetched_at").alias("valid_from"),
        lead("fetched_at").over(window).alias("valid_to"),
    )


def summarize_weather_revisions(stored: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize, per site, how many stored days the latest response covers and revises, and by how much.

    Append loads keep existing values, so this shows the revisions they would miss. ``rebucketed_days`` counts
    the days that would move to a different bucket in the precipitation report.
    """

    def pack_daily_values(df: DataFrame, name: str) -> DataFrame:
        values = struct(
            *WEATHER_MEASURES,
            bands.PRECIPITATION_BUCKETS.of("precip_sum").alias("bucket"),
        )
        return aggregate_site_days(df).select(*SITE_DAY_KEY, values.alias(name))

    return (
        pack_daily_values(stored, "stored")
        .join(
            prevent_broadcast(
                pack_daily_values(weather.latest_days(responses), "fetched")
            ),
            SITE_DAY_KEY,
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("shared_days"),
            F.expr("count_if(stored IS DISTINCT FROM fetched)").alias("revised_days"),
            F.expr("count_if(stored.bucket IS DISTINCT FROM fetched.bucket)").alias(
                "rebucketed_days"
            ),
            F.expr("max(abs(fetched.precip_sum - stored.precip_sum))").alias(
                "max_precip_change"
            ),
        )
    )


def find_stale_cached_dates(cache: DataFrame, detail_responses: DataFrame) -> DataFrame:
    """Return the cached dates that differ from the latest successful lookup for the same case and year.

    The cache is never refreshed, so later upstream date corrections are visible only here.
    Months and days are compared numerically. Cached rows without a parseable date are ignored.
    """
    case_dates = case_details.extract_case_dates(case_details.decode(detail_responses))
    latest = last_per_key(case_dates, case_details.REQUEST, FETCH_ORDER)
    fetched = latest.select(
        *CASE_KEY,
        col("case_year").alias("year"),
        case_date().alias("answered_date"),
        "response_id",
    )
    cached = (
        cache.withColumn("cached_date", case_date())
        .withColumns(
            {part: two_digits(read_integer(col(part))) for part in ("month", "day")}
        )
        .select(*CASE_YEAR_KEY, "cached_date", case_date().alias("padded_date"))
        .distinct()
    )
    return (
        cached.join(fetched, CASE_YEAR_KEY)
        .filter("padded_date <> answered_date")
        .drop("padded_date")
    )


def profile_schema_drift(responses: DataFrame) -> DataFrame:
    """Count how often each observed record field is present, missing, null or a string.

    A response ingested twice has exactly twice the counts, so the small per-response counts are divided by the
    number of copies. This avoids shuffling the response bodies to deduplicate them.
    """
    records = crash_lists.explode_records(
        filter_usable(crash_lists.decode_as(responses, "map<string, variant>"))
    )
    fields = records.select(
        "response_id", posexplode_outer("record").alias("place", "field_name", "value")
    )
    counts = {
        "records": count_if(coalesce("place", lit(0)) == 0),
        "present_count": count("field_name"),
        "null_count": count_if(is_variant_null("value")),
        "text_count": count_if(schema_of_variant("value") == "STRING"),
    }
    per_response = fields.groupBy("response_id", "field_name").agg(
        *(expr.alias(name) for name, expr in counts.items())
    )
    copy_counts = responses.groupBy("response_id").agg(count("*").alias("copies"))
    per_field = materialize(
        per_response.join(copy_counts, "response_id")
        .groupBy("field_name")
        .agg(*(F.expr(f"sum({name} div copies)").alias(name) for name in counts))
    )
    total_records = per_field.agg(coalesce(F.sum("records"), lit(0))).first()[0]
    return per_field.filter(col("field_name").isNotNull()).select(
        "field_name",
        col("field_name")
        .isin([field for field, _ in crash_lists.RECORD_FIELDS.values()])
        .alias("expected"),
        "present_count",
        (total_records - col("present_count")).alias("missing_count"),
        "null_count",
        "text_count",
    )
