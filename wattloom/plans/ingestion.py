"""Ingestion jobs that load raw readings, CSV files, pages and weather payloads into tables (see ``collected``)."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_KEY,
    GRID_DAY_KEY,
    MEASURES,
    SERIES_KEY,
    SERIES_DAY_KEY,
    WEATHER_FEATURES,
)
from wattloom.operators import checks, collection, summaries
from wattloom.operators.coverage import (
    summarize_coverage,
    collapse_date_runs,
    build_day_masks,
    merge_masks,
)
from wattloom.operators.keyed import keep_latest, union_by_name, upsert, with_new_ids
from wattloom.operators.readings import (
    get_latest_reports_by_series,
    get_latest_weather,
    normalize_reports,
    filter_known_zones,
)
from wattloom.plans import collected
from wattloom.plans.datasets import Datasets
from wattloom.plans.increments import readings_summary
from wattloom.session import cached, gather_results
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources import demand_files, demand_pages, weather_payloads
from wattloom.tuning import repartition_for_parsing

__all__ = [
    "current_readings",
    "current_weather",
    "read_demand_files",
    "upsert_demand_files",
    "parse_demand_pages",
    "screen_page_days",
    "parse_weather_payloads",
    "load_gap_ledger",
    "dates_to_probe",
    "collect_demand",
    "rebuild_gap_ledger",
    "collection_summary",
    "retry_missing_dates",
    "close_demand_gaps",
    "plan_weather_backfill",
    "collect_weather",
]

_BY_DAY_AND_ZONE = [*GRID_DAY_KEY, "zone_name"]


def current_readings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Clean and deduplicate the raw readings, keeping the latest report per configured zone and day."""
    return Datasets(spark, input_dir).readings


def current_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest stored weather report per grid and day."""
    return get_latest_weather(Datasets(spark, input_dir).inputs["weather_days"])


def _read_landed_files(data: Datasets, csv_dir: str | None) -> DataFrame:
    return (
        demand_files.read_csv_folder(data.spark, csv_dir)
        if csv_dir
        else data.inputs["demand_files"]
    )


def read_demand_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Parse landed CSV exports by header name into typed rows with their source file ID and line number.

    Exports are read from the ``demand_files`` table, or from the ``grid_id=<id>`` subdirectories of ``csv_dir``.
    Files that lack required columns are reported along with the missing column names.
    """
    data = Datasets(spark, input_dir, output_dir)
    files = _read_landed_files(data, csv_dir)
    data.store.report("rejected_demand_files", demand_files.rejected_files(files))
    return demand_files.parse_file_readings(files, data.zones)


def upsert_demand_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Upsert landed CSV exports into the current readings and publish ``merged_readings``.

    Duplicate keys resolve to the last line of the latest file. ``merge_action`` records the outcome per zone and day.
    """
    data = Datasets(spark, input_dir, output_dir)
    files = _read_landed_files(data, csv_dir)
    file_readings = demand_files.parse_file_readings(files, data.zones)
    merged = upsert(
        data.readings,
        keep_latest(file_readings, SERIES_DAY_KEY, "file_id", "line_no"),
        SERIES_DAY_KEY,
        MEASURES,
    )
    return gather_results(
        spark,
        partial(
            data.store.write, "merged_readings", merged, checks.readings_table_rules
        ),
        partial(
            data.store.report,
            "rejected_demand_files",
            demand_files.rejected_files(files),
        ),
    )[0]


def parse_demand_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each zone's demand and load shed from the tables of every fetched page."""
    data = Datasets(spark, input_dir)
    return demand_pages.parse_readings_by_position(
        repartition_for_parsing(
            demand_pages.filter_valid_date_pages(data.inputs["demand_pages"])
        ),
        data.zones,
    )


def screen_page_days(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each fetched day, accepting it only if its pages cover every zone once placeholders are excluded."""
    data = Datasets(spark, input_dir, settings=settings)
    pages = demand_pages.filter_valid_date_pages(data.inputs["demand_pages"])
    page_readings = demand_pages.parse_readings_by_position(
        repartition_for_parsing(pages), data.zones
    )
    return collection.classify_fetched_days(
        pages, page_readings, data.zones, settings.zone_floor_mw
    )


def parse_weather_payloads(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode fetched JSON weather payloads into one row per day, and report unusable payloads with the reason."""
    data = Datasets(spark, input_dir, output_dir)
    decoded = data.store.write(
        "decoded_payloads",
        weather_payloads.decode_payloads(data.inputs["weather_payloads"]),
    )
    data.store.report(
        "unusable_weather_payloads", weather_payloads.unusable_payloads(decoded)
    )
    return weather_payloads.payload_days(decoded)


def load_gap_ledger(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the ledger of missing days, normalizing date formats and deduplicating by grid and day."""
    return Datasets(spark, input_dir).ledger


def _stored_masks(data: Datasets) -> DataFrame:
    """Return observed-day masks (see ``build_observed_masks``) from the demand summary and any newly landed files."""
    if not data.notes("demand"):
        return collection.build_observed_masks(data.reports, data.zones)
    zones_changed = data.store.built_from("demand") != data.inputs.fingerprint(
        "grid_zones"
    )
    new_readings = data.inputs.read(
        "demand_readings",
        data.landing("demand_readings", "demand").new_files(zones_changed),
    )
    masks = build_day_masks(
        normalize_reports(new_readings).filter(collected.HAS_DEMAND), SERIES_KEY
    )
    masks = merge_masks(
        union_by_name(masks, summaries.known_masks(readings_summary(data))), SERIES_KEY
    )
    return filter_known_zones(masks, data.zones).drop("zone_name")


def _last_dates(masks: DataFrame) -> DataFrame:
    return masks.groupBy(*GRID_KEY).agg(F.max("last_date").alias("last_date"))


def dates_to_probe(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Plan the next fetch and publish it as ``dates_to_probe``. Grids with no stored data are reported instead."""
    data = Datasets(spark, input_dir, output_dir, settings)
    with cached(_last_dates(_stored_masks(data))) as last_dates:
        plan = collection.build_probe_plan(
            collection.get_open_days(last_dates, data.grids), data.ledger
        )
        write_plan = partial(data.store.write, "dates_to_probe", plan)
        return gather_results(
            spark, write_plan, partial(collected.report_empty_grids, data, last_dates)
        )[0]


def collect_demand(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add newly published days from fetched pages to the stored demand; ``is_new`` flags those from this run time.

    Only complete days after a grid's last stored date are ingested. Publishes ``demand``, ``demand_csv`` and
    ``gap_ledger``, and reports incomplete stored days and grids without stored rows.
    """
    data = Datasets(spark, input_dir, output_dir, settings)
    summary = collected.publish_demand(data)
    demand = data.store.read("demand").filter(collected.HAS_DEMAND)
    export_csv = partial(
        data.store.write_csv,
        "demand_csv",
        demand.select(*_BY_DAY_AND_ZONE, *MEASURES),
        _BY_DAY_AND_ZONE,
    )
    gather_results(spark, export_csv, partial(collected.publish_ledger, data, summary))
    is_new = (F.col("taken_from") == "page") & (F.col("landed_at") == settings.run_time)
    return demand.select(*SERIES_DAY_KEY, *MEASURES, is_new.alias("is_new"))


@contextmanager
def _collection_days(data: Datasets) -> Iterator[collection.CollectionDays]:
    """Yield the stored, probed, accepted and missing days of a collection run without merging any readings."""
    with cached(_stored_masks(data)) as stored_masks:
        last_dates = _last_dates(stored_masks)
        probed_days = collection.get_open_days(last_dates, data.grids)
        page_readings = collected.extract_page_readings(
            data, data.inputs["demand_pages"], last_dates
        )
        accepted_days = data.store.write(
            "accepted_days", collection.find_complete_days(page_readings, data.zones)
        )
        coverage = summarize_coverage(
            stored_masks.unionByName(build_day_masks(accepted_days, GRID_KEY)), GRID_KEY
        )
        yield collection.CollectionDays(
            stored_masks,
            probed_days,
            accepted_days,
            collection.gap_ledger(coverage, data.grids, data.ledger),
        )


def rebuild_gap_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the post-collection ``gap_ledger``, distinguishing historical gaps from days not yet published."""
    data = Datasets(spark, input_dir, output_dir, settings)
    with _collection_days(data) as days:
        return data.store.write_csv("gap_ledger", days.ledger, collection.LEDGER_KEY)


def collection_summary(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``collection_summary``: the days probed, found and still missing per grid in a collection run."""
    data = Datasets(spark, input_dir, output_dir, settings)
    with _collection_days(data) as days:
        return data.store.write(
            "collection_summary", collection.summarize_collection(days)
        )


def _retried_readings(data: Datasets, ledger: DataFrame) -> DataFrame:
    pages = demand_pages.filter_valid_date_pages(data.inputs["demand_pages"])
    retried_pages = pages.join(
        ledger.selectExpr(*GRID_KEY, "gap_date AS obs_date"), GRID_DAY_KEY, "left_semi"
    )
    return demand_pages.parse_readings_by_header(repartition_for_parsing(retried_pages))


def retry_missing_dates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Try to recover each ledger day from fetched pages, publish ``recovered_demand`` and return the retry outcomes.

    Recovered rows have the raw readings' columns. ``close_demand_gaps`` merges the valid ones into ``demand``.
    """
    data = Datasets(spark, input_dir, output_dir, settings)
    ledger = data.ledger
    retried_readings = with_new_ids(
        _retried_readings(data, ledger), SERIES_DAY_KEY, "reading_id"
    )
    recovered = data.store.write(
        "recovered_demand",
        retried_readings.withColumn("landed_at", F.lit(settings.run_time)),
    )
    return collection.summarize_retry_outcomes(ledger, recovered)


def _backfill_rows(data: Datasets, retried_readings: DataFrame) -> DataFrame:
    """Return one backfill row per zone and day, preferring valid retried days over CSV exports."""
    file_readings = demand_files.parse_file_readings(
        data.inputs["demand_files"], data.zones
    )
    exported = keep_latest(file_readings, SERIES_DAY_KEY, "file_id", "line_no").select(
        *SERIES_DAY_KEY, *MEASURES
    )
    recovered = collection.filter_to_recovered_days(
        retried_readings, data.zones, data.salts, data.settings.zone_floor_mw
    )
    candidates = union_by_name(
        collected.taken_from(exported, "export", data),
        collected.taken_from(recovered, "retry", data),
    )
    return keep_latest(candidates, SERIES_DAY_KEY, "taken_from != 'export'")


def close_demand_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill ``demand`` from CSV exports and retried pages, and remove the filled days from ``gap_ledger``.

    Exports override stored readings, and pages override both. A retried day is used only if it covers every zone and
    is not a placeholder. Only partitions with changed rows are written, so the next refresh recomputes only those.
    Returns each grid's days with their totals, and whether each is a gap or was just filled.
    """
    data = Datasets(spark, input_dir, output_dir, settings)
    tracked_gaps = data.ledger
    # For idempotency, gaps recorded only by this job are not retried until after the next collection run.
    gaps_to_retry = (
        data.landed_ledger
        if (data.notes("gap_ledger") or {}).get("after_backfill")
        else tracked_gaps
    )
    with cached(_retried_readings(data, gaps_to_retry)) as retried_readings:
        collected.update_demand(
            data,
            lambda _: cached(_backfill_rows(data, retried_readings)),
            is_backfill=True,
        )
    merged = data.store.read("demand")
    previous_masks = collection.build_observed_masks(
        get_latest_reports_by_series(data.reports, data.zones), data.zones
    )
    days = data.store.write(
        "demand_days", collection.day_inventory(merged, previous_masks, tracked_gaps)
    )
    gaps = days.filter("gap_status IS NOT NULL").selectExpr(
        *GRID_KEY, "obs_date AS gap_date", "gap_status"
    )
    metadata = {"after_backfill": True}
    data.store.write_csv(
        "gap_ledger",
        gaps,
        collection.LEDGER_KEY,
        check=checks.ledger_table_rules,
        notes=metadata,
    )
    return days


def plan_weather_backfill(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each grid's missing weather days into date ranges, each to be fetched from one feed."""
    data = Datasets(spark, input_dir, settings=settings)
    missing_days = collected.plan_weather_fetch(
        data, build_day_masks(data.inputs["weather_days"], GRID_KEY), data.demand_ends
    )
    date_ranges = collapse_date_runs(missing_days, [*GRID_KEY, "feed"])
    return date_ranges.select(*GRID_KEY, "start_date", "end_date", "day_count", "feed")


def collect_weather(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each grid's weather through its last demand date, and publish it as ``weather``.

    Stored days are never overwritten. Days unavailable from every feed stay missing and are reported, as are nulls.
    """
    data = Datasets(spark, input_dir, output_dir, settings)
    end_dates = data.demand_ends
    if data.notes("demand"):
        end_dates = union_by_name(
            end_dates,
            summaries.spans_of(readings_summary(data)).selectExpr(
                *GRID_KEY, "last_date AS target_end"
            ),
        )
        end_dates = end_dates.groupBy(*GRID_KEY).agg(
            F.max("target_end").alias("target_end")
        )
    with cached(end_dates):
        collected.publish_weather(data, end_dates)
        collected.report_weather(data, end_dates)
    return data.store.read("weather").select(
        *GRID_DAY_KEY, *WEATHER_FEATURES, "taken_from"
    )
