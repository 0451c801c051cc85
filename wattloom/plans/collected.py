"""Incremental ingestion of the ``demand``, ``weather`` and ``gap_ledger`` tables, which persist across runs.

Each table has the columns of the input table it extends, so it can also be used in place of that input. Each landed
file is read once, and only the affected partitions are rewritten. Any other historical information comes from the
tables' summaries. Rows that do not originate from a landed report get negative ids, which cannot collide with the ids
of later reports.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.columns import GRID_KEY, GRID_DAY_KEY, SERIES_DAY_KEY
from wattloom.operators import checks, collection, summaries, weather
from wattloom.operators.coverage import summarize_coverage, build_day_masks, merge_masks
from wattloom.operators.keyed import keep_latest, union_by_name, with_negative_ids
from wattloom.operators.readings import (
    get_grid_spans,
    get_latest_reports_by_series,
    get_latest_weather,
    normalize_reports,
    filter_known_zones,
    count_expected_zones,
)
from wattloom.plans.datasets import Datasets
from wattloom.plans.increments import readings_summary, weather_summary
from wattloom.session import cached, gather_results
from wattloom.sources import demand_pages, weather_payloads
from wattloom.sources.files import digest
from wattloom.sources.landing import LandingBatch
from wattloom.sources.parts import PartitionedTable
from wattloom.sources.rules import RuleSet
from wattloom.tuning import repartition_for_parsing

HAS_DEMAND = "demand_mw IS NOT NULL"

# Takes each grid's ``last_date`` and ``last_stored`` date and returns the fetched page rows eligible for ingestion.
PageSource = Callable[[DataFrame], DataFrame]

_PENDING_WEATHER_TABLE = "waiting_weather"
_PENDING_PAGE_ROWS_TABLE = "waiting_page_rows"
_CUTOFFS_TABLE = "page_cutoffs"


def _parse_dated_pages(data: Datasets, dated_pages: DataFrame) -> DataFrame:
    page_rows = demand_pages.parse_readings_by_position(
        repartition_for_parsing(dated_pages), data.zones
    )
    return collection.get_published_readings(page_rows, data.settings.zone_floor_mw)


def extract_page_readings(
    data: Datasets, pages: DataFrame, spans: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid page row per zone and day. If ``spans`` is given, parse only pages for its open days."""
    eligible_pages = demand_pages.filter_valid_date_pages(pages)
    if spans is not None:
        eligible_pages = eligible_pages.join(
            collection.get_open_days(spans, data.grids), GRID_DAY_KEY, "left_semi"
        )
    return _parse_dated_pages(data, eligible_pages)


def _days_have_reopened(data: Datasets, cutoffs: DataFrame, version: str) -> bool:
    """Return whether any grid's cutoff may have moved back since the given ``version`` of the cutoffs table."""
    if not data.store.manifest(_CUTOFFS_TABLE, version):
        return True
    previous_cutoffs = data.store.read(
        _CUTOFFS_TABLE, version=version
    ).withColumnRenamed("last_date", "obs_date")
    return not collection.filter_after_last_dates(previous_cutoffs, cutoffs).isEmpty()


def ingest_landed_page_readings(data: Datasets, spans: DataFrame) -> DataFrame:
    """Incrementally compute ``extract_page_readings`` for all landed pages, reading only the new files.

    Rows dated after their grid's ``last_date`` stay in ``waiting_page_rows`` until later pages complete the day, the
    date is reached, or the grid gets its first reading. All files are reprocessed only if the zones or the demand floor
    have changed, or if a revision has removed a grid's last day, since previously skipped pages may then be eligible.
    """
    store = data.store
    previous_notes = data.notes(_PENDING_PAGE_ROWS_TABLE) or {}
    cutoffs, zones_fingerprint = gather_results(
        data.spark,
        partial(store.write, _CUTOFFS_TABLE, spans.select(*GRID_KEY, "last_date")),
        partial(data.inputs.fingerprint, "grid_zones"),
    )
    fingerprint = digest(zones_fingerprint, data.settings.zone_floor_mw)
    valid_notes = previous_notes if previous_notes.get("inputs") == fingerprint else {}
    full_refresh = not valid_notes or _days_have_reopened(
        data, cutoffs, valid_notes[_CUTOFFS_TABLE]
    )
    pages, landing_notes = data.landing("demand_pages", _PENDING_PAGE_ROWS_TABLE).take(
        full_refresh
    )

    rows = _parse_dated_pages(
        data,
        collection.filter_after_last_dates(
            demand_pages.filter_valid_date_pages(pages), cutoffs
        ),
    )
    if valid_notes:
        still_pending = collection.filter_after_last_dates(
            store.read(_PENDING_PAGE_ROWS_TABLE), cutoffs
        )
        rows = keep_latest(
            union_by_name(rows, still_pending), SERIES_DAY_KEY, "page_id"
        )
    notes = {
        **valid_notes,
        "inputs": fingerprint,
        _CUTOFFS_TABLE: store.version(_CUTOFFS_TABLE),
        **landing_notes,
    }
    pending = store.write(_PENDING_PAGE_ROWS_TABLE, rows, notes=notes)
    return data.salts.join(
        pending,
        collection.get_open_days(cutoffs, data.grids).select(*GRID_DAY_KEY),
        GRID_DAY_KEY,
    )


def taken_from(rows: DataFrame, source: str, data: Datasets) -> DataFrame:
    """Add lineage columns to ``rows`` that record the ``source`` and the current run time."""
    return rows.withColumns(
        {"landed_at": F.lit(data.settings.run_time), "taken_from": F.lit(source)}
    )


@contextmanager
def accepted_readings(data: Datasets, page_readings: DataFrame) -> Iterator[DataFrame]:
    """Yield the complete days in ``page_readings`` as rows to add to ``demand``."""
    with cached(page_readings):
        yield taken_from(
            collection.filter_to_complete_days(page_readings, data.zones, data.salts),
            "page",
            data,
        )


def _normalize_landed_reports(raw_reports: DataFrame, condition: str) -> DataFrame:
    return (
        normalize_reports(raw_reports, "landed_at")
        .filter(condition)
        .selectExpr("*", "'stored' AS taken_from")
    )


def get_landed_readings(
    data: Datasets, raw_reports: DataFrame, condition: str = "true"
) -> DataFrame:
    """Return the latest report matching ``condition`` per zone and day, in the ``demand`` schema."""
    return get_latest_reports_by_series(
        _normalize_landed_reports(raw_reports, condition), data.zones
    )


def upsert_readings(
    table: PartitionedTable, landed: DataFrame, rules: RuleSet, notes: dict
) -> None:
    """Upsert the output of ``get_landed_readings`` into a readings table, reading only the affected partitions."""
    with cached(landed):
        table.upsert(
            collection.superseding(landed, table.read(table.parts_of(landed))),
            rules,
            notes,
        )


def update_demand(
    data: Datasets,
    offers: Callable[[DataFrame], AbstractContextManager[DataFrame]] | None,
    is_backfill: bool = False,
) -> DataFrame:
    """Upsert newly landed readings into ``demand``, then the rows ``offers`` yields for its spans. Return its summary.

    Reports with null demand are skipped, except when a backfill creates the table. If the zones have changed, all
    landed files are reprocessed, since they may contain rows for a previously unknown zone.
    """
    table = data.parted("demand", SERIES_DAY_KEY)
    rules = checks.demand_table_rules(data.zones)
    fingerprint = data.inputs.fingerprint("grid_zones")
    stored_fingerprint = data.store.built_from("demand")
    raw_reports, landing_notes = data.landing("demand_readings", "demand").take(
        afresh=stored_fingerprint != fingerprint
    )
    landed = get_landed_readings(
        data,
        raw_reports,
        "true" if is_backfill and not stored_fingerprint else HAS_DEMAND,
    )
    overwrite = partial(
        table.replace, rules=rules, notes={"inputs": fingerprint, **landing_notes}
    )

    if not stored_fingerprint and offers:
        spans = get_grid_spans(
            normalize_reports(raw_reports).filter(HAS_DEMAND), data.zones
        )
        with offers(spans.selectExpr("*", "last_date AS last_stored")) as candidates:
            rows_with_ids = with_negative_ids(
                candidates,
                SERIES_DAY_KEY,
                "reading_id",
                raw_reports.select("reading_id"),
            )
            if is_backfill:
                overwrite(
                    union_by_name(
                        landed.join(candidates, SERIES_DAY_KEY, "left_anti"),
                        rows_with_ids,
                    )
                )
            else:
                # Collected days follow the stored days, so they replace no reports and can share their shuffle and sort.
                reports = union_by_name(
                    _normalize_landed_reports(raw_reports, HAS_DEMAND), rows_with_ids
                )
                overwrite(
                    get_latest_reports_by_series(
                        reports, data.zones, part=table.layout.part_name()
                    )
                )
        return readings_summary(data)

    if not stored_fingerprint:
        overwrite(landed)
    elif stored_fingerprint != fingerprint:
        stored = filter_known_zones(table.read(), data.zones)
        with cached(collection.superseding(landed, stored)) as revised:
            overwrite(
                union_by_name(
                    stored.join(revised, SERIES_DAY_KEY, "left_anti"), revised
                )
            )
    elif landing_notes:
        upsert_readings(table, landed, rules, landing_notes)
    if offers:
        summary = readings_summary(data)
        with offers(summaries.spans_of(summary)) as candidates:
            updates = collection.superseding(
                candidates, table.read(table.parts_of(candidates))
            )
            min_ids = summary.select(F.array_min("cells.lowest_id"))
            table.upsert(
                with_negative_ids(updates, SERIES_DAY_KEY, "reading_id", min_ids), rules
            )
    return readings_summary(data)


def publish_demand(data: Datasets, page_source: PageSource | None = None) -> DataFrame:
    """Run ``update_demand`` with the complete days from ``page_source`` (default: ``ingest_landed_page_readings``)."""
    if page_source is None and data.inputs.has("demand_pages"):
        page_source = partial(ingest_landed_page_readings, data)
    return update_demand(
        data,
        page_source and (lambda spans: accepted_readings(data, page_source(spans))),
    )


def report_empty_grids(data: Datasets, stored: DataFrame) -> None:
    """Report the configured grids that have no rows in ``stored``."""
    empty_grids = data.grids.select(*GRID_KEY, "grid_name").join(
        stored.select(*GRID_KEY).distinct(), GRID_KEY, "left_anti"
    )
    data.store.report("grids_without_stored_demand", empty_grids)


def publish_ledger(data: Datasets, demand_summary: DataFrame) -> None:
    """Publish the ``gap_ledger`` for the collected demand, and report incomplete days and empty grids."""
    masks = summaries.known_masks(demand_summary)
    incomplete = (
        summaries.zones_found(masks)
        .join(count_expected_zones(data.zones), GRID_KEY)
        .filter("zones_found < zones_expected")
    )
    ledger = collection.gap_ledger(
        summarize_coverage(masks, GRID_KEY), data.grids, data.ledger
    )
    gather_results(
        data.spark,
        partial(
            data.store.write_csv,
            "gap_ledger",
            ledger,
            collection.LEDGER_KEY,
            check=checks.ledger_table_rules,
        ),
        partial(report_empty_grids, data, masks),
        partial(data.store.report, "incomplete_stored_days", incomplete),
    )


def plan_weather_fetch(
    data: Datasets, stored_masks: DataFrame, end_dates: DataFrame
) -> DataFrame:
    """Return the days up to ``end_dates`` that are missing from the masks, each with the feed to fetch it from."""
    ends_with_today = end_dates.join(data.grids.select(*GRID_KEY, "today"), GRID_KEY)
    settings = data.settings
    return weather.days_to_fetch(
        stored_masks,
        ends_with_today,
        settings.history_start,
        settings.archive_delay_days,
    )


def _load_weather_increment(
    data: Datasets, payloads: DataFrame | None, afresh: bool
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the new and pending weather reports and feed days, plus the notes that record the ingested files."""
    reports_landing, feed_landing = (
        data.landing(source, "weather")
        for source in ("weather_days", "weather_payloads")
    )
    report_batch, feed_batch = gather_results(
        data.spark,
        partial(reports_landing.take, afresh),
        lambda: (
            feed_landing.take(afresh)
            if payloads is None
            else LandingBatch(payloads, {feed_landing.record: None})
        ),
    )
    reports = report_batch.rows
    feed_days = weather_payloads.payload_days(
        weather_payloads.decode_payloads(feed_batch.rows)
    )
    previous_notes = data.notes("weather") or {}
    if _PENDING_WEATHER_TABLE in previous_notes and (
        payloads is None or previous_notes["run_time"] == str(data.settings.run_time)
    ):
        pending = data.store.read(
            _PENDING_WEATHER_TABLE, version=previous_notes[_PENDING_WEATHER_TABLE]
        )
        reports = reports.union(pending.filter("feed IS NULL").select(*reports.columns))
        feed_days = feed_days.union(
            pending.filter("feed IS NOT NULL").select(*feed_days.columns)
        )
    is_in_range = F.col("obs_date") >= data.settings.history_start
    return (
        reports.filter(is_in_range),
        feed_days.filter(is_in_range),
        report_batch.notes | feed_batch.notes,
    )


def _merge_weather(
    data: Datasets,
    cells: DataFrame,
    due_reports: DataFrame,
    filled: DataFrame,
    notes: dict,
) -> None:
    """Upsert reports and filled days into ``weather``, deleting fills from this run time that no longer apply."""
    table = data.parted("weather", GRID_DAY_KEY)
    history_start = data.settings.history_start
    affected_periods = cells.filter(
        f"filled != 0 OR first_date < date'{history_start}'"
    ).selectExpr(*GRID_KEY, "period AS obs_date")
    with cached(due_reports), cached(filled):
        stored = table.read(
            table.parts_of(union_by_name(affected_periods, due_reports, filled))
        )
        rows_to_recheck = stored.filter(
            (F.col("filled_at") == data.settings.run_time)
            | (F.col("obs_date") < history_start)
        )
        new_fills = filled.subtract(rows_to_recheck.select(*filled.columns))
        new_fills = with_negative_ids(
            new_fills, GRID_DAY_KEY, "weather_id", cells.select("lowest_id")
        )
        deletes = rows_to_recheck.join(filled, GRID_DAY_KEY, "left_anti")
        table.upsert(
            union_by_name(weather.superseding(due_reports, stored), new_fills),
            checks.weather_table_rules,
            notes,
            deletes,
        )


def publish_weather(
    data: Datasets, end_dates: DataFrame, payloads: DataFrame | None = None
) -> None:
    """Update ``weather`` through ``end_dates`` from newly landed reports and payloads.

    Reports after their grid's end date, and feed days that are not yet final, stay in ``waiting_weather``, so no file
    is read and no payload is parsed twice. A run with explicit ``payloads`` ignores pending rows from earlier run
    times.

    Days filled at the same run time are recomputed, because the feed chosen for a date range depends on how much of it
    is missing. This makes reruns idempotent.
    """
    table = data.parted("weather", GRID_DAY_KEY)
    run_time = data.settings.run_time
    fingerprint = str(data.settings.history_start)
    stored_fingerprint = data.store.built_from("weather")
    reports, feed_days, landing_notes = _load_weather_increment(
        data, payloads, afresh=stored_fingerprint != fingerprint
    )
    masks = build_day_masks(reports, GRID_KEY)
    if stored_fingerprint:
        cells = summaries.weather_cells_at(weather_summary(data), run_time)
        masks = masks.union(
            cells.withColumn("mask", F.expr("mask & ~filled")).select(*masks.columns)
        )

    due_reports, future_reports = map(
        get_latest_weather, weather.split_at_ends(reports, end_dates)
    )
    due_reports = due_reports.withColumn("taken_from", F.lit("stored"))
    with cached(merge_masks(masks, GRID_KEY)) as finalized_masks:
        pending = data.store.write(
            _PENDING_WEATHER_TABLE,
            union_by_name(
                future_reports, weather.open_offers(feed_days, finalized_masks)
            ),
        )
        notes = {
            "inputs": fingerprint,
            "run_time": str(run_time),
            _PENDING_WEATHER_TABLE: data.store.version(_PENDING_WEATHER_TABLE),
            **landing_notes,
        }
        filled = weather.fill_from_feeds(
            plan_weather_fetch(data, finalized_masks, end_dates),
            pending.filter("feed IS NOT NULL"),
        )
        filled = filled.withColumn("filled_at", F.lit(run_time))
        if stored_fingerprint:
            _merge_weather(data, cells, due_reports, filled, notes)
        else:
            rows = union_by_name(
                due_reports,
                with_negative_ids(
                    filled, GRID_DAY_KEY, "weather_id", reports.select("weather_id")
                ),
            )
            table.replace(rows, rules=checks.weather_table_rules, notes=notes)


def report_weather(data: Datasets, end_dates: DataFrame) -> None:
    """Report remaining gaps, stale end dates, null values and each grid's date range from the ``weather`` summary."""
    summary = weather_summary(data)
    cells = summaries.weather_cells_at(summary, data.settings.run_time)
    date_ranges = cells.groupBy(*GRID_KEY).agg(
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(bit_count(filled)) AS new_rows"),
    )
    null_counts = summaries.totals_of(
        summary, GRID_KEY, **{name: name for name in weather.NULL_COUNTS}
    )
    incomplete = weather.audit_days(
        cells, end_dates, data.settings.history_start
    ).filter("NOT passed")
    gather_results(
        data.spark,
        partial(data.store.report, "incomplete_weather", incomplete),
        partial(
            data.store.report,
            "null_weather_values",
            null_counts.filter(F.greatest(*weather.NULL_COUNTS) > 0),
        ),
        partial(data.store.report, "weather_extents", date_ranges, logging.INFO),
    )
