"""Jobs that repair the readings into a daily panel and derive the training and inference tables from it."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wattloom.columns import (
    ANCHOR_LABEL,
    GRID_KEY,
    GRID_DAY_KEY,
    MEASURES,
    PANEL_COLUMNS,
    PANEL_FLAGS,
    SERIES_KEY,
    SERIES_DAY_KEY,
    TOTAL_ZONE,
    WEATHER_FEATURES,
)
from wattloom.operators import checks, features
from wattloom.operators.coverage import get_date_extent
from wattloom.operators.keyed import number_rows, union_by_name
from wattloom.operators.series import total_days
from wattloom.plans.collected import upsert_readings, get_landed_readings
from wattloom.plans.datasets import Datasets
from wattloom.plans.increments import sync_panel
from wattloom.session import (
    cached,
    gather_results,
    run_concurrently,
    session_for_writes,
)
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.files import digest
from wattloom.sources.rules import RuleSet
from wattloom.sources.store import Store

__all__ = [
    "preprocess_demand",
    "incremental_panel_repair",
    "export_panel_csv",
    "total_series",
    "build_total_target",
    "build_zone_target",
    "build_total_features",
    "build_zone_features",
    "build_inference_features",
    "bridge_training_set",
    "sparse_calendar_lags",
    "prepare_all_datasets",
]

logger = logging.getLogger(__name__)


def report_excluded_zones(data: Datasets, panel: DataFrame) -> None:
    """Report configured zones that are excluded from the panel because they have no demand data."""
    excluded_zones = data.zones.select(*SERIES_KEY).join(
        panel.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_anti"
    )
    data.store.report("zones_without_demand", excluded_zones)


def preprocess_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a complete daily panel from the raw readings, validate it and publish it as ``panel``.

    Known fixes are applied, missing days are added and demand is interpolated; three flags record these repairs.
    """
    data = Datasets(spark, input_dir, output_dir)
    panel = data.store.write("panel", data.repaired_panel(), checks.panel_table_rules)
    report_excluded_zones(data, panel)
    return panel.select(*PANEL_COLUMNS)


def incremental_panel_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh ``updated_panel`` with readings that landed since it was built, and return the changes.

    If no panel exists for the current zones and fixes, it is first built from the readings that landed before
    ``panel_built_at``. After that, only unprocessed files are read, and all are applied regardless of their
    timestamps. Only the days that their readings can affect are repaired again, only partitions with changed rows are
    written, and the result equals a full rebuild. The changed rows are published as ``panel_changes``; a second run
    finds none.
    """
    data = Datasets(spark, input_dir, output_dir, settings)
    fingerprint = digest(
        data.inputs.fingerprint("grid_zones", "known_fixes"), settings.panel_built_at
    )
    readings_table = data.parted("panel_readings", SERIES_DAY_KEY)
    sync = partial(
        sync_panel,
        name="updated_panel",
        source=readings_table.name,
        configuration=fingerprint,
        needs_demand=False,
    )
    needs_rebuild = any(
        data.store.built_from(name) != fingerprint
        for name in (readings_table.name, "updated_panel")
    )
    new_readings, consumed = data.landing("demand_readings", readings_table.name).take(
        afresh=needs_rebuild
    )
    if needs_rebuild:
        is_before_cutoff = (F.col("landed_at") < settings.panel_built_at).eqNullSafe(
            True
        )
        readings_table.replace(
            get_landed_readings(data, new_readings.filter(is_before_cutoff)),
            notes={"inputs": fingerprint},
        )
        sync(data)
        new_readings = new_readings.filter(~is_before_cutoff)
    if consumed:
        upsert_readings(
            readings_table,
            get_landed_readings(data, new_readings),
            checks.readings_table_rules,
            consumed,
        )
    data.in_step_order(partial(sync, changes="panel_changes"))
    return data.store.read("panel_changes")


def export_panel_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``panel_csv``, partitioned by grid and sorted by date and zone, and return the rows read back from it.

    A large grid spans several files whose names sort in row order. ``row_no`` is a row's position across these files.
    """
    data = Datasets(spark, input_dir, output_dir)
    with cached(data.panel().select(*PANEL_COLUMNS)) as panel:
        exported = data.store.write_csv(
            "panel_csv", panel, ["obs_date", "zone_name"], folder_per=GRID_KEY
        )
    with_position = exported.selectExpr(
        "*", "_metadata.file_name", "monotonically_increasing_id() AS line"
    )
    numbered = number_rows(with_position, GRID_KEY, "file_name", ["line"], "row_no")
    return numbered.select(*SERIES_DAY_KEY, "row_no", *MEASURES, *PANEL_FLAGS)


def total_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate each grid's zones into a daily total, with a count of imputed zones."""
    totals = total_days(Datasets(spark, input_dir, output_dir).panel())
    return totals.select(
        *GRID_DAY_KEY, *MEASURES, "zone_count", "imputed_rows", "is_real"
    )


def total_target(data: Datasets) -> DataFrame:
    """Build the rows of the ``total_target`` table."""
    targets = features.build_total_targets(data.total_days())
    return targets.select(
        *GRID_DAY_KEY, *MEASURES, "imputed_rows", ANCHOR_LABEL, "next_day_imputed_rows"
    )


def _zone_target(data: Datasets) -> DataFrame:
    targets = features.build_zone_targets(data.zone_days())
    return targets.select(
        *SERIES_DAY_KEY,
        *MEASURES,
        "is_imputed",
        "is_anomaly",
        ANCHOR_LABEL,
        "next_day_is_imputed",
    )


def build_total_target(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``total_target``: each daily grid total labelled with the next day's, unless either is fully imputed."""
    data = Datasets(spark, input_dir, output_dir)
    return data.store.write(
        "total_target", total_target(data), checks.total_target_table_rules
    )


def build_zone_target(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``zone_target``: each zone's days labelled with next-day demand, where both days are observed."""
    data = Datasets(spark, input_dir, output_dir)
    published = data.store.write(
        "zone_target", _zone_target(data), checks.zone_target_table_rules
    )
    data.store.report(
        "zone_target_rows", get_date_extent(published, SERIES_KEY), logging.INFO
    )
    return published


def _publish_features(
    data: Datasets, name: str, labelled: DataFrame, rules: RuleSet, *drop_columns: str
) -> DataFrame:
    """Publish the complete rows, counting those dropped for missing weather or history in the same pass."""
    drop_metrics = Observation()
    observed = labelled.observe(
        drop_metrics,
        F.expr("count_if(NOT is_complete) AS dropped_rows"),
        *(
            F.expr(f"count_if({column} IS NULL) AS missing_{column}")
            for column in WEATHER_FEATURES
        ),
    )
    published = data.store.write(
        name, features.training_rows(observed).drop(*drop_columns), rules, drop_metrics
    )
    logger.log(
        logging.WARNING if drop_metrics.get["dropped_rows"] else logging.INFO,
        "%s: %s",
        name,
        drop_metrics.get,
    )
    return published


def build_total_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``total_features``, the next-day training table for grid totals: 21 features and the label."""
    data = Datasets(spark, input_dir, output_dir, settings)
    return _publish_features(
        data,
        "total_features",
        data.labelled_totals(),
        checks.total_feature_table_rules,
        "zone_name",
    )


def build_zone_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``zone_features``, the next-day training table for zones: 21 features and the label."""
    data = Datasets(spark, input_dir, output_dir, settings)
    return _publish_features(
        data, "zone_features", data.labelled_zones(), checks.zone_feature_table_rules
    )


def report_inference_coverage(data: Datasets, inference_rows: DataFrame) -> None:
    """Report the latest observation and forecast dates in each series' inference rows."""
    latest_dates = inference_rows.groupBy(*SERIES_KEY).agg(
        *(F.max(name).alias(name) for name in ("obs_date", "forecast_date"))
    )
    data.store.report("latest_inference_rows", latest_dates, logging.INFO)


def build_inference_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``zone_inference`` and ``total_inference``: unlabelled feature rows, so the last day can be scored."""
    data = Datasets(spark, input_dir, output_dir, settings)
    with data.cached_panel(with_weather=True):
        tables = {
            "zone_inference": data.described_zones(),
            "total_inference": data.described_totals(),
        }
        writes = (
            partial(
                data.store.write,
                name,
                features.select_inference_rows(feature_rows),
                checks.inference_table_rules,
            )
            for name, feature_rows in tables.items()
        )
        published = union_by_name(*gather_results(spark, *writes))
    report_inference_coverage(data, published)
    return published


def bridge_training_set(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the autoregressive models' training rows for zones and totals: 17 features and the day's demand."""
    data = Datasets(spark, input_dir, output_dir, settings)
    levels = (data.zone_days(), data.total_days())
    return union_by_name(
        *(features.build_bridge_training_rows(days, data.calendars) for days in levels)
    )


def sparse_calendar_lags(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact calendar lags and trailing means on the current readings, without fixes or imputation."""
    return features.build_sparse_lag_features(Datasets(spark, input_dir).readings)


def _zone_rows(data: Datasets) -> DataFrame:
    """Materialize ``select_partly_labelled_rows`` for zones so training and inference share one window computation."""
    return data.store.write_if_stale(
        "partly_labelled_zones",
        data.feature_fingerprint,
        lambda: features.select_partly_labelled_rows(data.described_zones()),
    )


def _zone_features(data: Datasets) -> DataFrame:
    return _zone_rows(data).filter(f"{ANCHOR_LABEL} IS NOT NULL")


def _inference_features(data: Datasets) -> DataFrame:
    return union_by_name(
        _zone_rows(data).drop(ANCHOR_LABEL),
        features.select_inference_rows(data.described_totals()),
    )


# Tables derived from the panel, each mapped to its builder and validation rules.
_TARGET_TABLES = {
    "total_target": (total_target, checks.total_target_table_rules),
    "zone_target": (_zone_target, checks.zone_target_table_rules),
}
_FEATURE_TABLES = {
    "total_features": (
        lambda data: data.total_features().drop("zone_name"),
        checks.total_feature_table_rules,
    ),
    "zone_features": (_zone_features, checks.zone_feature_table_rules),
    "inference_features": (_inference_features, checks.inference_table_rules),
}


def prepare_all_datasets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the panel and its five derived tables, and return each series' coverage in all six.

    Tables whose inputs have not changed since they were published are skipped, so an interrupted run resumes where
    it stopped, and later jobs with the same output directory reuse these tables. If the panel fails validation,
    nothing else is built.
    """
    data = Datasets(session_for_writes(spark), input_dir, output_dir, settings)
    panel_fingerprint, feature_fingerprint = gather_results(
        spark, lambda: data.panel_fingerprint, lambda: data.feature_fingerprint
    )
    panel = data.store.write_if_stale(
        "panel", panel_fingerprint, data.repaired_panel, checks.panel_table_rules
    )
    data.continue_from(panel)
    writes = {
        name: partial(
            data.store.write_if_stale, name, fingerprint, partial(build, data), rules
        )
        for fingerprint, table_specs in (
            (feature_fingerprint, _FEATURE_TABLES),
            (panel_fingerprint, _TARGET_TABLES),
        )
        for name, (build, rules) in table_specs.items()
    }
    # Write sequentially to avoid holding all five tables' shuffle files at once. A failure does not stop the others.
    for future in [run_concurrently(spark, write)[0] for write in writes.values()]:
        future.result()
    store = Store(spark, data.store.root)
    tables = {name: store.read(name) for name in ("panel", *writes)}
    dataset_keys = union_by_name(
        *(
            table.selectExpr(
                f"'{name}' AS dataset",
                *(column for column in SERIES_DAY_KEY if column in table.columns),
            )
            for name, table in tables.items()
        )
    )
    return get_date_extent(
        dataset_keys.fillna(TOTAL_ZONE, ["zone_name"]), ["dataset", *SERIES_KEY]
    )
