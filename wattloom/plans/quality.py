"""Data quality jobs that audit the raw tables and summarize the repairs applied to them."""

from pyspark.sql import DataFrame, SparkSession

from wattloom.columns import GRID_KEY, GRID_DAY_KEY
from wattloom.operators import audits, checks, repair
from wattloom.operators.weather import audit_weather
from wattloom.plans.datasets import Datasets
from wattloom.session import cached
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.demand_files import audit_files
from wattloom.sources.weather_payloads import audit_payloads, decode_payloads

__all__ = [
    "check_raw_demand",
    "check_weather",
    "check_panel",
    "check_missing_dates",
    "demand_gap_runs",
    "approx_landing_coverage",
    "audit_demand_files",
    "audit_weather_payloads",
    "audit_known_fixes",
    "imputation_summary",
    "training_row_funnel",
]


def check_raw_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each grid's raw readings for missing dates, unknown zones, duplicate keys and days that lack a zone."""
    data = Datasets(spark, input_dir)
    return audits.audit_raw_demand(data.inputs["demand_readings"], data.zones)


def check_weather(
    spark: SparkSession, input_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each grid's stored weather for missing days, duplicates and staleness, and count its null values."""
    data = Datasets(spark, input_dir, settings=settings)
    return audit_weather(
        data.inputs["weather_days"],
        data.weather,
        data.demand_ends,
        settings.history_start,
    )


def check_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the panel's validation rules and publish ``panel_violations``, without replacing the published panel."""
    data = Datasets(spark, input_dir, output_dir)
    with cached(data.panel()) as panel:
        return data.store.write("panel_violations", checks.panel_table_rules(panel))


def check_missing_dates(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``missing_dates`` as CSV: the expected dates with no demand rows, in the page request date format."""
    data = Datasets(spark, input_dir, output_dir, settings)
    raw_readings = data.inputs["demand_readings"]
    missing_dates = audits.find_missing_dates(
        raw_readings, data.inputs["grids"], settings.history_start, settings.history_end
    )
    return data.store.write_csv(
        "missing_dates", missing_dates.drop("obs_date"), GRID_DAY_KEY
    )


def demand_gap_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each zone's reporting outages: consecutive days without a reading while its grid was reporting."""
    data = Datasets(spark, input_dir)
    return audits.find_zone_outages(data.reports, data.zones, data.salts)


def approx_landing_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the distinct days and zone-days in each grid's raw readings before deduplication.

    Approximate counts would suffice, but day bitmasks are cheaper than a cardinality sketch and are also exact.
    """
    coverage = audits.summarize_landing_coverage(
        Datasets(spark, input_dir).inputs["demand_readings"]
    )
    return coverage.selectExpr(
        *GRID_KEY,
        "row_count AS raw_rows",
        "first_date",
        "last_date",
        "day_count AS approx_dates",
        "zone_day_count AS approx_zone_days",
    )


def audit_demand_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check each landed CSV export for the required columns, and count the lines that parsing would drop."""
    data = Datasets(spark, input_dir)
    return audit_files(data.inputs["demand_files"], data.zones)


def audit_weather_payloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each fetched weather payload's date coverage, or why it is unusable."""
    return audit_payloads(
        decode_payloads(Datasets(spark, input_dir).inputs["weather_payloads"])
    )


def audit_known_fixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each manual fix's effect on the readings, or why it cannot be applied."""
    data = Datasets(spark, input_dir)
    return repair.summarize_fix_outcomes(data.readings, data.inputs["known_fixes"])


def imputation_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report per grid how much of the panel is observed, and how much was imputed or corrected."""
    data = Datasets(spark, input_dir, output_dir)
    return audits.summarize_imputation(data.panel(), data.zones)


def training_row_funnel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Break down each zone's panel rows by reason for exclusion from training, or by assigned split."""
    days = Datasets(spark, input_dir, output_dir, settings).zone_days(with_weather=True)
    return audits.summarize_training_funnel(
        days, settings.train_end, settings.validation_end
    )
