"""Jobs that profile demand and identify peaks and suspected source errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.columns import ANCHOR_LABEL, GRID_KEY, MEASURES
from wattloom.functions.dates import split_name
from wattloom.operators import profiles
from wattloom.plans.datasets import Datasets
from wattloom.plans.preparation import total_target
from wattloom.settings import DEFAULTS, Settings

__all__ = [
    "describe_total_demand",
    "split_profile",
    "approx_demand_quartiles",
    "peak_days",
    "peak_day_drill_down",
]


def describe_total_demand(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each grid's daily total demand, load shed and next-day label, with exact quartiles."""
    return profiles.describe_measures(
        total_target(Datasets(spark, input_dir, output_dir)),
        GRID_KEY,
        [*MEASURES, ANCHOR_LABEL],
    )


def split_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each grid's total demand statistics across the training, validation and test splits."""
    split = split_name(F.col("obs_date"), settings.train_end, settings.validation_end)
    return (
        total_target(Datasets(spark, input_dir, output_dir, settings))
        .groupBy(*GRID_KEY, split.alias("split_name"))
        .agg(
            F.count("*").alias("day_count"),
            F.avg("demand_mw").alias("mean_mw"),
            F.median("demand_mw").alias("median_mw"),
            F.min("demand_mw").alias("min_mw"),
            F.max("demand_mw").alias("max_mw"),
        )
    )


def approx_demand_quartiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile zone demand and load shed per grid and year, using approximate quartiles with at most 0.2% rank error."""
    readings_with_year = Datasets(spark, input_dir).readings.withColumn(
        "obs_year", F.year("obs_date")
    )
    return profiles.sketch_quartiles(
        readings_with_year, [*GRID_KEY, "obs_year"], MEASURES
    )


def peak_days(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank each grid's top days by total demand and by load shed."""
    return profiles.find_peak_days(
        total_target(Datasets(spark, input_dir, output_dir, settings)),
        settings.ranked_days,
    )


def peak_day_drill_down(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``peak_day_zones``: the zone rows for each grid's peak days and final week, to help spot source errors."""
    data = Datasets(spark, input_dir, output_dir, settings)
    with data.cached_panel():
        peaks = profiles.find_peak_days(total_target(data), settings.ranked_days)
        zone_rows = profiles.drill_down(
            data.panel(), peaks, settings.final_days, data.salts
        )
        return data.store.write("peak_day_zones", zone_rows)
