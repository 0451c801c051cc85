"""Descriptive statistics and peak values for exploratory data analysis."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import GRID_KEY, GRID_DAY_KEY, MEASURES, SERIES_DAY_KEY
from wattloom.operators.coverage import get_date_extent, explode_date_range
from wattloom.operators.keyed import top_n_per_key
from wattloom.operators.salting import GridSalts

_QUARTILES = {"p25_mw": 0.25, "p50_mw": 0.5, "p75_mw": 0.75}

# Approximate quantiles have a relative rank error of at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 500


def _aggregate_per_measure(
    df: DataFrame,
    key_cols: Sequence[str],
    measures: Sequence[str],
    build_stats: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Compute one row of statistics per key and measure, skipping all-null measures. Aggregates before unpivoting."""
    summaries = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            *(stat.alias(name) for name, stat in build_stats(measure).items()),
        )
        for measure in measures
    ]
    aggregated = df.groupBy(*key_cols).agg(F.array(*summaries).alias("summaries"))
    return aggregated.select(*key_cols, F.inline("summaries")).filter("value_count > 0")


def _quartile_columns(quartiles: Column) -> dict[str, Column]:
    return {name: quartiles[position] for position, name in enumerate(_QUARTILES)}


def describe_measures(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact quartiles per key and measure.

    Exact quartiles hold a key's distinct values in memory, so ``key_cols`` should identify a single series.
    """

    def build_stats(measure: str) -> dict[str, Column]:
        return {
            "mean_mw": F.avg(measure),
            "std_mw": F.stddev_samp(measure),
            "min_mw": F.min(measure),
            **_quartile_columns(F.percentile(measure, list(_QUARTILES.values()))),
            "max_mw": F.max(measure),
        }

    return _aggregate_per_measure(df, key_cols, measures, build_stats)


def sketch_quartiles(
    df: DataFrame, key_cols: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Compute the count, min, max and approximate quartiles per key and measure, using bounded-size mergeable sketches."""

    def build_stats(measure: str) -> dict[str, Column]:
        quartiles = F.percentile_approx(
            measure, list(_QUARTILES.values()), _SKETCH_ACCURACY
        )
        return {
            "min_mw": F.min(measure),
            "max_mw": F.max(measure),
            **_quartile_columns(quartiles),
        }

    return _aggregate_per_measure(df, key_cols, measures, build_stats)


def get_top_days(
    df: DataFrame, key_cols: Sequence[str], value_col: str, n: int
) -> DataFrame:
    """Return the top ``n`` days per key by ``value_col`` rounded to six decimals. Ties go to the earlier date."""
    return top_n_per_key(df, key_cols, [F.round(value_col, 6).desc(), "obs_date"], n)


def find_peak_days(totals: DataFrame, n: int) -> DataFrame:
    """Return each grid's top ``n`` days by demand and top ``n`` days by load shed."""
    map_args = ", ".join(f"'{name}', {name}" for name in MEASURES)
    unpivoted = totals.selectExpr("*", f"explode(map({map_args})) AS (measure, value)")
    ranked = get_top_days(unpivoted, [*GRID_KEY, "measure"], "value", n)
    return ranked.selectExpr(
        *GRID_KEY, "measure", "place AS peak_rank", "obs_date", *MEASURES
    )


def drill_down(
    panel: DataFrame, peak_days: DataFrame, last_n_days: int, salts: GridSalts
) -> DataFrame:
    """Return the zone-level rows for ``peak_days`` and for each grid's ``last_n_days``."""
    recent_days = explode_date_range(
        get_date_extent(panel, GRID_KEY),
        F.date_sub("last_date", last_n_days - 1),
        "last_date",
    )
    selected_days = (
        peak_days.selectExpr(*GRID_DAY_KEY, "true AS is_peak")
        .union(recent_days.selectExpr(*GRID_DAY_KEY, "false AS is_peak"))
        .groupBy(*GRID_DAY_KEY)
        .agg(
            F.expr("bool_or(is_peak) AS is_peak_day"),
            F.expr("bool_or(NOT is_peak) AS is_final_week"),
        )
    )
    zone_rows = salts.join(panel, selected_days, GRID_DAY_KEY)
    return zone_rows.select(
        *SERIES_DAY_KEY, *MEASURES, "is_imputed", "is_peak_day", "is_final_week"
    )
