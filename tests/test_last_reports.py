"""Test that deduplicating readings and weather shares the shuffle and sort that the next step already requires."""

from tests.support.compare import assert_rows_equal
from tests.support.shuffles import count_shuffles, without_broadcasts
from wattloom.columns import GRID_DAY_KEY, SERIES_DAY_KEY, WEATHER_FEATURES
from wattloom.operators.keyed import keep_latest, keep_latest_by_sorting
from wattloom.operators.salting import GridSalts
from wattloom.plans.datasets import Datasets


def test_sort_based_deduplication_matches_aggregation(spark):
    rows = [
        (1, 1, 2, None),
        (1, 1, 1, 5.0),
        (1, 2, 3, 6.0),
        (1, 2, 3, 6.0),
        (1, 2, None, 7.0),
        (None, 2, None, 8.0),
    ]
    reports_df = spark.createDataFrame(
        rows, "series int, day int, id int, value double"
    )
    latest_df = keep_latest_by_sorting(reports_df, ["series"], "day", "id")
    assert sorted(latest_df.collect(), key=str) == sorted(
        keep_latest(reports_df, ["series", "day"], "id").collect(), key=str
    )


def test_salted_grid_weather_is_shuffled_once_before_merging_with_readings(
    spark, small_input
):
    datasets = Datasets(without_broadcasts(spark), small_input)
    datasets.salts = GridSalts({datasets.zones.first().grid_id: 3})
    panel_df = datasets.panel(with_weather=True)
    assert count_shuffles("rain_mm", panel_df) == 2
    assert "max_by" not in panel_df._jdf.queryExecution().executedPlan().toString()
    expected_df = datasets.readings.join(datasets.weather, GRID_DAY_KEY, "left").select(
        *SERIES_DAY_KEY, *WEATHER_FEATURES
    )
    assert_rows_equal(
        panel_df.filter("is_imputed = 0").select(*expected_df.columns),
        expected_df,
        tolerance=0,
    )
