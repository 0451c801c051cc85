"""Test that a backfill finds previously observed dates with a single shuffle of the readings."""

import pytest

from tests.support.shuffles import count_shuffles, without_broadcasts
from wattloom.operators import collection
from wattloom.plans import collected, ingestion


def test_finds_previously_observed_dates_in_one_shuffle(
    spark, small_input, store, monkeypatch
):
    session = without_broadcasts(spark)
    original_day_inventory = collection.day_inventory
    original_update_demand = collected.update_demand

    def stub_update_demand(datasets, *args, **kwargs):
        if datasets.spark is not session:
            return original_update_demand(datasets, *args, **kwargs)
        return datasets.store.write("demand", datasets.reports)

    def intercept_day_inventory(merged_df, previously_observed_df, tracked_df):
        if merged_df.sparkSession is not session:
            return original_day_inventory(merged_df, previously_observed_df, tracked_df)
        raise InterruptedError(count_shuffles("reading_id", previously_observed_df))

    monkeypatch.setattr(collected, "update_demand", stub_update_demand)
    monkeypatch.setattr(collection, "day_inventory", intercept_day_inventory)
    with pytest.raises(InterruptedError, match="^1$"):
        ingestion.close_demand_gaps(session, small_input, store.root)
