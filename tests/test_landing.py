"""Test that each landed file is ingested exactly once, regardless of timestamps or arrival order, and never reread."""

import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal, tuples
from tests.support.inputs import Inputs, append_input_file
from tests.support.odd_rows import EARLY_TIMESTAMP, day
from wattloom.plans.preparation import incremental_panel_repair
from wattloom.settings import DEFAULTS
from wattloom.sources.landing import LandingSource
from wattloom.sources.tables import InputFolder

LANDING_TABLES = ("demand_readings", "weather_days")
UNUSED_TABLES = {"demand_pages": [], "weather_payloads": [], "gap_ledger": []}


def _truncate_landed_files(folder):
    """Truncate the existing landed files, leaving them in place so their names are not reused."""
    for file in Path(folder).rglob("part-*.parquet"):
        file.write_bytes(b"")


@pytest.mark.scenario
def test_panel_ingests_files_timestamped_before_and_after_last_run(
    spark, small_input, store
):
    incremental_panel_repair(spark, small_input, store.root)
    initial_rows = Inputs(small_input).rows("demand_readings")
    timestamps = [
        EARLY_TIMESTAMP - timedelta(400),
        EARLY_TIMESTAMP + timedelta(hours=1),
        DEFAULTS.run_time + timedelta(9),
    ]
    late_rows = [
        {
            "reading_id": 2**62 + index,
            "grid_id": 1,
            "zone_name": "North",
            "obs_date": day(-300 * index),
        }
        | {"demand_mw": 1.0 + index, "landed_at": timestamp}
        for index, timestamp in enumerate(timestamps)
    ]
    expected = Inputs(small_input, demand_readings=initial_rows + late_rows).table(
        "preprocess_demand"
    )
    _truncate_landed_files(Path(small_input, "demand_readings.parquet"))
    for row in [*late_rows, late_rows[0] | {"reading_id": 1, "obs_date": day(-1)}]:
        append_input_file(small_input, "demand_readings", [row])
    assert tuples(
        incremental_panel_repair(spark, small_input, store.root), "demand_mw"
    ) == [(1.0,), (2.0,), (3.0,)]
    assert_rows_equal(store.read("updated_panel"), expected, ignore=["trend_days"])


def test_file_is_marked_consumed_only_after_publish(spark, store, tmp_path):
    def write_ledger_file(grid_id, file_name, entry_id):
        file = tmp_path / "in put" / "gap_ledger.csv" / f"grid_id={grid_id}" / file_name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(f"entry_id,gap_date\n{entry_id},2026-01-01\n")

    def ingest_batch(publish):
        batch_df, metadata = LandingSource(
            store, InputFolder(spark, tmp_path / "in put"), "gap_ledger", "merged"
        ).take()
        if publish:
            store.write("merged", batch_df, notes=metadata)
        return tuples(batch_df, "grid_id", "entry_id")

    write_ledger_file(1, "a [1] 100%.csv", 10)
    assert ingest_batch(publish=False) == ingest_batch(publish=True) == [(1, 10)]
    assert ingest_batch(publish=False) == []
    write_ledger_file(2, "b.csv", 20)
    assert ingest_batch(publish=True) == [(2, 20)]
    write_ledger_file(1, "a [1] 100%.csv", 1000)
    assert ingest_batch(publish=True) == [(1, 1000)]
