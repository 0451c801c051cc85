"""Tests for publishing, exporting and updating the panel and its derived tables."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import (
    assert_rows_equal,
    read_csv_rows,
    group_by_key,
    index_by_key,
    select_fields,
    tuples,
)
from tests.support.inputs import Inputs, append_input_file, write_tables
from tests.support.odd_rows import LATE_TIMESTAMP, day, build_small_grid
from wattloom.columns import MEASURES, PANEL_FLAGS, SERIES_KEY, SERIES_DAY_KEY
from wattloom.errors import MissingColumnsError, ValidationError
from wattloom.plans.datasets import Datasets
from wattloom.plans.preparation import (
    incremental_panel_repair,
    prepare_all_datasets,
    preprocess_demand,
    total_series,
)
from wattloom.settings import DEFAULTS


@pytest.mark.job("preprocess_demand")
def test_zones_without_demand_are_reported(run, inputs):
    excluded_zones = (
        index_by_key(inputs.rows("grid_zones"), *SERIES_KEY).keys()
        - index_by_key(run.rows, *SERIES_KEY).keys()
    )
    assert (
        excluded_zones
        and index_by_key(
            run.published("reports/zones_without_demand"), *SERIES_KEY
        ).keys()
        == excluded_zones
    )


@pytest.mark.job("build_zone_features")
def test_dropped_feature_rows_are_counted(run, inputs):
    notes = run.store.manifest("zone_features")["notes"]
    assert notes["dropped_rows"] == len(inputs.table("build_zone_target")) - len(
        run.table
    )
    assert 0 < notes["missing_rain_mm"] <= notes["dropped_rows"]


@pytest.mark.job("export_panel_csv")
def test_csv_export_is_sorted_per_grid_and_keeps_full_precision(run):
    for grid_id, rows in group_by_key(run.rows, "grid_id").items():
        records = read_csv_rows(Path(run.store.path("panel_csv"), f"grid_id={grid_id}"))
        written = [
            (record["obs_date"], record["zone_name"], float(record["demand_mw"]))
            for record in records
        ]
        assert written == sorted(
            (row["obs_date"].isoformat(), row["zone_name"], row["demand_mw"])
            for row in rows
        )


@pytest.mark.job("incremental_panel_repair")
def test_incremental_update_with_late_readings_matches_full_rebuild(run, inputs):
    initial_readings = [
        row
        for row in inputs.rows("demand_readings")
        if row["landed_at"] < DEFAULTS.panel_built_at
    ]
    old = index_by_key(
        Inputs(inputs.folder, demand_readings=initial_readings).rows(
            "preprocess_demand"
        ),
        *SERIES_DAY_KEY,
    )
    new = index_by_key(inputs.rows("preprocess_demand"), *SERIES_DAY_KEY)
    value_cols = [*MEASURES, *PANEL_FLAGS]
    expected = []
    for key, row in (old | new).items():
        kind = "added" if key not in old else "removed" if key not in new else "changed"
        if kind != "changed" or any(
            abs(old[key][name] - new[key][name]) > 1e-6 for name in value_cols
        ):
            change = {
                "change_kind": kind,
                "old_demand_mw": old.get(key, {}).get("demand_mw"),
            }
            expected.append(
                select_fields(row, *SERIES_DAY_KEY)
                | change
                | {name: new.get(key, {}).get(name) for name in value_cols}
            )
    assert {row["change_kind"] for row in expected} == {"added", "removed", "changed"}
    assert_rows_equal(run.table, expected)
    assert_rows_equal(
        run.store.read("updated_panel"),
        inputs.table("preprocess_demand"),
        ignore=["trend_days"],
    )


@pytest.mark.job("incremental_panel_repair")
def test_incremental_update_is_idempotent(spark, run, inputs):
    assert incremental_panel_repair(spark, inputs.folder, run.store.root).isEmpty()
    assert_rows_equal(
        run.store.read("updated_panel"),
        inputs.table("preprocess_demand"),
        ignore=["trend_days"],
    )


@pytest.mark.scenario
def test_incremental_update_ignores_other_panels_and_rebuilds_when_fixes_change(
    spark, small_input, store
):
    revision = {
        "reading_id": 2**62,
        "grid_id": 1,
        "zone_name": "North",
        "obs_date": day(0),
        "landed_at": LATE_TIMESTAMP,
    }
    append_input_file(small_input, "demand_readings", [revision | {"demand_mw": 1.0}])
    store.write("panel", spark.range(1))
    assert tuples(
        incremental_panel_repair(spark, small_input, store.root), "demand_mw"
    ) == [(1.0,)]
    assert store.read("consumed_files/panel_readings/demand_readings").count() == 2

    append_input_file(
        small_input,
        "known_fixes",
        [revision | {"obs_date": day(-300), "fix_kind": "demand", "demand_mw": 2.0}],
    )
    assert tuples(
        incremental_panel_repair(spark, small_input, store.root), "demand_mw"
    ) == [(1.0,)]
    assert_rows_equal(
        store.read("updated_panel"),
        Inputs(small_input).table("preprocess_demand"),
        ignore=["trend_days"],
    )


@pytest.mark.scenario
def test_revision_rewrites_only_the_affected_partition(spark, small_input, store):
    settings = replace(DEFAULTS, panel_built_at=DEFAULTS.run_time)
    revision = {
        "reading_id": 2**62,
        "grid_id": 1,
        "zone_name": "North",
        "obs_date": day(-100),
        "demand_mw": 1.0,
    }
    append_input_file(
        small_input,
        "demand_readings",
        [revision | {"landed_at": settings.panel_built_at}],
    )
    assert tuples(
        incremental_panel_repair(spark, small_input, store.root, settings), "demand_mw"
    ) == [(1.0,)]
    initial, updated = (
        store.manifest("updated_panel", version)["folders"]
        for version in ("v00000001", None)
    )
    assert {partition for partition, _ in initial.items() ^ updated.items()} == {
        "0_2026-06-01"
    }
    assert_rows_equal(
        store.read("updated_panel"),
        Inputs(small_input).table("preprocess_demand"),
        ignore=["trend_days"],
    )


@pytest.mark.job("check_panel")
def test_repaired_panel_has_no_violations(run):
    assert {row["rule"] for row in run.rows} >= {
        "repeated_key",
        "incomplete_grid",
        "null_demand_mw",
        "bad_is_imputed",
    }
    assert not any(row["violations"] for row in run.rows)


def test_error_lists_missing_input_columns(spark, small_input, store):
    file = Path(small_input, "demand_readings.parquet", "part-0.parquet")
    pq.write_table(pq.read_table(file).drop_columns(["demand_mw", "obs_date"]), file)
    with pytest.raises(MissingColumnsError, match="obs_date, demand_mw"):
        preprocess_demand(spark, small_input, store.root)


def test_preparation_rebuilds_only_incomplete_or_stale_tables(
    spark, small_input, store
):
    table_names = [
        "panel",
        "total_target",
        "zone_target",
        "total_features",
        "zone_features",
        "inference_features",
    ]

    def prepare():
        summary = prepare_all_datasets(spark, small_input, store.root).toArrow()
        return summary, [
            int(store.manifest(name)["version"][1:]) for name in table_names
        ]

    baseline, _ = prepare()
    # Simulate a run that stopped after writing this table's files but before publishing them.
    Path(store.path("zone_target"), "_manifest.json").unlink()
    resumed, versions = prepare()
    assert_rows_equal(resumed, baseline)
    assert versions == [1, 1, 2, 1, 1, 1]

    append_input_file(
        small_input, "holiday_dates", [{"calendar_id": 1, "holiday_date": day(-3)}]
    )
    assert prepare()[1] == [1, 1, 2, 2, 2, 2]


def test_panel_validation_failure_stops_downstream_stages(spark, store, tmp_path):
    tables = build_small_grid()
    tables["grid_zones"] *= 2
    with pytest.raises(ValidationError, match="panel was not published.*repeated_key"):
        prepare_all_datasets(
            spark, write_tables(tmp_path / "input", tables), store.root
        )
    assert not list(Path(store.root).glob("*/*/_manifest.json"))


def test_zone_training_and_inference_features_are_computed_in_one_pass(
    spark, small_input, store, monkeypatch
):
    calls = []
    original_method = Datasets.described_zones

    def record_call(datasets):
        calls.append(datasets._output_dir)
        return original_method(datasets)

    monkeypatch.setattr(Datasets, "described_zones", record_call)
    prepare_all_datasets(spark, small_input, store.root)
    assert calls.count(store.root) == 1
    assert_rows_equal(
        store.read("zone_features"),
        Datasets(spark, small_input).zone_features(),
        tolerance=0,
    )
