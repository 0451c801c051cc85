"""Tests for the command-line interface and settings parsing."""

import inspect
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.inputs import write_tables
from wattloom.cli import JOBS, main, parse_settings
from wattloom.settings import DEFAULTS


def test_job_uses_given_run_time_and_publishes_result(small_input, store, capsys):
    args = [
        "--input",
        small_input,
        "--output",
        store.root,
        "--run-time",
        "2026-09-26T01:00+00:00",
    ]
    assert main(["dates_to_probe", *args]) == 0
    assert store.read("results/dates_to_probe").count() == 2
    assert "26-09-2026" in capsys.readouterr().out


def test_validation_failure_exits_with_error(store, tmp_path, capsys):
    assert (
        main(
            [
                "build_total_target",
                "--input",
                write_tables(tmp_path / "empty", {}),
                "--output",
                store.root,
            ]
        )
        == 1
    )
    assert "empty_table" in capsys.readouterr().err


def test_overrides_are_cast_to_setting_type():
    parsed = parse_settings(
        ["alpha=2", "weekend=5,6", "train_end=2023-12-31", "forest.trees=7"],
        DEFAULTS.run_time,
    )
    forest = replace(DEFAULTS.forest, trees=7)
    assert parsed == replace(
        DEFAULTS, alpha=2.0, weekend=(5, 6), train_end=date(2023, 12, 31), forest=forest
    )


@pytest.mark.parametrize(
    "assignment",
    ["history_rows=366", "horizon_days=0", "alpha=0", "hue=red", "forest.hue=1"],
)
def test_rejects_invalid_settings(assignment):
    with pytest.raises(ValueError):
        parse_settings([assignment], DEFAULTS.run_time)


def test_run_time_requires_time_zone():
    with pytest.raises(ValueError, match="time zone"):
        parse_settings([], datetime(2026, 1, 1))


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if not inspect.getdoc(job) or f"`{name}`" not in readme
    ] == []
