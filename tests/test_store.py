"""Tests for typed input reads and atomic table publishing."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_rows_equal, read_csv_rows, tuples
from wattloom.errors import ValidationError
from wattloom.operators.checks import keyed_table_rules
from wattloom.plans.ingestion import current_readings
from wattloom.session import gather_results, get_checkpoint_dir
from wattloom.sources.files import HadoopFileSystem
from wattloom.sources.gap_ledger import get_latest_entries
from wattloom.sources.parts import PartitionLayout, Part, PartitionedTable
from wattloom.sources.store import Store
from wattloom.sources.tables import InputFolder


def test_table_can_be_overwritten_by_a_query_that_reads_it(spark, store):
    original_df = store.write("numbers", spark.range(2))
    store.write("numbers", original_df.union(spark.range(5, 6)))
    assert tuples(store.read("numbers"), "id") == [(0,), (1,), (5,)]
    assert original_df.count() == 2


def test_failed_write_or_validation_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.write(
            "numbers",
            spark.range(100).selectExpr(
                "if(id < 99, id, raise_error('stopped')) AS id"
            ),
        )
    with pytest.raises(ValidationError, match=r"repeated_key \(3\)"):
        store.write(
            "numbers", spark.range(4).selectExpr("0 AS id"), keyed_table_rules(["id"])
        )
    assert store.read("numbers").count() == 2
    assert store.write("numbers", spark.range(3)).count() == 3


def test_invalid_values_are_counted_during_write(spark, store):
    rules = keyed_table_rules(
        ["grid_id", "obs_date"], ["value"], {"negative": "value < 0"}
    )
    df = spark.range(6).selectExpr(
        "id AS grid_id", "date'2026-01-01' AS obs_date", "nullif(id - 2, 3) AS value"
    )
    partitioned_table = PartitionedTable(
        store, "days", ["grid_id", "obs_date"], PartitionLayout(2, 2026)
    )
    with pytest.raises(ValidationError, match=r": negative \(2\), null_value \(1\)$"):
        store.write("days", df, rules)
    with pytest.raises(ValidationError, match=r": negative \(2\), null_value \(1\)$"):
        partitioned_table.replace(df, rules=rules)
    assert store.manifest("days") is None
    assert partitioned_table.replace(df.filter("value > 9"), rules=rules).isEmpty()

    observed_df, check = rules.watch(df)
    assert_rows_equal(
        check(store.write("unchecked", observed_df).drop("value")), rules(df)
    )


def test_unpublished_table_cannot_be_read(store):
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_csv_round_trips_and_second_export_overwrites_first(spark, store):
    names = [
        'say "hi", twice',
        "back\\slash",
        "two\nlines",
        " padded ",
        "#1",
        "Зорвель",
        "",
        None,
    ]
    rows = [(index % 2, name, 0.1 + index / 3) for index, name in enumerate(names)]
    df = spark.createDataFrame(rows, "part long, name string, value double")
    assert_rows_equal(
        store.write_csv("export", df, ["name"], ["part"]).select(*df.columns),
        df,
        tolerance=0,
    )
    store.write_csv("export", df.filter("part = 1"), ["name"], ["part"])
    assert [folder.name for folder in Path(store.path("export")).glob("part=*")] == [
        "part=1"
    ]


@pytest.mark.parametrize("depth", [0, 1])
def test_file_names_sort_in_row_order_beyond_five_digits(spark, tmp_path, depth):
    folder = tmp_path.joinpath("a [b]", *["grid_id=1"] * depth)
    folder.mkdir(parents=True)
    part_numbers = [7, 20_000, 99_999, 100_000, 1_000_000]
    for number in part_numbers:
        (folder / f"part-{number:05}-made-up-c000.csv").write_text(
            f"number\n{number}\n"
        )
    HadoopFileSystem(spark, str(tmp_path)).pad_part_numbers(
        str(tmp_path / "a [b]"), depth
    )
    assert [int(row["number"]) for row in read_csv_rows(folder)] == part_numbers


def test_steps_publish_in_order_and_stop_on_failure(spark, store):
    def make_write_step(name):
        return lambda step: step.write(name, spark.range(1))

    with pytest.raises(ZeroDivisionError):
        store.in_step_order(
            make_write_step("first"),
            lambda step: (make_write_step("second")(step), 1 / 0),
            make_write_step("third"),
        )
    assert [name for name in ("first", "second", "third") if store.manifest(name)] == [
        "first"
    ]


def test_partition_folders_can_be_read_as_an_input_table(spark, small_input, store):
    readings_df = InputFolder(spark, small_input)["demand_readings"]
    table = PartitionedTable(
        store, "demand", ["grid_id", "zone_name", "obs_date"], PartitionLayout(1, 2026)
    )
    table.replace(readings_df.filter("obs_date < '2026-09-20'"))
    table.upsert(readings_df.filter("obs_date >= '2026-09-20'"))
    with pytest.raises(ValueError, match="several versions"):
        store.path("demand")
    overridden_inputs = InputFolder(
        spark, small_input, {"demand_readings": store.folders("demand")}
    )
    assert all(
        store.root in file for file in overridden_inputs["demand_readings"].inputFiles()
    )
    assert_rows_equal(
        current_readings(spark, overridden_inputs), current_readings(spark, small_input)
    )


def test_partition_range_expands_by_whole_periods():
    def get_expanded_start_dates(start, days):
        return sorted(
            str(partition.start)
            for partition in PartitionLayout(4, 2026).widened(
                [Part.named(f"3_{start}")], days
            )
        )

    assert get_expanded_start_dates("2025-01-01", 30) == ["2025-01-01", "2026-01-01"]
    assert get_expanded_start_dates("2026-01-01", 30) == [
        "2026-01-01",
        "2026-02-01",
        "2026-03-01",
    ]
    assert get_expanded_start_dates("2026-03-01", -30) == [
        "2026-01-01",
        "2026-02-01",
        "2026-03-01",
    ]
    assert get_expanded_start_dates("2026-01-01", -30) == ["2025-01-01", "2026-01-01"]


def test_reads_csv_input_without_optional_columns(spark, tmp_path):
    (tmp_path / "gap_ledger.csv").write_text(
        "gap_date,grid_id,entry_id\n05-01-2024,1,1\nsoon,1,2\n"
    )
    entries_df = get_latest_entries(InputFolder(spark, tmp_path)["gap_ledger"])
    assert tuples(entries_df, *entries_df.columns) == [(1, date(2024, 1, 5), "missing")]


def test_only_optional_tables_may_be_missing(spark, tmp_path):
    folder = InputFolder(spark, tmp_path)
    assert folder["known_fixes"].isEmpty()
    with pytest.raises(PySparkException, match="grid_zones"):
        folder.open("grid_zones")
    with pytest.raises(FileNotFoundError, match="demand_pages"):
        folder.stream("demand_pages")


def test_default_store_uses_unique_path_under_checkpoint_dir(spark):
    assert Store(spark).root.startswith(get_checkpoint_dir(spark))
    assert Store(spark).root != Store(spark).root


def test_error_is_raised_only_after_other_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        gather_results(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
