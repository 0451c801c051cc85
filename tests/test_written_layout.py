"""Tests that table writes minimize shuffling and disk usage."""

import time
from pathlib import Path

import pyarrow.parquet as pq

from wattloom.columns import OVER_SERIES, SERIES_DAY_KEY
from wattloom.session import session_for_writes
from wattloom.sources.parts import PartitionLayout, PartitionedTable
from wattloom.sources.store import Store


def test_writing_rows_partitioned_by_series_adds_no_shuffle(spark, store, monkeypatch):
    key_exprs = (
        "id % 2 AS grid_id",
        "string(id % 3) AS zone_name",
        "date_from_unix_date(int(id)) AS obs_date",
    )
    days_df = spark.range(800).selectExpr(*key_exprs)
    df = days_df.selectExpr("*", f"lag(obs_date) {OVER_SERIES} AS previous")
    plans = []
    monkeypatch.setattr(
        store,
        "write_parts",
        lambda name, output_df, *args: plans.append(output_df._jdf.queryExecution()),
    )
    PartitionedTable(store, "days", SERIES_DAY_KEY, PartitionLayout(1, 2026)).replace(
        df
    )
    assert plans[0].executedPlan().toString().count("Exchange") == 1


def test_write_cleans_up_shuffle_files_and_preserves_caller_session_config(
    spark, tmp_path
):
    session = spark.newSession()
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    session.conf.set("spark.sql.shuffle.partitions", "347")
    original_conf = session.conf.getAll
    write_session = session_for_writes(session)

    def list_session_shuffle_files():
        # An index file stores (partitions + 1) 8-byte offsets, so its size identifies this session's shuffles.
        index_files = (
            file
            for folder in disk_manager.localDirsString()
            for file in Path(folder).glob("*/shuffle_*.index")
        )
        return [
            file
            for file in index_files
            if file.exists() and file.stat().st_size == 8 * 348
        ]

    assert write_session.conf.get("spark.sql.shuffle.partitions") == "347"
    Store(write_session, str(tmp_path)).write(
        "numbers", write_session.range(0, 9, 1, 1).repartition("id")
    )
    deadline = time.monotonic() + 10
    while list_session_shuffle_files() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_session_shuffle_files() and session.conf.getAll == original_conf


def test_parquet_tables_are_compressed_with_zstandard(spark, store):
    store.write("numbers", spark.range(0, 10, 1, 1))
    (file,) = Path(store.path("numbers")).glob("*.parquet")
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_overwriting_selected_partitions_adds_no_shuffle(spark, store, monkeypatch):
    key_exprs = (
        "id % 2 AS grid_id",
        "string(id % 3) AS zone_name",
        "date_from_unix_date(int(id)) AS obs_date",
    )
    df = (
        spark.range(800)
        .selectExpr(*key_exprs)
        .selectExpr("*", f"lag(obs_date) {OVER_SERIES} AS previous")
    )
    table = PartitionedTable(store, "days", SERIES_DAY_KEY, PartitionLayout(1, 2026))
    plans = []
    table.replace(df)
    partitions = set(sorted(table.parts())[1:])
    monkeypatch.setattr(
        store,
        "write_parts",
        lambda name, output_df, *args: plans.append(output_df._jdf.queryExecution()),
    )
    table.replace(df.filter(table.layout.is_in(partitions)), partitions)
    assert plans[0].executedPlan().toString().count("Exchange") == 1
