"""Tests for scratch tables: partition pruning and restoring the session config."""

from functools import partial

from wattloom.llm.scratch import ScratchDir
from wattloom.session import gather_results

SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_partition_filter_reads_only_matching_files(spark):
    with ScratchDir(spark) as scratch:
        saved_df = scratch.save(
            spark.range(30).selectExpr("id % 3 - 1 AS section", "id"), "section"
        )
        actual = (
            saved_df.filter("section < 0")
            .selectExpr("id", "input_file_name() AS file")
            .collect()
        )
    assert sorted(row.id for row in actual) == list(range(0, 30, 3))
    assert all("/section=-1/" in row.file for row in actual)


def test_concurrent_saves_restore_session_config(spark):
    session = spark.newSession()
    with ScratchDir(session) as scratch:
        gather_results(
            session,
            *(partial(scratch.save, session.range(10**power)) for power in range(6))
        )
        assert session.conf.get(SHUFFLE_CLEANUP_KEY, None) is None
        session.conf.set(SHUFFLE_CLEANUP_KEY, "false")
        scratch.save(session.range(1))
        assert session.conf.get(SHUFFLE_CLEANUP_KEY) == "false"
