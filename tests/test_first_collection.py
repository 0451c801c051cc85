"""Test that the initial load shuffles and sorts the stored readings once, despite the union with page readings."""

import re

import pytest

from tests.support.shuffles import count_shuffles, without_broadcasts
from wattloom.plans import collected
from wattloom.plans.datasets import Datasets


def test_stored_and_collected_readings_share_one_shuffle_and_sort(
    spark, inputs, store, monkeypatch
):
    datasets = Datasets(without_broadcasts(spark), inputs.folder, store.root)

    def intercept_write(name, df, *args):
        raise InterruptedError(df)

    monkeypatch.setattr(datasets.store, "write_parts", intercept_write)
    with pytest.raises(InterruptedError) as exc_info:
        collected.publish_demand(datasets)
    (df,) = exc_info.value.args
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert count_shuffles("landed_at", df) == 1
    assert len(re.findall(r" Sort \[", plan.partition("Union")[0])) == 1
