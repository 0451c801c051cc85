"""Test that cleaning landed readings and repairing stored readings each take a single shuffle."""

from tests.support.shuffles import count_shuffles, without_broadcasts
from wattloom.operators.repair import build_panel
from wattloom.plans.collected import get_landed_readings
from wattloom.plans.datasets import Datasets


def test_drops_duplicates_and_unknown_zones_in_one_shuffle(spark, small_input):
    datasets = Datasets(without_broadcasts(spark), small_input)
    assert (
        count_shuffles(
            "load_shed_mw",
            get_landed_readings(datasets, datasets.inputs["demand_readings"]),
        )
        == 1
    )


def test_known_fixes_add_no_extra_shuffle(spark, small_input):
    datasets = Datasets(without_broadcasts(spark), small_input)
    panel_df = build_panel(
        datasets.inputs["demand_readings"],
        datasets.spans,
        datasets.inputs["known_fixes"],
    )
    assert count_shuffles("load_shed_mw", panel_df) == 1
