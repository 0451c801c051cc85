"""Data quality rules that tables must pass to be published. Each rule set returns ``rule`` and ``violations``."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.columns import (
    ANCHOR_FEATURES,
    ANCHOR_LABEL,
    GRID_KEY,
    GRID_DAY_KEY,
    PANEL_COLUMNS,
    PANEL_FLAGS,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from wattloom.operators.coverage import build_day_masks
from wattloom.sources.rules import RuleSet, aggregate_rules

_DUPLICATE_COUNT_EXPR = "sum(row_count - key_count)"


def _null_checks(columns: Sequence[str]) -> dict[str, str]:
    return {f"null_{name}": f"{name} IS NULL" for name in columns}


def _count_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return ``row_count`` and distinct ``key_count`` per group. Daily keys are grouped into 64-day blocks."""
    if "obs_date" not in key:
        return rows.groupBy(*key).agg(
            F.expr("count(*) AS row_count"), F.expr("1 AS key_count")
        )
    return build_day_masks(
        rows, [name for name in key if name != "obs_date"]
    ).selectExpr("*", "bit_count(mask) AS key_count")


def keyed_table_rules(
    key: Sequence[str],
    not_null: Sequence[str] = (),
    violation_conditions: Mapping[str, str] | None = None,
    may_be_empty: bool = True,
) -> RuleSet:
    """Build rules that reject duplicate keys, nulls in ``key`` or ``not_null``, and any ``violation_conditions``."""
    empty_check = {} if may_be_empty else {"empty_table": "bigint(count(*) = 0)"}

    def check_keys(rows: DataFrame) -> DataFrame:
        return aggregate_rules(
            _count_keys(rows, key), repeated_key=_DUPLICATE_COUNT_EXPR, **empty_check
        )

    return RuleSet(
        check_keys, {**_null_checks([*key, *not_null]), **(violation_conditions or {})}
    )


def demand_table_rules(zones: DataFrame) -> RuleSet:
    """Build rules requiring collected demand to have one row per zone and day, and only the configured ``zones``."""

    def check_keys(rows: DataFrame) -> DataFrame:
        counts = _count_keys(rows, SERIES_DAY_KEY).join(zones, SERIES_KEY, "left")
        return aggregate_rules(
            counts,
            repeated_key=_DUPLICATE_COUNT_EXPR,
            unknown_zone="sum(row_count) FILTER (WHERE strategy IS NULL)",
        )

    return RuleSet(check_keys, _null_checks([*SERIES_DAY_KEY, "reading_id"]))


def _check_grid_completeness(rows: DataFrame) -> DataFrame:
    grid_counts = (
        _count_keys(rows, SERIES_DAY_KEY)
        .groupBy(*GRID_KEY)
        .agg(
            F.expr(f"{_DUPLICATE_COUNT_EXPR} AS repeats"),
            F.expr("sum(row_count) AS row_count"),
            F.expr(
                "count(DISTINCT zone_name) * (datediff(max(last_date), min(first_date)) + 1) AS cells"
            ),
        )
    )
    return aggregate_rules(
        grid_counts,
        repeated_key="sum(repeats)",
        incomplete_grid="count_if(row_count != cells)",
    )


# A panel must have exactly one row per day for each retained zone of a grid, with non-null measures and 0/1 flags.
panel_table_rules = RuleSet(
    _check_grid_completeness,
    _null_checks(PANEL_COLUMNS)
    | {f"bad_{flag}": f"{flag} NOT BETWEEN 0 AND 1" for flag in PANEL_FLAGS},
)

readings_table_rules = keyed_table_rules(SERIES_DAY_KEY)
ledger_table_rules = keyed_table_rules([*GRID_KEY, "gap_date"], ["gap_status"])
weather_table_rules = keyed_table_rules(GRID_DAY_KEY)

total_target_table_rules = keyed_table_rules(
    GRID_DAY_KEY, [ANCHOR_LABEL], may_be_empty=False
)
# Neither the observation nor the label of a zone target may be imputed.
zone_target_table_rules = keyed_table_rules(
    SERIES_DAY_KEY,
    [ANCHOR_LABEL],
    {
        "imputed_observation": "is_imputed != 0",
        "imputed_label": "next_day_is_imputed != 0",
    },
    may_be_empty=False,
)

total_feature_table_rules = keyed_table_rules(
    GRID_DAY_KEY, [*ANCHOR_FEATURES, ANCHOR_LABEL], may_be_empty=False
)
zone_feature_table_rules = keyed_table_rules(
    SERIES_DAY_KEY, [*ANCHOR_FEATURES, ANCHOR_LABEL]
)
inference_table_rules = keyed_table_rules(SERIES_DAY_KEY, ANCHOR_FEATURES)

# A forecast must have one prediction per series and horizon, dated horizon_day days after its origin.
forecast_table_rules = keyed_table_rules(
    [*SERIES_KEY, "horizon_day"],
    ["predicted_demand_mw", "model_name"],
    {"misdated_forecast": "datediff(forecast_date, origin_date) != horizon_day"},
)
