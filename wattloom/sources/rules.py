"""Data quality rules that a table must pass to be published, with violations counted during the write."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# A check maps a table to one row per rule, with the columns ``rule`` and ``violations``.
Check = Callable[[DataFrame], DataFrame]


def _explode_rule_counts(counts: Mapping[str, Column]) -> Column:
    structs = (
        F.struct(F.lit(rule).alias("rule"), count.alias("violations"))
        for rule, count in counts.items()
    )
    return F.inline(F.array(*structs))


def aggregate_rules(rows: DataFrame, **rules: str) -> DataFrame:
    """Evaluate each rule's aggregate expression over ``rows`` and return one violation count per rule."""
    counts = rows.selectExpr(
        *(f"coalesce({agg_expr}, 0L) AS {rule}" for rule, agg_expr in rules.items())
    )
    return counts.select(_explode_rule_counts({rule: F.col(rule) for rule in rules}))


@dataclass(frozen=True)
class RuleSet:
    """Combines a check on the key columns with named row-level predicates that no row may match."""

    of_keys: Check
    forbidden: Mapping[str, str]

    @property
    def _counts(self) -> dict[str, str]:
        return {
            rule: f"count_if({condition})" for rule, condition in self.forbidden.items()
        }

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self.of_keys(rows).union(aggregate_rules(rows, **self._counts))

    def watch(self, rows: DataFrame) -> tuple[DataFrame, Check]:
        """Return ``rows`` with violation counts observed on write, and a check that rereads only the key columns."""
        observation = Observation()

        def check(written: DataFrame) -> DataFrame:
            counts = {
                rule: F.lit(count).cast("long")
                for rule, count in observation.get.items()
            }
            return self.of_keys(written).union(
                written.sparkSession.range(0, 1, 1, 1).select(
                    _explode_rule_counts(counts)
                )
            )

        return (
            rows.observe(
                observation,
                *(F.expr(count).alias(rule) for rule, count in self._counts.items()),
            ),
            check,
        )
