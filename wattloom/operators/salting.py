"""Salted joins between zone-level and grid-level rows, to avoid data skew from grids with many zones."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.columns import GRID_KEY
from wattloom.tuning import task_count

Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class GridSalts:
    """Number of salt buckets for each skewed grid. All other grids use one bucket."""

    counts: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def measure(cls, zones: DataFrame) -> "GridSalts":
        """Size each grid's buckets as its share of zones times the task count, salting fewer grids than there are tasks."""
        num_tasks = task_count(zones.sparkSession)
        top_counts = (
            zones.rollup(*GRID_KEY).count().orderBy(F.desc("count")).take(num_tasks + 1)
        )
        bucket_counts = {
            grid: math.ceil(size * num_tasks / top_counts[0]["count"])
            for grid, size in top_counts
            if grid is not None
        }
        return cls({grid: count for grid, count in bucket_counts.items() if count > 1})

    @property
    def _count(self) -> str:
        map_entries = ", ".join(
            f"{grid}L, {count}" for grid, count in self.counts.items()
        )
        return f"coalesce(try_element_at(map({map_entries}), bigint(grid_id)), 1)"

    def _salted(self, zone_df: DataFrame) -> DataFrame:
        return zone_df.selectExpr("*", f"pmod(hash(zone_name), {self._count}) AS salt")

    def _repeated(self, grid_df: DataFrame) -> DataFrame:
        return grid_df.selectExpr(
            "*", f"explode(sequence(0, {self._count} - 1)) AS salt"
        )

    def join_reduced(
        self,
        zone_df: DataFrame,
        reduce_zones: Reduction,
        grid_df: DataFrame,
        reduce_grids: Reduction,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Reduce both sides and then ``join`` them, reusing the join's shuffle for each reduction.

        Each reduction receives a DataFrame and its partition columns, and must preserve those columns.
        """
        join_keys = [*on, "salt"] if self.counts else list(on)
        if self.counts:
            zone_df = self._salted(zone_df)
            grid_df = self._repeated(grid_df)
        reduced = reduce_zones(zone_df.repartition(*join_keys), join_keys)
        return reduced.join(
            reduce_grids(grid_df.repartition(*join_keys), join_keys), join_keys, how
        ).drop("salt")

    def join(
        self,
        zone_df: DataFrame,
        grid_df: DataFrame,
        on: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Inner or left join on keys that include ``grid_id``, replicating a salted grid's rows to each bucket."""
        if not self.counts:
            return zone_df.join(grid_df, list(on), how)
        return (
            self._salted(zone_df)
            .join(self._repeated(grid_df), [*on, "salt"], how)
            .drop("salt")
        )
