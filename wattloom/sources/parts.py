"""Daily tables partitioned by grid bucket and period, so that updates rewrite only the affected partitions."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.session import cached
from wattloom.sources.rules import RuleSet
from wattloom.sources.store import Store


class Part(NamedTuple):
    """A partition key: a grid bucket and the start date of a period."""

    bucket: int
    start: date

    @classmethod
    def named(cls, name: str) -> "Part":
        """Parse a partition name as produced by ``str``."""
        bucket, start = name.split("_")
        return cls(int(bucket), date.fromisoformat(start))

    def __str__(self) -> str:
        return f"{self.bucket}_{self.start}"


class PartitionLayout(NamedTuple):
    """Monthly partitions from ``first_monthly_year`` on, and yearly partitions for older data, which rarely changes."""

    buckets: int
    first_monthly_year: int

    def bucket(self) -> Column:
        """Return the hash bucket of a row's ``grid_id``."""
        return F.expr(f"pmod(hash(grid_id), {self.buckets})")

    def period(self, date_col: str = "obs_date") -> Column:
        """Truncate ``date_col`` to the start of its period."""
        return F.expr(
            f"if(year({date_col}) < {self.first_monthly_year}, trunc({date_col}, 'year'), trunc({date_col}, 'month'))"
        )

    def part_name(self, date_col: str = "obs_date") -> Column:
        """Return the partition name for a row's ``grid_id`` and ``date_col``."""
        return F.concat(self.bucket(), F.lit("_"), self.period(date_col))

    def is_in(
        self, partitions: Collection[Part] | None, date_col: str = "obs_date"
    ) -> Column:
        """Return a predicate matching rows in ``partitions``. None matches all rows."""
        return (
            F.lit(True)
            if partitions is None
            else self.part_name(date_col).isin(*map(str, partitions))
        )

    def start_of(self, day: date) -> date:
        """Return the start date of the period containing ``day``."""
        return day.replace(
            month=day.month if day.year >= self.first_monthly_year else 1, day=1
        )

    def widened(self, partitions: Collection[Part], days: int) -> set[Part]:
        """Expand ``partitions`` to include those up to ``days`` after them, or before them if ``days`` is negative."""

        def get_period_starts(start: date) -> set[date]:
            day_in_next_period = start + timedelta(
                31 if start.year >= self.first_monthly_year else 366
            )
            boundary = (
                start if days < 0 else self.start_of(day_in_next_period) - timedelta(1)
            )
            return {
                self.start_of(boundary + timedelta(offset))
                for offset in range(min(days, 0), max(days, 0) + 1)
            }

        return {
            Part(part.bucket, start)
            for part in partitions
            for start in get_period_starts(part.start)
        }


@dataclass(frozen=True)
class PartitionedTable:
    """A partitioned table in the store with one row per ``key``, which includes ``grid_id`` and ``obs_date``."""

    store: Store
    name: str
    key: Sequence[str]
    layout: PartitionLayout

    def read(self, partitions: Collection[Part] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions``, ignoring any that do not exist."""
        return self.store.read(
            self.name, None if partitions is None else set(map(str, partitions))
        )

    def parts(self) -> set[Part]:
        """Return the table's existing partitions."""
        return set(map(Part.named, self.store.manifest(self.name)["folders"]))

    def parts_of(self, rows: DataFrame) -> set[Part]:
        """Return the partitions that ``rows`` belong to."""
        return set(
            map(Part.named, rows.agg(F.collect_set(self.layout.part_name())).first()[0])
        )

    def changed_since(self, version: str) -> set[Part] | None:
        """Return the partitions changed since ``version``, or None if all changed or that version has expired."""
        previous = self.store.manifest(self.name, version)
        current = self.store.manifest(self.name)["folders"].items()
        if not previous or current.isdisjoint(previous["folders"].items()):
            return None
        return {Part.named(name) for name, _ in current ^ previous["folders"].items()}

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Part] | None = None,
        rules: RuleSet | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite ``partitions``, or the whole table if None, with ``rows``.

        In each bucket, key ``rules`` are validated from the first overwritten partition to the last, and that range is
        returned. Rows that already have a ``part`` column and are in sort order are not sorted again.
        """
        output = (
            rows
            if "part" in rows.columns
            else rows.withColumn("part", self.layout.part_name())
        )
        if self.layout.buckets == 1:
            # Colocate each series so it compresses well and can be aggregated map-side on read. Output of a window over
            # the series needs no extra shuffle for this. With more buckets, each task would write too many files.
            output = output.repartition(
                *(name for name in self.key if name != "obs_date")
            )
        else:
            output = output.hint("rebalance", "part")
        output, check = (
            rules.watch(output)
            if rules and (partitions or partitions is None)
            else (output, None)
        )
        output = output.sortWithinPartitions("part", *self.key)
        notes = {**(notes or {}), "layout": self.layout}
        if partitions is None:
            return self.store.write_parts(self.name, output, None, check, notes)
        min_start = dict(sorted(partitions, reverse=True))
        max_start = dict(sorted(partitions))
        candidates = (
            part for part in self.parts().union(partitions) if part.bucket in min_start
        )
        to_validate = {
            str(part)
            for part in candidates
            if min_start[part.bucket] <= part.start <= max_start[part.bucket]
        }
        return self.store.write_parts(
            self.name, output, set(map(str, partitions)), check, notes, to_validate
        )

    def upsert(
        self,
        rows: DataFrame,
        rules: RuleSet | None = None,
        notes: Mapping[str, Any] | None = None,
        deletes: DataFrame | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete existing rows whose keys are in ``deletes``."""
        with cached(rows), (
            nullcontext() if deletes is None else cached(deletes.select(*self.key))
        ) as delete_keys:
            keys = rows.select(*self.key)
            keys = keys if deletes is None else keys.union(delete_keys)
            partitions = self.parts_of(keys)
            existing = self.read(partitions)
            merged = (
                existing.join(keys, list(self.key), "left_anti")
                .unionByName(rows)
                .select(*existing.columns)
            )
            if partitions or notes:
                self.replace(
                    merged if partitions else existing, partitions, rules, notes
                )
