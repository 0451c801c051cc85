"""Lazily evaluated datasets that are derived from an input folder and shared by several jobs."""

import copy
import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_KEY,
    GRID_DAY_KEY,
    SERIES_KEY,
    TOTAL_ZONE,
    WEATHER_FEATURES,
)
from wattloom.functions.dates import to_local_date
from wattloom.operators import features, readings, registry, repair
from wattloom.operators.salting import GridSalts
from wattloom.operators.series import (
    Calendars,
    get_configured_series,
    total_days,
    zone_days,
)
from wattloom.session import cached
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.files import digest
from wattloom.sources.gap_ledger import get_latest_entries
from wattloom.sources.landing import LandingSource
from wattloom.sources.parts import PartitionLayout, PartitionedTable
from wattloom.sources.store import Store
from wattloom.sources.tables import InputFolder
from wattloom.tuning import estimated_bytes, task_count

PANEL_INPUTS = ("demand_readings", "grid_zones", "known_fixes")
BRIDGE_INPUTS = (*PANEL_INPUTS, "grids", "holiday_dates")
ANCHOR_INPUTS = (*BRIDGE_INPUTS, "weather_days")

REGISTRY_TABLE = "model_versions"
ALIAS_TABLE = "model_aliases"
STRATEGY_TABLE = "deployed_strategies"
RELEASE_TABLE = "release"

_BUCKET_BYTES = 2**32
_MAX_BUCKETS = 1024


class Datasets:
    """Provides a job's inputs and output store. Tables are opened lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.inputs = (
            input_dir
            if isinstance(input_dir, InputFolder)
            else InputFolder(spark, input_dir)
        )
        self._output_dir = output_dir
        self._store: Store | None = None
        self._stored_panel: DataFrame | None = None
        self._stored_weather: DataFrame | None = None

    def continue_from(self, panel: DataFrame, weather: DataFrame | None = None) -> None:
        """Derive all subsequent datasets from the given materialized panel and weather instead of the raw tables."""
        self._stored_panel, self._stored_weather = panel, weather

    @contextmanager
    def cached_panel(self, with_weather: bool = False) -> Iterator[None]:
        """Cache the repaired panel for a block that reads it several times."""
        self.inputs.open(*(ANCHOR_INPUTS if with_weather else PANEL_INPUTS))
        with cached(self.panel(with_weather)) as panel:
            self.continue_from(panel)
            yield

    @property
    def store(self) -> Store:
        """The store that the job publishes its outputs to."""
        self._store = self._store or Store(self.spark, self._output_dir)
        return self._store

    def in_step_order(self, *steps: Callable[["Datasets"], Any]) -> list[Any]:
        """Run steps through ``Store.in_step_order``, passing each its own shallow copy of this instance."""

        def run_step(step: Callable[[Datasets], Any], store: Store) -> Any:
            step_data = copy.copy(self)
            step_data._store = store
            return step(step_data)

        return self.store.in_step_order(*(partial(run_step, step) for step in steps))

    def notes(self, name: str) -> dict[str, Any] | None:
        """Return a published table's manifest notes, or None. Does not open a store if there is no output folder."""
        manifest = (
            self.store.manifest(name) if self._output_dir or self._store else None
        )
        return manifest and manifest["notes"]

    def published(self, name: str) -> DataFrame | None:
        """Return the published table ``name``, or None if it does not exist."""
        return None if self.notes(name) is None else self.store.read(name)

    def parted(
        self,
        name: str,
        key_columns: Sequence[str],
        sizing_table: str = "demand_readings",
    ) -> PartitionedTable:
        """Return a partitioned table. A new one reuses the collected tables' layout, or is sized from ``sizing_table``."""
        if notes := self.notes(name) or self.notes("demand") or self.notes("weather"):
            return PartitionedTable(
                self.store, name, key_columns, PartitionLayout(*notes["layout"])
            )
        estimated_buckets = min(
            max(
                1, math.ceil(estimated_bytes(self.inputs[sizing_table]) / _BUCKET_BYTES)
            ),
            _MAX_BUCKETS,
        )
        layout = PartitionLayout(
            self.settings.grid_buckets or estimated_buckets, self.settings.run_time.year
        )
        return PartitionedTable(self.store, name, key_columns, layout)

    def landing(self, source: str, target: str) -> LandingSource:
        """Return the landing source that tracks which files of input ``source`` have been ingested into ``target``."""
        return LandingSource(self.store, self.inputs, source, target)

    @cached_property
    def release(self) -> dict[str, Any]:
        """The active release's metadata. It is read once, so all steps of a job see the same release."""
        return self.notes(RELEASE_TABLE) or {}

    def _released(self, name: str) -> DataFrame | None:
        return (
            self.store.read(name, version=self.release[name])
            if self.release.get(name)
            else None
        )

    @property
    def zones(self) -> DataFrame:
        """The configured zones with their strategy."""
        return self.inputs["grid_zones"]

    @cached_property
    def salts(self) -> GridSalts:
        """The salts that reduce skew from large grids in joins on the grid key."""
        return GridSalts.measure(self.zones)

    @cached_property
    def grids(self) -> DataFrame:
        """The configured grids, each with its local ``today``."""
        return self.inputs["grids"].withColumn(
            "today", to_local_date(self.settings.run_time, F.col("time_zone"))
        )

    @cached_property
    def series(self) -> DataFrame:
        """Every configured zone and total. Strategies from the latest release override the configured ones."""
        zones = self.zones
        if deployed_strategies := self._released(STRATEGY_TABLE):
            zones = zones.join(
                deployed_strategies.withColumnRenamed("strategy", "released"),
                SERIES_KEY,
                "left",
            )
            zones = zones.withColumn("strategy", F.coalesce("released", "strategy"))
        return get_configured_series(zones, self.grids)

    @cached_property
    def calendars(self) -> Calendars:
        """The holiday and weekend calendars of every series."""
        self.inputs.open("grids", "grid_zones", "holiday_dates")
        return Calendars(
            self.series, self.inputs["holiday_dates"], self.settings.weekend
        )

    @cached_property
    def reports(self) -> DataFrame:
        """The raw readings, normalized but not deduplicated."""
        return readings.normalize_reports(self.inputs["demand_readings"])

    @cached_property
    def readings(self) -> DataFrame:
        """The latest report per zone and day."""
        return readings.get_latest_reports(self.reports, self.zones)

    @property
    def demand_ends(self) -> DataFrame:
        """The latest raw reading date per grid, used as the ``target_end`` for its weather."""
        dated_readings = self.inputs["demand_readings"].filter("obs_date IS NOT NULL")
        return dated_readings.groupBy(*GRID_KEY).agg(
            F.max("obs_date").alias("target_end")
        )

    @property
    def landed_ledger(self) -> DataFrame:
        """The days recorded as missing in the input gap ledger."""
        return get_latest_entries(self.inputs["gap_ledger"])

    @property
    def ledger(self) -> DataFrame:
        """The days that earlier runs recorded as missing: the published ledger, falling back to the input ledger."""
        return self.published("gap_ledger") or self.landed_ledger

    @cached_property
    def _raw_weather(self) -> DataFrame:
        return readings.get_latest_weather(self.inputs["weather_days"])

    @property
    def weather(self) -> DataFrame:
        """The five weather features per grid and day."""
        return (self._stored_weather or self._raw_weather).select(
            *GRID_DAY_KEY, *WEATHER_FEATURES
        )

    @property
    def sure_weather(self) -> DataFrame:
        """Bitmasks of the days known to have all weather values, computed without deduplicating the reports."""
        return readings.sure_weather(
            self._stored_weather or self.inputs["weather_days"]
        )

    @cached_property
    def spans(self) -> DataFrame:
        """Each zone with the first and last date of its grid's readings."""
        return readings.get_zone_spans(self.reports, self.zones, self.salts)

    @cached_property
    def panel_fingerprint(self) -> str:
        """A fingerprint that changes whenever any input to the panel changes."""
        return self.inputs.fingerprint(*PANEL_INPUTS)

    @cached_property
    def feature_fingerprint(self) -> str:
        """A fingerprint that changes whenever any input to the next-day features changes."""
        return digest(self.inputs.fingerprint(*ANCHOR_INPUTS), self.settings.weekend)

    def _prepared(self, name: str) -> DataFrame | None:
        """Return the panel or feature table published by ``prepare_all_datasets``, or None if it is missing or stale."""
        stored_fingerprint = self.store.built_from(name) if self._output_dir else None
        if stored_fingerprint and stored_fingerprint == (
            self.panel_fingerprint if name == "panel" else self.feature_fingerprint
        ):
            return self.store.read(name)
        return None

    def repaired_panel(self, weather: DataFrame | None = None) -> DataFrame:
        """Build the daily panel of all zones from the raw readings and, if given, the raw ``weather``."""
        self.inputs.open(*PANEL_INPUTS)
        if weather is None:
            latest_reports = readings.get_latest_reports_by_series(
                self.reports, self.zones
            )
            passthrough_columns = []
        else:
            latest_reports = readings.get_latest_reports_with_weather(
                self.reports, self.zones, weather, self.salts
            )
            passthrough_columns = WEATHER_FEATURES
        return repair.build_panel(
            latest_reports,
            self.spans,
            self.inputs["known_fixes"],
            carried=passthrough_columns,
        )

    def panel(self, with_weather: bool = False) -> DataFrame:
        """Return the panel, optionally with weather for its observed days. Reuses an up-to-date copy if one exists."""
        stored = self._stored_panel or self._prepared("panel")
        if stored is None:
            return self.repaired_panel(
                self.inputs["weather_days"] if with_weather else None
            )
        if not with_weather or WEATHER_FEATURES[0] in stored.columns:
            return stored
        return self.salts.join(stored, self.weather, GRID_DAY_KEY, "left")

    def panel_near_origins(self, for_serving: bool = False) -> DataFrame:
        """Return a panel that is correct from the start of each series' lookback window. Earlier days may be missing.

        With ``for_serving``, the panel includes weather, origins must have weather, and totals use the zone floor.
        """
        if self._stored_panel or self._prepared("panel"):
            return self.panel(with_weather=for_serving)
        self.inputs.open(*(ANCHOR_INPUTS if for_serving else PANEL_INPUTS))
        fixes = self.inputs["known_fixes"]
        zone_floor = self.settings.zone_floor_mw
        weather = None
        total_floor = self.settings.total_floor_mw
        eligible_masks = None
        if for_serving:
            weather = self.weather
            total_floor = zone_floor
            eligible_masks = self.sure_weather
        spans = repair.compute_lookback_spans(
            self.reports,
            self.zones,
            fixes,
            self.salts,
            zone_floor,
            total_floor,
            eligible_masks,
        )
        # The filter keeps or drops all reports for a day together, so only the retained days need deduplicating.
        recent_reports = self.reports.join(spans, SERIES_KEY, "left").filter(
            "(obs_date >= from_date) IS NOT FALSE"
        )
        return repair.build_panel(
            readings.get_latest_reports(recent_reports, self.zones),
            None,
            fixes,
            weather,
            self.salts,
        )

    def zone_days(self, with_weather: bool = False) -> DataFrame:
        """Return one row per zone and day."""
        return zone_days(self.panel(with_weather))

    def total_days(self, with_weather: bool = False) -> DataFrame:
        """Return each grid's daily totals, partitioned by grid for window functions."""
        totals = total_days(self.panel())
        if with_weather:
            totals = totals.join(self.weather, GRID_DAY_KEY, "left")
        # In a stage shared with the larger zone data, size-based coalescing would put all totals in a single task.
        return totals.repartition(task_count(self.spark), *GRID_KEY)

    def _open_feature_inputs(self) -> None:
        if self._stored_weather is None:
            self.inputs.open(*ANCHOR_INPUTS)

    def described_zones(self) -> DataFrame:
        """Return all daily zone rows with next-day features, including rows with incomplete features."""
        self._open_feature_inputs()
        return features.add_anchor_features(
            self.zone_days(with_weather=True), self.calendars
        )

    def described_totals(self) -> DataFrame:
        """Return all daily totals with next-day features, including rows with incomplete features."""
        self._open_feature_inputs()
        return features.add_anchor_features(
            self.total_days(with_weather=True), self.calendars
        )

    def labelled_zones(self) -> DataFrame:
        """Return the ``described_zones`` rows that have a usable label."""
        return features.build_zone_targets(self.described_zones())

    def labelled_totals(self) -> DataFrame:
        """Return the ``described_totals`` rows that have a usable label, with the trend starting at the first one."""
        return features.reset_trend(
            features.build_total_targets(self.described_totals())
        )

    def zone_features(self) -> DataFrame:
        """Return the next-day training rows for the zones."""
        return self._prepared("zone_features") or features.training_rows(
            self.labelled_zones()
        )

    def total_features(self) -> DataFrame:
        """Return the next-day training rows for the totals."""
        if prepared := self._prepared("total_features"):
            return prepared.withColumn("zone_name", F.lit(TOTAL_ZONE))
        return features.training_rows(self.labelled_totals())

    @property
    def registry(self) -> DataFrame:
        """All model versions: the published table if a training job has written one, otherwise the input table."""
        return self.published(REGISTRY_TABLE) or self.inputs["model_versions"]

    @cached_property
    def aliases(self) -> DataFrame:
        """The deployed models from the active release, falling back to the latest versions in the input table."""
        return self._released(ALIAS_TABLE) or registry.select_champions(
            self.inputs["model_versions"]
        )
