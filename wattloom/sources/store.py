"""Versioned storage for the tables that jobs publish.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job would lose the data, and
a table could not be merged into itself. Instead, every write goes to a new ``<table>/v<number>`` directory. A
version is committed only once its checks have passed and its manifest is written, and readers use the highest
version that has a manifest. Nothing is ever deleted.
"""

import copy
import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattloom.errors import ValidationError
from wattloom.session import run_concurrently, get_checkpoint_dir
from wattloom.sources.files import HadoopFileSystem
from wattloom.sources.rules import Check, RuleSet
from wattloom.sources.tables import CSV_OPTIONS

logger = logging.getLogger(__name__)

_MANIFEST = "_manifest.json"
_VERSION = re.compile(r"v[0-9]{8}")
_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "csv": {**CSV_OPTIONS, "multiLine": True},
    "json": {"ignoreNullFields": False},
}


class Store:
    """Publishes and reads versioned tables under a root directory. Each table supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at ``root``, which defaults to a new directory under the shared checkpoint directory."""
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/wattloom/{uuid.uuid4().hex}"
        ).rstrip("/")
        self._files = HadoopFileSystem(spark, self.root)
        self._held_back: list[tuple[str, Mapping[str, Any]]] | None = None

    def in_step_order(self, *steps: Callable[["Store"], Any]) -> list[Any]:
        """Run independent steps concurrently and publish their tables in order, stopping at the first failure.

        Each step gets an isolated view of the store: its writes are validated but invisible to others until published.
        """
        views = [copy.copy(self) for _ in steps]
        inherited = list(self._held_back or [])
        results = []
        for view in views:
            view._held_back = list(inherited)
        for future, view in zip(
            run_concurrently(self.spark, *map(partial, steps, views)), views
        ):
            results.append(future.result())
            for name, manifest in view._held_back[len(inherited) :]:
                self._publish(name, manifest)
        return results

    def manifest(self, name: str, version: str | None = None) -> dict[str, Any] | None:
        """Return the manifest (format, schema, data directories, notes) of the latest or given ``version``, or None."""
        for table, manifest in reversed(self._held_back or []):
            if table == name and version in (None, manifest["version"]):
                return manifest
        for version in [version] if version else reversed(self._versions(name)):
            path = f"{self.root}/{name}/{version}/{_MANIFEST}"
            if self._files.exists(path):
                return json.loads(self._files.read_text(path))
        return None

    def built_from(self, name: str) -> str | None:
        """Return the input fingerprint recorded for the published table, if any."""
        manifest = self.manifest(name)
        return manifest["notes"].get("inputs") if manifest else None

    def last_table(self, directory: str) -> str | None:
        """Return the lexicographically last name among the published tables ``<directory>/<name>``, if any."""
        names = sorted(self._files.names_in(f"{self.root}/{directory}"), reverse=True)
        return next(
            (name for name in names if self.manifest(f"{directory}/{name}")), None
        )

    def version(self, name: str) -> str:
        """Return the ID of the published version, which other tables can use to reference it."""
        return self._required_manifest(name)["version"]

    def folders(self, name: str) -> list[str]:
        """Return the published table's data directories, which any Parquet or CSV reader can load."""
        return [
            f"{self.root}/{name}/{directory}"
            for directory in self._required_manifest(name)["folders"].values()
        ]

    def path(self, name: str) -> str:
        """The one folder that holds the published table. A table whose parts lie in several versions has none."""
        path = f"{self.root}/{name}/{self.version(name)}"
        if not all(directory.startswith(path) for directory in self.folders(name)):
            raise ValueError(
                f"the parts of {name} lie in several versions; ask for its folders"
            )
        return path

    def read(
        self,
        name: str,
        partitions: Collection[str] | None = None,
        version: str | None = None,
    ) -> DataFrame:
        """Read the latest or given ``version`` of a table, optionally pruned to ``partitions``."""
        return self._scan(name, self._required_manifest(name, version), partitions)

    def write(
        self,
        name: str,
        rows: DataFrame,
        rules: RuleSet | None = None,
        notes: dict | Observation | None = None,
    ) -> DataFrame:
        """Overwrite a Parquet table and return the written data. If ``rules`` fail, the previous version stays current.

        ``notes``, which may be metrics observed on ``rows``, are stored in the manifest.
        """
        rows, check = rules.watch(rows) if rules else (rows, None)
        manifest = self._stage(name, rows, "parquet")
        manifest["notes"] = notes.get if isinstance(notes, Observation) else notes or {}
        return self._release(name, manifest, check)

    def write_if_stale(
        self,
        name: str,
        input_fingerprint: str,
        build: Callable[[], DataFrame],
        rules: RuleSet | None = None,
    ) -> DataFrame:
        """Like ``write``, but reuse the published table if it was built with the same ``input_fingerprint``."""
        if self.built_from(name) == input_fingerprint:
            logger.info("%s is up to date", name)
            return self.read(name)
        return self.write(name, build(), rules, {"inputs": input_fingerprint})

    def write_parts(
        self,
        name: str,
        rows: DataFrame,
        to_replace: Collection[str] | None,
        check: Check | None,
        notes: dict,
        to_validate: Collection[str] | None = None,
    ) -> DataFrame:
        """Like ``write``, but partitioned by ``part``. If ``to_replace`` is given, other partitions are preserved.

        Only the partitions in ``to_validate`` (all by default) are passed to ``check`` and returned.
        """
        previous = (
            {"folders": {}, "notes": {}}
            if to_replace is None
            else self._required_manifest(name)
        )
        data_dirs = {
            part: directory
            for part, directory in previous["folders"].items()
            if part not in to_replace
        }
        manifest = self._stage(name, rows, "parquet", ["part"])
        for entry in self._files.names_in(f"{self.root}/{name}/{manifest['version']}"):
            if entry.startswith("part="):
                data_dirs[entry.removeprefix("part=")] = (
                    f"{manifest['version']}/{entry}"
                )
        manifest.update(
            schema=rows.drop("part").schema.jsonValue(),
            folders=data_dirs,
            notes=previous["notes"] | notes,
        )
        return self._release(name, manifest, check, to_validate)

    def append(
        self, name: str, rows: DataFrame, notes: dict | None = None
    ) -> DataFrame:
        """Append ``rows`` as a new partition and return the whole table. New columns are null for existing rows."""
        previous = self.manifest(name)
        part = F.lit(f"after_{previous['version']}" if previous else "first")
        return self.write_parts(
            name,
            rows.withColumn("part", part),
            () if previous else None,
            None,
            notes or {},
        )

    def write_csv(
        self,
        name: str,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        folder_per: Sequence[str] = (),
        check: Check | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite a CSV table. Each file has a header and a sorted range of rows; file names sort in row order."""
        manifest = self._stage(
            name, rows.orderBy(*folder_per, *order_by), "csv", folder_per
        )
        self._files.pad_part_numbers(
            f"{self.root}/{name}/{manifest['version']}", len(folder_per)
        )
        return self._release(name, {**manifest, "notes": notes or {}}, check)

    def write_json(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a JSON Lines table."""
        return self._release(name, self._stage(name, rows, "json"))

    def report(
        self, name: str, findings: DataFrame, level: int = logging.WARNING
    ) -> None:
        """Publish ``reports/<name>`` and log its row count, since there may be too many findings to log."""
        metrics = Observation()
        table = f"reports/{name}"
        self._publish(
            table,
            self._stage(
                table, findings.observe(metrics, F.count("*").alias("rows")), "csv"
            ),
        )
        if metrics.get["rows"]:
            logger.log(
                level,
                "%s: %d rows in %s/%s",
                name.replace("_", " "),
                metrics.get["rows"],
                self.root,
                table,
            )

    def checkpoint_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this store."""
        return f"{self.root}/checkpoints/{stream_name}"

    def _versions(self, name: str) -> list[str]:
        return sorted(
            filter(_VERSION.fullmatch, self._files.names_in(f"{self.root}/{name}"))
        )

    def _required_manifest(
        self, name: str, version: str | None = None
    ) -> dict[str, Any]:
        manifest = self.manifest(name, version)
        if manifest is None:
            raise FileNotFoundError(
                f"no table {name} has been published in {self.root}"
            )
        return manifest

    def _stage(
        self,
        name: str,
        rows: DataFrame,
        file_format: str,
        folder_per: Sequence[str] = (),
    ) -> dict[str, Any]:
        next_number = (
            max((int(version[1:]) for version in self._versions(name)), default=0) + 1
        )
        version = f"v{next_number:08d}"
        writer = rows.write.format(file_format).options(**_OPTIONS[file_format])
        (writer.partitionBy(*folder_per) if folder_per else writer).save(
            f"{self.root}/{name}/{version}"
        )
        schema = rows.schema.jsonValue()
        return {
            "version": version,
            "format": file_format,
            "schema": schema,
            "folders": {"all": version},
            "notes": {},
        }

    def _publish(self, name: str, manifest: Mapping[str, Any]) -> None:
        if self._held_back is not None:
            self._held_back.append((name, manifest))
            return
        version_dir = f"{self.root}/{name}/{manifest['version']}"
        self._files.create_text(
            f"{version_dir}/{_MANIFEST}", json.dumps(manifest, default=str)
        )
        logger.info("published %s", version_dir)

    def _release(
        self,
        name: str,
        manifest: Mapping[str, Any],
        check: Check | None = None,
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        staged = self._scan(name, manifest, partitions)
        if check and (failed_rules := check(staged).filter("violations > 0").collect()):
            details = ", ".join(
                sorted(f"{row.rule} ({row.violations})" for row in failed_rules)
            )
            raise ValidationError(f"{name} was not published: {details}")
        self._publish(name, manifest)
        return staged

    def _scan(
        self,
        name: str,
        manifest: Mapping[str, Any],
        partitions: Collection[str] | None = None,
    ) -> DataFrame:
        reader = self.spark.read.format(manifest["format"]).options(
            **_OPTIONS[manifest["format"]]
        )
        if manifest["format"] == "csv":
            # Empty fields still read as null, but a quoted empty string no longer matches the null marker.
            reader = reader.option("nullValue", "\0")
        data_dirs = (
            directory
            for part, directory in manifest["folders"].items()
            if partitions is None or part in partitions
        )
        paths = [f"{self.root}/{name}/{directory}" for directory in data_dirs]
        return reader.schema(StructType.fromJson(manifest["schema"])).load(paths)
