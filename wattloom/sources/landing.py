"""Incremental ingestion: track which input files have been merged into a stored table and which are pending.

No time-based watermark is used, because a file may land at any time with rows of any age. Instead, the input's file
listing is stored as a table, and the target's manifest records which version of that listing it has ingested. Data and
ingestion state are therefore committed atomically, and an interrupted job picks up the same files on retry.

A landing directory is an append-only log. A rewritten file counts as new, and deleting a file does not delete its rows.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattloom.sources.store import Store
from wattloom.sources.tables import InputFolder


class LandingBatch(NamedTuple):
    """The ``rows`` of new files and the manifest ``notes`` to publish with them. Both are empty if no files are new."""

    rows: DataFrame
    notes: dict[str, str | None]


@dataclass(frozen=True)
class LandingSource:
    """Incrementally reads the input table ``source`` for ingestion into the stored table ``target``."""

    store: Store
    inputs: InputFolder
    source: str
    target: str

    @property
    def record(self) -> str:
        """The name of the consumed-files table, also used as its key in the target's manifest notes."""
        return f"consumed_files/{self.target}/{self.source}"

    def consumed(self) -> str | None:
        """Return the version of the consumed-files table that the published target has ingested, if any."""
        manifest = self.store.manifest(self.target)
        return manifest and manifest["notes"].get(self.record)

    def _new_files(self, listing: DataFrame, afresh: bool) -> list[str]:
        version = None if afresh else self.consumed()
        if version and self.store.manifest(self.record, version):
            listing = listing.join(
                self.store.read(self.record, version=version),
                listing.columns,
                "left_anti",
            )
        # Collecting is safe: Spark has to hold these paths on the driver to scan them anyway.
        return [row.path for row in listing.select("path").collect()]

    def new_files(self, afresh: bool = False) -> list[str]:
        """Return the files that the target has not ingested yet, or all files if ``afresh`` is set."""
        return self._new_files(self.inputs.listing(self.source), afresh)

    def take(self, afresh: bool = False) -> LandingBatch:
        """Read only the ``new_files``. The source must exist unless the target has already been published."""
        if self.inputs.paths(self.source) and not (
            self.inputs.has(self.source) or self.store.manifest(self.target)
        ):
            raise FileNotFoundError(f"{self.inputs} has no table {self.source}")
        listing = self.inputs.listing(self.source)
        files = self._new_files(listing, afresh)
        rows = self.inputs.read(self.source, files)
        if not files:
            return LandingBatch(rows, {})
        self.store.write(self.record, listing)
        return LandingBatch(rows, {self.record: self.store.version(self.record)})
