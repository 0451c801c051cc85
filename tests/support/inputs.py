"""Helpers for writing input tables and reading them without Spark."""

import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wattloom.plans import sql
from wattloom.settings import DEFAULTS
from wattloom.sources.tables import SCHEMAS


def build_arrow_table(name, rows):
    """Build an Arrow table with the schema of the named sample table. Missing columns are filled with nulls."""
    schema = pq.read_schema(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.001" / f"{name}.parquet"
    )
    return pa.Table.from_pylist(
        rows, pa.schema([(field.name, field.type) for field in schema])
    )


def append_input_file(folder, name, rows):
    """Append a Parquet part file to the named table in the input folder."""
    table_folder = Path(folder) / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else build_arrow_table(name, rows)
    pq.write_table(
        table,
        table_folder / f"part-{len(list(table_folder.iterdir()))}.parquet",
        row_group_size=200_000,
    )


def write_tables(folder, tables, sample_folder=None):
    """Write all input tables from the given rows, preceded by the data in ``sample_folder`` if provided."""
    for name in SCHEMAS:
        if sample_folder:
            append_input_file(
                folder, name, pq.read_table(sample_folder / f"{name}.parquet")
            )
        append_input_file(folder, name, tables.get(name, []))
    return str(folder)


class Inputs:
    """DuckDB-backed reader for an input folder, with optional per-table overrides."""

    def __init__(self, folder, run_time=DEFAULTS.run_time, **table_overrides):
        self.folder = folder
        self._run_time = run_time
        self._replaced = table_overrides
        self._database = duckdb.connect(
            config={"memory_limit": "6GB", "temp_directory": ""}
        )
        self._results = {}
        for name in SCHEMAS:
            table = (
                build_arrow_table(name, table_overrides[name])
                if name in table_overrides
                else pq.read_table(f"{folder}/{name}.parquet")
            )
            self._database.register(name, table)
            self._results[name] = table

    def replacing(self, **changes):
        """Return a copy with additional table overrides or a different ``run_time``."""
        return Inputs(
            self.folder, **{"run_time": self._run_time} | self._replaced | changes
        )

    def table(self, name):
        """Return the named input table, or the result of the SQL definition with that name."""
        if name not in self._results:
            statement = sql.build_statement(name).replace(
                *(
                    f"{timestamp:%F %T}"
                    for timestamp in (DEFAULTS.run_time, self._run_time)
                )
            )
            self._results[name] = pa.table(self._database.sql(statement))
        return self._results[name]

    def rows(self, name):
        return self.table(name).to_pylist()
