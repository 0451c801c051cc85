"""Input table schemas and typed batch and streaming readers."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from wattloom.columns import MEASURES, WEATHER_FEATURES
from wattloom.errors import require_columns
from wattloom.session import gather_results
from wattloom.sources.files import HadoopFileSystem, fingerprint, listing, escape_glob

logger = logging.getLogger(__name__)

SCHEMAS = {
    "grids": {
        "grid_id": "bigint",
        "grid_name": "string",
        "calendar_id": "bigint",
        "time_zone": "string",
    },
    "grid_zones": {"grid_id": "bigint", "zone_name": "string", "strategy": "string"},
    "holiday_dates": {"calendar_id": "bigint", "holiday_date": "date"},
    "demand_readings": {
        "reading_id": "bigint",
        "grid_id": "bigint",
        "obs_date": "date",
        "zone_name": "string",
        **dict.fromkeys(MEASURES, "double"),
        "landed_at": "timestamp",
    },
    "demand_files": {
        "file_id": "bigint",
        "grid_id": "bigint",
        "file_name": "string",
        "csv_text": "string",
    },
    "demand_pages": {
        "page_id": "bigint",
        "grid_id": "bigint",
        "requested_date": "string",
        "http_status": "int",
        "html": "string",
        "fetched_at": "timestamp",
    },
    "weather_days": {
        "weather_id": "bigint",
        "grid_id": "bigint",
        "obs_date": "date",
        **dict.fromkeys(WEATHER_FEATURES, "double"),
    },
    "weather_payloads": {
        "payload_id": "bigint",
        "grid_id": "bigint",
        "feed": "string",
        "payload": "string",
        "fetched_at": "timestamp",
    },
    "gap_ledger": {
        "entry_id": "bigint",
        "grid_id": "bigint",
        "gap_date": "string",
        "gap_status": "string",
    },
    "known_fixes": {
        "grid_id": "bigint",
        "zone_name": "string",
        "obs_date": "date",
        "fix_kind": "string",
        "demand_mw": "double",
    },
    "model_versions": {
        "version_id": "bigint",
        "grid_id": "bigint",
        "zone_name": "string",
        "model_role": "string",
        "model_name": "string",
        "version_text": "string",
        "alpha": "double",
        "features": "array<string>",
        "weights": "array<double>",
        "intercept": "double",
        "recorded": "struct<cv_mape:double,holdout_mape:double,backtest_mape:double>",
        "registered_at": "timestamp",
    },
    "forecast_requests": {
        "request_id": "bigint",
        "grid_id": "bigint",
        "zone_name": "string",
        "forecast_date": "date",
    },
}

# Columns that may be missing from older tables or a published ledger. If missing, they are read as null.
OPTIONAL_COLUMNS = {"entry_id", "fetched_at", "gap_status", "recorded"}

# Tables that do not exist yet in a new installation. If missing, they are read as empty.
OPTIONAL_TABLES = {"gap_ledger", "known_fixes", "model_versions"}

# Quotes inside a quoted field are escaped by doubling; Spark's default escape character is a backslash.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _schema_ddl(name: str) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in SCHEMAS[name].items())


def read_table(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    optional_columns: Collection[str] = (),
    files: Sequence[str] = (),
) -> DataFrame:
    """Read Parquet, or CSV with a header if ``path`` ends in ``.csv``, selecting and casting columns by name.

    Values that cannot be cast become null. Missing columns raise an error that lists them, unless
    they are in ``optional_columns``. If ``files`` is given, only those files or directories are read.
    """
    reader = (
        spark.read.format("csv").options(**CSV_OPTIONS)
        if path.endswith(".csv")
        else spark.read.format("parquet")
    )
    # Spark needs the table's base path to discover partition columns from directory names.
    if files and all(f"/{path.rpartition('/')[2]}/" in file for file in files):
        reader = reader.option("basePath", path)
    rows = reader.load(list(map(escape_glob, files)) or path)
    require_columns(
        rows, [name for name in schema if name not in optional_columns], path
    )
    dtypes = dict(rows.dtypes)
    return rows.selectExpr(
        *(
            (
                name
                if dtypes.get(name) == dtype
                else f"try_cast({name if name in dtypes else 'NULL'} AS {dtype}) AS {name}"
            )
            for name, dtype in schema.items()
        )
    )


class InputFolder:
    """A directory of input tables, each a file or subdirectory named ``<name>.parquet`` or ``<name>.csv``.

    Jobs accept an instance in place of an input path. ``path_overrides`` maps tables stored elsewhere to their
    paths, such as the ``Store.folders`` of a published table. A table with no paths is read as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        path_overrides: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        self._spark = spark
        self._root = str(root).rstrip("/")
        self._elsewhere = {**getattr(root, "_elsewhere", {}), **(path_overrides or {})}
        self._files = HadoopFileSystem(spark, self._root)
        self._opened: dict[str, DataFrame] = {}
        self._opening: dict[str, RLock] = {}

    def __str__(self) -> str:
        return self._root

    def __getitem__(self, name: str) -> DataFrame:
        """Return the named table. Its files are listed once, so all steps of a job see the same rows."""
        with self._opening.setdefault(name, RLock()):
            if name not in self._opened:
                self._opened[name] = self.read(name)
        return self._opened[name]

    def open(self, *names: str) -> None:
        """Open several tables concurrently, since listing files and reading footers is I/O-bound."""
        gather_results(
            self._spark,
            *(
                partial(self.__getitem__, name)
                for name in names
                if name not in self._opened
            ),
        )

    def read(self, name: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read the named table, or only the given ``files``, bypassing the cache of opened tables."""
        paths = self.paths(name)
        if files is None and name in OPTIONAL_TABLES and paths and not self.has(name):
            logger.warning("%s does not exist and is taken as empty", paths[0])
            files = []
        if not paths or files == []:
            return self._spark.createDataFrame([], _schema_ddl(name)).limit(0)
        files = files or (paths if name in self._elsewhere else ())
        return read_table(self._spark, paths[0], SCHEMAS[name], OPTIONAL_COLUMNS, files)

    def paths(self, name: str) -> list[str]:
        """Resolve the paths of the named table, which may not exist."""
        if name in self._elsewhere:
            return list(self._elsewhere[name])
        parquet_path = f"{self._root}/{name}.parquet"
        csv_path = f"{self._root}/{name}.csv"
        return [
            (
                csv_path
                if not self._files.exists(parquet_path) and self._files.exists(csv_path)
                else parquet_path
            )
        ]

    def has(self, name: str) -> bool:
        """Return whether the named table exists."""
        return any(
            HadoopFileSystem(self._spark, path).exists(path)
            for path in self.paths(name)
        )

    def listing(self, *names: str) -> DataFrame:
        """List the current files of the named tables."""
        return listing(
            self._spark,
            [path for name in names if self.has(name) for path in self.paths(name)],
        )

    def fingerprint(self, *names: str) -> str:
        """Return a hash of the file listing of the named tables."""
        return fingerprint(self.listing(*names))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the named Parquet table as a file stream with its declared schema."""
        if not self._files.exists(f"{self._root}/{name}.parquet"):
            raise FileNotFoundError(
                f"{self._root} has no {name}.parquet to stream from"
            )
        reader = self._spark.readStream.schema(_schema_ddl(name))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{escape_glob(self._root)}/{{{name}.parquet}}")
