"""Read and parse landed CSV exports of demand.

Column order varies between exports, which Spark's CSV source cannot handle in one scan. Instead, each file is loaded
as one row, its header is resolved once, and its lines are exploded and split with column expressions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.columns import MEASURES, PUBLISHED_HEADERS, SERIES_KEY, SERIES_DAY_KEY
from wattloom.errors import require_columns
from wattloom.functions.dates import parse_iso_date
from wattloom.functions.text import parse_decimal, strip
from wattloom.operators.keyed import number_rows
from wattloom.tuning import with_columns_computed_once, repartition_for_parsing

_FIELD_PATTERN = r'("(?:[^"]++|"")*+"[^,]*+|[^,]*+),'
_QUOTED_FIELD_PATTERN = r'\A"((?:[^"]++|"")*+)"'
_FIRST_LINE_PATTERN = r"\A\x{FEFF}?+((?:[^\r\n]++|\r(?!\n))*+)"
_LINE_END_PATTERN = r"\r?\n"


def read_csv_folder(
    spark: SparkSession, csv_dir: str, grid_id: int | None = None
) -> DataFrame:
    """Read a directory of CSV files into the ``demand_files`` table schema.

    Files are either in ``grid_id=<id>`` subdirectories or all belong to the given ``grid_id``. ``file_id`` is
    assigned by modification time, then path, so that later files take precedence in an upsert.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(str(csv_dir))
    )
    if grid_id is not None:
        files = files.withColumn("grid_id", F.lit(grid_id))
    require_columns(files, ["grid_id"], f"the layout of {csv_dir}")
    listing = files.selectExpr(
        "path", "modificationTime", "unix_seconds(modificationTime) div 3600 AS hour"
    )
    file_ids = number_rows(
        listing, [], "hour", ["modificationTime", "path"], "file_id"
    ).select("path", "file_id")
    return files.join(file_ids, "path").selectExpr(
        "file_id",
        "bigint(grid_id) AS grid_id",
        "path AS file_name",
        "make_valid_utf8(string(content)) AS csv_text",
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, _QUOTED_FIELD_PATTERN, "$1"), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def _split_fields(line: Column) -> Column:
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's parsed ``header`` and ``missing_columns``, the required column names absent from it."""
    first_line = F.regexp_extract(
        F.coalesce("csv_text", F.lit("")), _FIRST_LINE_PATTERN, 1
    )
    missing_columns = F.array_except(
        F.lit(sorted(PUBLISHED_HEADERS.values())), "header"
    )
    files_with_header = with_columns_computed_once(
        files, header=F.transform(_split_fields(first_line), _unquote)
    )
    return files_with_header.withColumn(
        "missing_columns", F.array_join(missing_columns, ",")
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Return the files rejected for lacking required columns, with the missing column names."""
    rejected = with_header(files).filter("missing_columns != ''")
    return rejected.select("file_id", "grid_id", "file_name", "missing_columns")


def parse_file_readings(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Parse each line with a valid date and a known zone into a typed row.

    Invalid numbers become null, and duplicates are kept.
    """
    field_indexes = {
        f"{name}_at": (F.array_position("header", header_name) - 1).cast("int")
        for name, header_name in PUBLISHED_HEADERS.items()
    }
    lines = (
        with_header(repartition_for_parsing(files))
        .filter("missing_columns = ''")
        .withColumns(field_indexes)
        .select(
            "file_id",
            "grid_id",
            *field_indexes,
            F.posexplode(F.split("csv_text", _LINE_END_PATTERN)).alias("index", "line"),
        )
        .filter("index > 0")
    )
    split_lines = with_columns_computed_once(lines, fields=_split_fields(F.col("line")))
    raw_rows = with_columns_computed_once(
        split_lines,
        **{
            f"{name}_raw": _unquote(F.get("fields", f"{name}_at"))
            for name in PUBLISHED_HEADERS
        },
    )
    trimmed_rows = with_columns_computed_once(
        raw_rows,
        **{f"{name}_text": strip(F.col(f"{name}_raw")) for name in PUBLISHED_HEADERS},
    )
    typed_rows = trimmed_rows.select(
        "file_id",
        F.expr("index + 1 AS line_no"),
        "grid_id",
        F.col("zone_name_text").alias("zone_name"),
        parse_iso_date(F.col("obs_date_text")).alias("obs_date"),
        *(parse_decimal(F.col(f"{name}_text")).alias(name) for name in MEASURES),
    )
    valid_rows = typed_rows.filter("obs_date IS NOT NULL").join(
        zones.select(*SERIES_KEY), SERIES_KEY
    )
    return valid_rows.select("file_id", "line_no", *SERIES_DAY_KEY, *MEASURES)


def audit_files(files: DataFrame, zones: DataFrame) -> DataFrame:
    """Report whether each file's header is complete, and how many of its lines parse into readings."""
    data_line_count = F.regexp_count("csv_text", F.lit(r"\n(?!\r?\n|\z)"))
    header_checks = with_header(files).select(
        "file_id",
        "grid_id",
        F.expr("missing_columns = '' AS accepted"),
        "missing_columns",
        data_line_count.cast("bigint").alias("data_lines"),
    )
    parsed_counts = (
        parse_file_readings(files, zones)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("kept_lines"),
            F.expr("count_if(demand_mw IS NULL) AS null_demand_lines"),
        )
    )
    return header_checks.join(parsed_counts, "file_id", "left").fillna(
        0, ["data_lines", "kept_lines", "null_demand_lines"]
    )
