"""Parse demand readings from the HTML tables of fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.columns import (
    GRID_DAY_KEY,
    MEASURES,
    PUBLISHED_HEADERS,
    SERIES_KEY,
    SERIES_DAY_KEY,
)
from wattloom.functions import markup
from wattloom.functions.dates import parse_day_first
from wattloom.functions.text import parse_grouped_decimal
from wattloom.operators.keyed import keep_latest
from wattloom.tuning import with_columns_computed_once

_PAGE_KEY = ["page_id", *GRID_DAY_KEY]
_SUCCESSFUL_RESPONSE = "http_status = 200 AND html IS NOT NULL"


def filter_valid_date_pages(pages: DataFrame) -> DataFrame:
    """Parse ``requested_date`` into ``obs_date`` and drop pages whose date is invalid."""
    return pages.withColumn(
        "obs_date", parse_day_first(F.col("requested_date"))
    ).filter("obs_date IS NOT NULL")


def _cell(index: Column) -> Column:
    return F.get("cells", index.cast("int"))


def parse_readings_by_position(pages: DataFrame, zones: DataFrame) -> DataFrame:
    """Parse dated pages by column position: an optional serial number, then zone, demand and load shed.

    All tables are searched, and only rows matching one of the grid's zones are kept. Rows with an invalid demand are
    dropped, and an invalid load shed defaults to 0. If a page lists a zone more than once, the last row is kept.
    """
    all_rows = markup.extract_page_rows(markup.strip_non_content("html"))
    rows = pages.filter(_SUCCESSFUL_RESPONSE).select(
        *_PAGE_KEY, F.posexplode(all_rows).alias("row_index", "row")
    )
    offset = ((F.size("cells") >= 4) & F.get("cells", 0).rlike(r"\A\p{Nd}++\z")).cast(
        "int"
    )
    readings = (
        with_columns_computed_once(rows, cells=markup.extract_cell_texts("row"))
        .filter("size(cells) >= 3")
        .select(
            *_PAGE_KEY,
            "row_index",
            _cell(offset).alias("zone_name"),
            parse_grouped_decimal(_cell(offset + 1)).alias("demand_mw"),
            F.coalesce(parse_grouped_decimal(_cell(offset + 2)), F.lit(0.0)).alias(
                "load_shed_mw"
            ),
        )
        .filter("demand_mw IS NOT NULL")
    )
    deduplicated = keep_latest(readings, [*_PAGE_KEY, "zone_name"], "row_index")
    return deduplicated.join(zones.select(*SERIES_KEY), SERIES_KEY).select(
        "page_id", "zone_name", *GRID_DAY_KEY, *MEASURES
    )


def parse_readings_by_header(pages: DataFrame) -> DataFrame:
    """Parse the second table of each dated page by header name, so column order does not matter.

    Zone names are not validated; only the ``Total`` row is dropped. Invalid numbers become null, and pages without a
    matching table yield no rows. Readings are deduplicated per series and day, keeping the last row of the latest page.
    """
    second_table = F.get(markup.tables(markup.strip_non_content("html")), 1)
    rows = (
        with_columns_computed_once(
            pages.filter(_SUCCESSFUL_RESPONSE),
            rows=markup.extract_table_rows(second_table),
        )
        .filter("size(rows) > 1")
        .select(
            *_PAGE_KEY,
            "rows",
            markup.extract_cell_texts(F.get("rows", 0)).alias("header"),
        )
        .select(*_PAGE_KEY, "header", F.posexplode("rows").alias("row_index", "row"))
        .filter("row_index > 0")
    )
    positions = {
        name: F.array_position("header", PUBLISHED_HEADERS[name]) - 1
        for name in ("zone_name", *MEASURES)
    }
    readings = (
        with_columns_computed_once(
            rows,
            cells=markup.extract_cell_texts("row"),
            is_titled=F.least(*positions.values()) >= 0,
        )
        .filter("is_titled AND size(cells) >= 3")
        .select(
            *_PAGE_KEY,
            "row_index",
            _cell(positions["zone_name"]).alias("zone_name"),
            *(
                parse_grouped_decimal(_cell(positions[name])).alias(name)
                for name in MEASURES
            ),
        )
        .filter("zone_name != 'Total'")
    )
    return keep_latest(readings, SERIES_DAY_KEY, "page_id", "row_index").select(
        *SERIES_DAY_KEY, *MEASURES
    )
