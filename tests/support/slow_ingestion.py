"""Reference ingestion that reads one document at a time with the standard library's HTML, CSV and JSON parsers."""

import csv
import json
import math
import re
from datetime import datetime, timedelta
from functools import cache
from html.parser import HTMLParser
from operator import itemgetter

from tests.support.compare import group_by_key, index_by_key, select_fields
from wattloom.columns import (
    GRID_DAY_KEY,
    MEASURES,
    PUBLISHED_HEADERS,
    SERIES_KEY,
    SERIES_DAY_KEY,
)


def parse_number(text):
    try:
        value = float(text)
    except (TypeError, ValueError):
        return None
    return value if math.isfinite(value) else None


def parse_date(text, date_format="%Y-%m-%d"):
    try:
        parsed = datetime.strptime(text, date_format).date()
    except (TypeError, ValueError):
        return None
    return parsed if parsed.strftime(date_format) == text else None


def date_range(start_date, end_date):
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


class _TableParser(HTMLParser):
    """Parses an HTML page into nested lists of tables, rows and cell text."""

    def __init__(self, html):
        super().__init__()
        self.tables, self._row, self._cell = [], [], []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self._row = []
        elif tag in ("td", "th"):
            self._cell = []

    def handle_data(self, data):
        self._cell.append(data.strip())

    def handle_endtag(self, tag):
        if tag in ("td", "th"):
            self._row.append(" ".join(filter(None, self._cell)))
        elif tag == "tr":
            self.tables[-1].append(self._row)


def dated_pages(inputs):
    pages = sorted(
        index_by_key(inputs.rows("demand_pages"), "page_id").values(),
        key=itemgetter("page_id"),
    )
    pages_with_dates = [
        page | {"obs_date": parse_date(page["requested_date"], "%d-%m-%Y")}
        for page in pages
    ]
    return [page for page in pages_with_dates if page["obs_date"]]


def _parse_fetched_pages(inputs):
    successful_pages = [
        page
        for page in dated_pages(inputs)
        if page["http_status"] == 200 and page["html"]
    ]
    return [(page, _TableParser(page["html"]).tables) for page in successful_pages]


@cache
def page_readings(inputs):
    zones = index_by_key(inputs.rows("grid_zones"), *SERIES_KEY)
    readings = []
    for page, tables in _parse_fetched_pages(inputs):
        for cells in (row for table in tables for row in table if len(row) >= 3):
            zone_name, *measure_cells = (
                cells[1:4] if len(cells) >= 4 and cells[0].isdigit() else cells[:3]
            )
            demand, load_shed = (
                parse_number(text.replace(",", "")) for text in measure_cells
            )
            if (page["grid_id"], zone_name) in zones and demand is not None:
                values = {
                    "zone_name": zone_name,
                    "demand_mw": demand,
                    "load_shed_mw": load_shed or 0.0,
                }
                readings.append(select_fields(page, "page_id", *GRID_DAY_KEY) | values)
    return list(index_by_key(readings, "page_id", "zone_name").values())


def recovered_readings(inputs):
    ledger = index_by_key(inputs.rows("load_gap_ledger"), "grid_id", "gap_date")
    readings = []
    for page, tables in _parse_fetched_pages(inputs):
        if (
            (page["grid_id"], page["obs_date"]) not in ledger
            or len(tables) < 2
            or not tables[1]
        ):
            continue
        header, *body = tables[1]
        if set(header) >= {"Zone Name", "Demand (MW)", "Load shed (MW)"}:
            for row in (dict(zip(header, cells)) for cells in body if len(cells) >= 3):
                values = {
                    name: parse_number(
                        row.get(PUBLISHED_HEADERS[name], "").replace(",", "")
                    )
                    for name in MEASURES
                }
                readings.append(
                    select_fields(page, *GRID_DAY_KEY)
                    | {"zone_name": row.get("Zone Name")}
                    | values
                )
    return [
        row
        for row in index_by_key(readings, *SERIES_DAY_KEY).values()
        if row["zone_name"] not in ("Total", None)
    ]


def valid_readings(inputs):
    readings_by_page = group_by_key(page_readings(inputs), "page_id").values()
    return [
        row
        for rows in readings_by_page
        if any(row["demand_mw"] >= 50 for row in rows)
        for row in rows
    ]


@cache
def collected_demand(inputs):
    finite_readings = [
        row
        for row in inputs.rows("demand_readings")
        if parse_number(row["demand_mw"]) is not None
    ]
    stored_readings = inputs.replacing(demand_readings=finite_readings).rows(
        "current_readings"
    )
    collected = [
        select_fields(row, *SERIES_DAY_KEY, *MEASURES) | {"is_new": False}
        for row in stored_readings
    ]
    candidates = group_by_key(valid_readings(inputs), *GRID_DAY_KEY)
    zones = group_by_key(inputs.rows("grid_zones"), "grid_id")
    for probe in inputs.rows("dates_to_probe"):
        rows = index_by_key(
            candidates[probe["grid_id"], probe["probe_date"]], "zone_name"
        ).values()
        if len(rows) == len(zones[probe["grid_id"]]):
            collected += [
                select_fields(row, *SERIES_DAY_KEY, *MEASURES) | {"is_new": True}
                for row in rows
            ]
    return collected


def rebuilt_ledger(inputs):
    probes_by_grid, gaps_by_grid = (
        group_by_key(inputs.rows(name), "grid_id")
        for name in ("dates_to_probe", "load_gap_ledger")
    )
    ledger = []
    for grid_id, rows in group_by_key(collected_demand(inputs), "grid_id").items():
        observed_dates = {row["obs_date"] for row in rows}
        candidate_dates = [row["probe_date"] for row in probes_by_grid[grid_id]] + [
            row["gap_date"] for row in gaps_by_grid[grid_id]
        ]
        for gap_date in {
            *date_range(min(observed_dates), max(observed_dates)),
            *candidate_dates,
        } - observed_dates:
            status = (
                "historical_missing"
                if gap_date < max(observed_dates)
                else "not_yet_available"
            )
            ledger.append(
                {"grid_id": grid_id, "gap_date": gap_date, "gap_status": status}
            )
    return ledger


def read_header_and_lines(file):
    """Return a CSV file's parsed header and its unparsed data lines."""
    header_line, *data_lines = re.split(
        r"\r?\n", (file["csv_text"] or "").removeprefix("\N{BYTE ORDER MARK}")
    )
    return next(csv.reader([header_line])), data_lines


@cache
def file_readings(inputs):
    zones = index_by_key(inputs.rows("grid_zones"), *SERIES_KEY)
    readings = []
    for file in sorted(inputs.rows("demand_files"), key=itemgetter("file_id")):
        header, lines = read_header_and_lines(file)
        if not set(header) >= set(PUBLISHED_HEADERS.values()):
            continue
        for line_no, line in enumerate(lines, 2):
            fields = next(csv.reader([line])) + [""] * len(header)
            row = {
                name: fields[header.index(header_name)].strip()
                for name, header_name in PUBLISHED_HEADERS.items()
            }
            row |= {
                "obs_date": parse_date(row["obs_date"]),
                **{name: parse_number(row[name]) for name in MEASURES},
            }
            if row["obs_date"] and (file["grid_id"], row["zone_name"]) in zones:
                readings.append(
                    select_fields(file, "file_id", "grid_id")
                    | {"line_no": line_no}
                    | row
                )
    return readings
