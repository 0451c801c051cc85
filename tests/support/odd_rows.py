"""Synthetic grids covering edge cases that the sample tables may lack.

All data is made up for the tests, including the deliberately malformed pages, files and payloads.
"""

import json
import math
import random
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from itertools import count

from wattloom.columns import ROLE_FEATURES, TOTAL_ZONE, WEATHER_FEATURES

LAST_DAY = date(2026, 9, 24)
EARLY_TIMESTAMP = datetime(2026, 8, 1, tzinfo=timezone.utc)
LATE_TIMESTAMP = datetime(2026, 9, 1, tzinfo=timezone.utc)
HEADER = ("Zone Name", "Demand (MW)", "Load shed (MW)")


def day(offset):
    """Return the date ``offset`` days from the last stored day."""
    return LAST_DAY + timedelta(offset)


def html_rows(*rows):
    return "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )


def html_page(*rows, header=HEADER):
    return f"<table>{html_rows(('Banner', 'Day', 'x'))}</table><table>{html_rows(header, *rows)}</table>"


def build_weather_response(days, **overrides):
    names = [
        "temperature_2m_max",
        "temperature_2m_min",
        "temperature_2m_mean",
        "precipitation_sum",
        "rain_sum",
    ]
    daily = {
        "time": list(map(str, days)),
        **{name: [20.5 + len(days)] * len(days) for name in names},
        **overrides,
    }
    return json.dumps({"daily": daily})


class GridBuilder:
    """Appends the rows of one grid to a set of tables. IDs increase in call order."""

    _ids = count(10**12)

    def __init__(self, tables, grid_id, zones, time_zone="UTC", calendar_id=1):
        self.tables = tables
        self.grid_id = grid_id
        self.zones = zones
        self._random = random.Random(grid_id)
        self.add(
            "grids",
            grid_name=f"Ünï-Test ΣΑΣ {grid_id}",
            calendar_id=calendar_id,
            time_zone=time_zone,
        )
        for name, strategy in zones.items():
            self.add("grid_zones", zone_name=name, strategy=strategy)

    def add(self, table, id_column=None, copies=1, **values):
        row = {
            "grid_id": self.grid_id,
            **({id_column: next(self._ids)} if id_column else {}),
            **values,
        }
        self.tables[table] += [row] * copies

    def reading(
        self, zone, obs_date, demand, load_shed=0.0, landed_at=EARLY_TIMESTAMP, copies=1
    ):
        values = {
            "obs_date": obs_date,
            "demand_mw": demand,
            "load_shed_mw": load_shed,
            "landed_at": landed_at,
        }
        self.add("demand_readings", "reading_id", copies, zone_name=zone, **values)

    def history(self, zone, offsets, level=600.0):
        for offset in offsets:
            demand = level * (
                1 + 0.2 * math.sin(offset / 58) + 0.03 * (offset % 7)
            ) + self._random.gauss(0, level / 50)
            self.reading(zone, day(offset), demand, float(self._random.randrange(20)))

    def weather(self, offsets, **overrides):
        for offset in offsets:
            values = {
                name: self._random.uniform(0, 30) for name in WEATHER_FEATURES
            } | overrides
            self.add("weather_days", "weather_id", obs_date=day(offset), **values)

    def model(self, zone, role, version="1"):
        features = self._random.sample(ROLE_FEATURES[role], len(ROLE_FEATURES[role]))
        self.add(
            "model_versions",
            "version_id",
            zone_name=zone,
            model_role=role,
            model_name=f"{self.grid_id}-{zone}-{role}",
            version_text=version,
            alpha=0.01,
            features=features,
            weights=[self._random.uniform(0.05, 0.15) for _ in features],
            intercept=3.0,
            registered_at=EARLY_TIMESTAMP,
        )

    def models(self):
        for zone in (*self.zones, TOTAL_ZONE):
            for role in ROLE_FEATURES:
                self.model(zone, role)

    def complete(self, offsets):
        """Populate the grid with readings, weather and models."""
        for zone in self.zones:
            self.history(zone, offsets)
        self.weather(offsets)
        self.models()

    def fix(self, zone, offset, kind, demand=None):
        self.add(
            "known_fixes",
            zone_name=zone,
            obs_date=day(offset),
            fix_kind=kind,
            demand_mw=demand,
        )

    def page(self, requested_date, html, status=200, copies=1):
        date_text = (
            f"{day(requested_date):%d-%m-%Y}"
            if isinstance(requested_date, int)
            else requested_date
        )
        self.add(
            "demand_pages",
            "page_id",
            copies,
            requested_date=date_text,
            http_status=status,
            html=html,
            fetched_at=LATE_TIMESTAMP,
        )

    def file(self, csv_text):
        self.add(
            "demand_files",
            "file_id",
            file_name="export.csv",
            csv_text=csv_text,
            landed_at=LATE_TIMESTAMP,
        )

    def payload(self, feed, text, copies=1):
        self.add(
            "weather_payloads",
            "payload_id",
            copies,
            feed=feed,
            payload=text,
            fetched_at=LATE_TIMESTAMP,
        )

    def gap(self, date_text, status=None):
        self.add("gap_ledger", "entry_id", gap_date=date_text, gap_status=status)

    def request(self, zone, forecast_date, copies=1):
        values = {"zone_name": zone, "forecast_date": forecast_date}
        self.add(
            "forecast_requests",
            "request_id",
            copies,
            requested_at=LATE_TIMESTAMP,
            **values,
        )


def build_small_grid():
    """Build grid 1 with a ridge zone, a baseline zone and clean data from late 2024 onward."""
    tables = defaultdict(list)
    GridBuilder(tables, 1, {"North": "ridge", "South": "baseline"}).complete(
        range(-760, 1)
    )
    tables["holiday_dates"] = [
        {"calendar_id": 1, "holiday_date": day(offset)} for offset in range(-700, 9, 39)
    ]
    return tables


def _add_short_and_empty_grids(tables):
    for length in (1, 2, 28, 29, 30, 31, 32):
        GridBuilder(tables, 90_000 + length, {"A": "ridge", "B": "baseline"}).complete(
            range(1 - length, 1)
        )
    GridBuilder(tables, 90_100, {"Silent": "ridge"}).page(
        1, html_page(("Silent", 500, 1))
    )
    grid_without_zones = GridBuilder(tables, 90_101, {})
    grid_without_zones.reading("Stray", date(2019, 6, 1), 100.0)
    grid_without_zones.page(1, html_page(("Stray", 500, 1)))
    GridBuilder(tables, 90_102, {"A": "ridge"}).reading("A", None, 100.0)
    GridBuilder(tables, 90_103, {"Ahead": "ridge"}, "Pacific/Pago_Pago").complete(
        range(-40, 12)
    )
    GridBuilder(tables, 90_104, {"Stale": "ridge"}, calendar_id=-1).complete(
        range(-330, -280)
    )
    backfilled_grid = GridBuilder(
        tables, 90_105, {"A": "ridge", "B": "ridge", "C": "ridge"}
    )
    backfilled_grid.complete(range(-90, -50))
    backfilled_grid.reading("A", day(-95), 640.0, landed_at=LATE_TIMESTAMP)
    revised_grid = GridBuilder(tables, 90_106, {"A": "ridge", "B": "ridge"})
    revised_grid.complete(range(-90, -50))
    revised_grid.fix("A", -61, "load_shed")
    revised_grid.reading("A", day(-60), None, 333.0, landed_at=LATE_TIMESTAMP)
    # The lookback window of these forecasts is interpolated from readings more than half a year earlier.
    long_gap_grid = GridBuilder(
        tables, 90_107, {"Paused": "ridge", "Withheld": "ridge", "Fading": "baseline"}
    )
    long_gap_grid.complete(range(-600, -250))
    long_gap_grid.weather(range(-250, 1))
    long_gap_grid.history("Paused", range(-4, 1))
    long_gap_grid.history("Withheld", range(-250, 1))
    long_gap_grid.history("Fading", range(-250, 1), level=9.0)
    for offset in range(-230, -3):
        long_gap_grid.reading("Withheld", day(offset), None)


def _add_edge_case_series(tables):
    zone_names = [
        'Quoted "Bay", East',
        "Flat",
        "Zeros",
        "Negative",
        "Nulls",
        "Withdrawn",
        "\U0001d54f wide",
        "\uff21 full",
    ]
    grid = GridBuilder(
        tables, 90_200, dict.fromkeys(zone_names, "ridge"), "Pacific/Kiritimati"
    )
    quoted_zone = zone_names[0]
    offsets = range(-1100, 1)
    grid.history(
        quoted_zone, [offset for offset in offsets if not -500 < offset < -420]
    )
    grid.history("Negative", offsets, level=-80.0)
    grid.history(zone_names[6], range(-250, 1))
    grid.history(zone_names[7], offsets)
    for offset in offsets:
        grid.reading("Flat", day(offset), 512.25)
        grid.reading("Zeros", day(offset), 0.0)
    grid.reading("Nulls", day(-3), math.nan, None)
    grid.reading("Withdrawn", day(-60), 70.0)
    grid.reading("Withdrawn", day(-60), None, landed_at=LATE_TIMESTAMP)
    grid.reading(
        f"\u3000{quoted_zone}\x85\t",
        day(-460),
        650.0,
        landed_at=LATE_TIMESTAMP,
        copies=3,
    )
    grid.reading(quoted_zone, day(-1100), math.inf, -math.inf)
    grid.reading(quoted_zone, day(-100), None, None)
    grid.reading(f"\u200b{quoted_zone}", day(-5), 1.0)
    grid.reading(None, day(-5), 1.0)
    grid.reading("", day(-5), 1.0)
    for offset in (-1100, -500, -450, -99, -51, -50, 0):
        grid.fix(quoted_zone, offset, "load_shed")
    for offset, demand in ((-50, 610.0), (-49, math.nan), (-48, None), (-450, 1.0)):
        grid.fix(quoted_zone, offset, "demand", demand)
    grid.weather(offsets, rain_mm=0.1)
    grid.weather([0], temperature_min_c=math.nan)
    grid.add("weather_days", "weather_id", obs_date=None)
    for zone in (quoted_zone, "Zeros", "Negative"):
        for version in ("9", "10", "2"):
            grid.model(zone, "anchor", version)
        grid.model(zone, "bridge")
    for zone in (
        quoted_zone,
        "Flat",
        "Zeros",
        "Negative",
        "Nulls",
        " Flat",
        None,
        TOTAL_ZONE,
    ):
        for forecast_date in (day(-10), day(-450), day(-700), day(5), None):
            grid.request(zone, forecast_date, copies=2)


def _add_malformed_documents(tables):
    grid = GridBuilder(
        tables,
        90_300,
        {"Mills & Docks": "ridge", "Kiln's, Reach": "baseline"},
        "Asia/Kathmandu",
    )
    mills = "Mills &amp; Docks"
    kiln = "Kiln&apos;s&comma; Reach"
    for zone in grid.zones:
        grid.history(
            zone,
            [offset for offset in range(-60, 1) if offset not in (-20, -19, -18, -17)],
        )
    grid.weather(
        [offset for offset in range(-60, -6) if offset not in (-40, -39, -30, -29)]
    )
    grid.models()

    formatted_row = "<TR class='a>b'><TH>7</TH><TD title=\"x>y\"><b>Mills</b><br/>&#38;&nbsp;<i> Docks</i></TD>"
    formatted_row += "<td> 1,2e2 </td><td>?</td></TR>"
    hidden_rows = f"<!-- {html_rows((mills, 1, 1))} --><script>'{html_rows((mills, 2, 2))}'</script>"
    grid.page(1, f"<table>{formatted_row}{hidden_rows}</table>")
    grid.page(
        1,
        html_page((kiln, 640, 3), (kiln, "+.65e3", 4), (kiln, "12d", 5), (kiln, 7)),
        copies=2,
    )
    grid.page(1, html_page((mills, 0, 0), (kiln, 49.9, 0)))
    grid.page(2, html_page((mills, 600, 0)))
    grid.page(2, html_page((kiln, 600, 0)), status=503)
    grid.page(
        3,
        html_page(
            ("1", mills, 50, 0),
            ("2", kiln, 0, "1e999"),
            ("x", kiln, 9, 9),
            (kiln, "NaN", 0),
        ),
    )
    grid.page(4, html_page((mills, 0, 0), (kiln, 0, 0)))
    grid.page(5, html_page((mills, 700, 0), (kiln, 700, 0)))
    reordered_header = ("No", "Load shed (MW)", "Zone Name", "Demand (MW)")
    retry_page = html_page(
        (1, 5, "Elsewhere", 90),
        (2, "-", mills),
        ("", 5, "Total", 90),
        header=reordered_header,
    )
    grid.page(-20, retry_page.removesuffix("</table>"))
    grid.page(
        -19,
        html_page((mills, 600, 0), header=("Zone", "Demand (MW)", "Load shed (MW)")),
    )
    grid.page(-18, html_page((mills, "n/a", "")))
    for html in (None, "", "<table><tr><td>cut"):
        grid.page(-17, html)
    for requested_date in (
        None,
        "",
        "31-02-2026",
        "5-9-2026",
        "2026-09-25",
        "25-09-2026\n",
    ):
        grid.page(requested_date, html_page((mills, 600, 0), (kiln, 600, 0)))

    for offset in (-400, -20, -19, -18, -17, -16, 1, 2, 40):
        grid.gap(str(day(offset)), "not_yet_available")
    for text in (
        f"{day(2):%d-%m-%Y}",
        " 2026-01-01",
        "2026-1-1",
        "2026-02-30",
        "0000-01-01",
        "2026-01-01\n",
        None,
    ):
        grid.gap(text)

    header = "Date,Zone Name,Demand (MW),Load shed (MW)"
    for text in (
        None,
        "",
        "\n",
        header,
        f" {header}\n2026-01-01,Mills & Docks,1,1",
        f"\n{header}\nx",
    ):
        grid.file(text)
    lines = [
        '\ufeff"Zone Name",Demand (MW),Date,"a ""b"", c",Load shed (MW),Date',
        '"Kiln\'s, Reach","1,234",2026-09-04,"x, ""y""", 5. ,2026-09-05',
        "",
        "\xa0Mills & Docks\t,-.5E+1, 2026-09-24 ",
        "Mills & Docks,0x10,2026-09-23,,Infinity,,surplus",
        "Mills & Docks,1,2026-9-22,,1",
        " ",
        "Mills & Docks,7,2026-09-24,,1e400",
    ]
    grid.file("\r\n".join(lines))
    grid.file("\n".join(lines[:2]) + "\n\n")

    grid.payload(
        "archive",
        build_weather_response(
            [day(-40), "soon", None, day(-40), 20260101], rain_sum=[1, None]
        ),
        copies=2,
    )
    grid.payload(
        "archive",
        build_weather_response([day(offset) for offset in range(-6, 2)], rain_sum=None),
    )
    grid.payload(
        "recent", build_weather_response([day(offset) for offset in range(-45, 5)])
    )
    valid_json = build_weather_response([day(-30)])
    for text in (
        None,
        "",
        "null",
        "[]",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        valid_json.replace('"', "'"),
    ):
        grid.payload("archive", text)
    for suffix in (',"x":1', f",{valid_json}", '],"x":[1'):
        grid.payload("archive", valid_json + suffix)
    for daily in (
        None,
        "none",
        [],
        {},
        {"time": []},
        {"time": "2026-08-25"},
        {"rain_sum": [1]},
    ):
        grid.payload("archive", json.dumps({"daily": daily}))


def build_edge_case_tables():
    """Return the rows of all edge-case grids, keyed by table name."""
    tables = defaultdict(list)
    _add_short_and_empty_grids(tables)
    _add_edge_case_series(tables)
    _add_malformed_documents(tables)
    return tables
