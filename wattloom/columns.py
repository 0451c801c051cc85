"""Keys, labels and feature lists shared across the library."""

GRID_KEY = ["grid_id"]
GRID_DAY_KEY = ["grid_id", "obs_date"]
SERIES_KEY = ["grid_id", "zone_name"]
SERIES_DAY_KEY = ["grid_id", "zone_name", "obs_date"]

# Per-series window ordered by date. Partition size is bounded because a series has at most one row per day.
SERIES_WINDOW_SPEC = "PARTITION BY grid_id, zone_name ORDER BY obs_date"
OVER_SERIES = f"OVER ({SERIES_WINDOW_SPEC})"

# Zone name used for a grid's total when it is listed alongside the grid's zones.
TOTAL_ZONE = "National"

MEASURES = ["demand_mw", "load_shed_mw"]
PANEL_FLAGS = ["is_anomaly", "is_imputed", "is_interpolated"]
PANEL_COLUMNS = [*SERIES_DAY_KEY, *MEASURES, *PANEL_FLAGS]
WEATHER_FEATURES = [
    "temperature_max_c",
    "temperature_min_c",
    "temperature_mean_c",
    "precipitation_mm",
    "rain_mm",
]
CALENDAR_FEATURES = [
    "day_of_week",
    "month",
    "day_of_month",
    "day_of_year",
    "is_weekend",
    "is_holiday",
    "trend_days",
]

# Column headers in the grid operators' exports and web pages.
PUBLISHED_HEADERS = {
    "obs_date": "Date",
    "zone_name": "Zone Name",
    "demand_mw": "Demand (MW)",
    "load_shed_mw": "Load shed (MW)",
}

# Map each feature name to its lookback in days.
ANCHOR_LAGS = {f"lag_{days}_day": days for days in (1, 7, 14)}
BRIDGE_LAGS = {f"lag_{days}_day": days for days in (1, 2, 3, 7, 14, 21, 30)}
ROLLING_MEANS = {f"rolling_{days}_day_mean": days for days in (7, 14, 30)}
LOOKBACK_DAYS = max(*BRIDGE_LAGS.values(), *ROLLING_MEANS.values())

# The anchor model predicts next-day demand directly from data available on the current day.
ANCHOR_FEATURES = [
    *MEASURES,
    *CALENDAR_FEATURES,
    *WEATHER_FEATURES,
    *ANCHOR_LAGS,
    *ROLLING_MEANS,
    "load_shed_lag_1_day",
]
ANCHOR_FEATURES_WITHOUT_WEATHER = [
    name for name in ANCHOR_FEATURES if name not in WEATHER_FEATURES
]
ANCHOR_LABEL = "next_day_demand_mw"

# The bridge model uses only autoregressive and calendar features, so it can forecast recursively.
BRIDGE_FEATURES = [*BRIDGE_LAGS, *ROLLING_MEANS, *CALENDAR_FEATURES]
BRIDGE_LABEL = "target_demand"

ROLE_FEATURES = {"anchor": ANCHOR_FEATURES, "bridge": BRIDGE_FEATURES}
