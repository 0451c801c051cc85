"""Date functions that are independent of the session's time zone and time parser policy."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _swap_day_and_year(text: Column) -> Column:
    return F.array_join(F.reverse(F.split(text, "-")), "-")


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null for invalid input."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day_first(text: Column) -> Column:
    """Parse a date in strict ``dd-MM-yyyy`` format, returning null for invalid input."""
    return parse_iso_date(_swap_day_and_year(text))


def format_day_first(day: Column) -> Column:
    """Format a date as ``dd-MM-yyyy``, the format used in page requests."""
    return _swap_day_and_year(day.cast("string"))


def to_local_date(instant: datetime, time_zone: Column) -> Column:
    """Return the local date of ``instant`` in ``time_zone``."""
    utc_timestamp = F.lit(
        instant.astimezone(timezone.utc).replace(tzinfo=None).isoformat()
    ).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), time_zone, utc_timestamp).cast("date")


def calendar_features(day: Column, weekend_days: Sequence[int]) -> dict[str, Column]:
    """Return the calendar features derived from ``day``. Weekdays are numbered from Monday = 0."""
    weekday = F.weekday(day)
    return {
        "day_of_week": weekday,
        "month": F.month(day),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "is_weekend": weekday.isin(list(weekend_days)).cast("int"),
    }


def calendar_arrays(
    dates: np.ndarray, weekend_days: Sequence[int]
) -> dict[str, np.ndarray]:
    """Compute the same features as ``calendar_features`` for a NumPy array of ``datetime64`` dates."""
    weekday = (dates.astype(int) + 3) % 7
    months = dates.astype("datetime64[M]")
    return {
        "day_of_week": weekday,
        "month": months.astype(int) % 12 + 1,
        "day_of_month": (dates - months).astype(int) + 1,
        "day_of_year": (dates - dates.astype("datetime64[Y]")).astype(int) + 1,
        "is_weekend": np.isin(weekday, list(weekend_days)).astype(int),
    }


def split_name(day: Column, train_end: date, validation_end: date) -> Column:
    """Return the dataset split for a date: ``train``, ``validation`` or ``test``."""
    return (
        F.when(day <= train_end, "train")
        .when(day <= validation_end, "validation")
        .otherwise("test")
    )
