"""Exceptions that fail a job."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class ValidationError(RuntimeError):
    """A table failed its checks and was not published."""


def require_columns(df: DataFrame, required_cols: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` listing any ``required_cols`` that are missing from ``df``."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing_cols)}"
        )
