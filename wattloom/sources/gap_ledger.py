"""Read the ledger of missing days recorded by previous runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.dates import parse_day_first, parse_iso_date
from wattloom.operators.keyed import keep_latest


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return the latest entry per grid and day. Dates may be ISO or day-first; a null status becomes ``missing``."""
    raw_date = F.col("gap_date")
    entries = ledger.select(
        "grid_id",
        F.coalesce(parse_iso_date(raw_date), parse_day_first(raw_date)).alias(
            "gap_date"
        ),
        F.coalesce("gap_status", F.lit("missing")).alias("gap_status"),
        F.coalesce("entry_id", F.lit(0)).alias("entry_id"),
    )
    return keep_latest(
        entries.filter("gap_date IS NOT NULL"), ["grid_id", "gap_date"], "entry_id"
    ).drop("entry_id")
