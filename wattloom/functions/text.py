"""Strict parsing and normalisation of manually entered names and numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` leaves.

    Searching the whitespace character list costs more than scanning the row, so trimming is skipped for text
    that starts and ends with visible ASCII.
    """
    has_visible_ascii_ends = text.between("!", "~") & F.substring(text, -1, 1).between(
        "!", "~"
    )
    return F.when(has_visible_ascii_ends, text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above every number, so it would pass any lower bound."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign and exponent, or return null. A plain cast would accept ``12d``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_grouped_decimal(text: Column) -> Column:
    """Parse a decimal that uses commas as thousands separators."""
    return parse_decimal(F.replace(text, F.lit(",")))


def slugify(name: Column | str) -> Column:
    """Lowercase a name and replace spaces and hyphens with underscores."""
    return F.translate(F.lower(name), " -", "__")
