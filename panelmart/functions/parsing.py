"""Parsing of raw text and double measures into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent, optional surrounding white space.
DECIMAL_PATTERN = r"^[ \t\n\r\f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f]*$"

# First run of four ASCII digits in a period label.
YEAR_PATTERN = r"[0-9]{4}"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number (NULL for NULL)."""
    return _as_col(c).rlike(DECIMAL_PATTERN)


def parse_decimal(c: Column | str, data_type: str = "string") -> Column:
    """Read a measure as double.

    Text converts only when it is a plain decimal number, so tokens such as
    ``NA``, ``7,5``, ``45%``, ``inf`` or the empty string give NULL. A double
    column passes through unchanged (NaN and sentinels included).
    """
    c = _as_col(c)
    if data_type != "string":
        return c.cast("double")
    # Spark's string-to-double cast trims surrounding white space itself.
    return F.when(is_decimal_text(c), c.try_cast("double"))


def whole_count(c: Column | str) -> Column:
    """Round a count to the nearest int, exact halves to the even neighbour.

    NULL, NaN or a value outside the 32-bit range gives NULL.
    """
    return F.rint(_as_col(c).cast("double")).try_cast("int")


def extract_year(c: Column | str) -> Column:
    """First four-digit run of a period label; empty string when none; NULL for NULL."""
    return F.regexp_extract(_as_col(c), YEAR_PATTERN, 0)
