"""Parsing of mixed-format dates and epoch timestamps, independent of the session time zone."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000

# Epoch milliseconds of 0001-01-01T00:00:00.000Z and 9999-12-31T23:59:59.999Z.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

_YEAR = r"(?!0000)\d{4}"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"\d\d?"


class DateFormat(NamedTuple):
    """A date format with its name, Spark datetime pattern and matching regex (``shape``)."""

    name: str
    pattern: str
    shape: str

    def read(self, text: Column) -> Column:
        """Parse the entire string as a date in this format, returning null on failure.

        Spark throws a Java exception for each failed parse, which costs far more than the parse.
        Checking the regex first avoids parsing strings in other formats.
        """
        return F.when(
            text.rlike(rf"^{self.shape}\z"), F.try_to_date(text, self.pattern)
        )


# Accepted date formats, in order of precedence.
ISO = DateFormat("Y-M-D", "yyyy-M-d", f"{_YEAR}-{_MONTH}-{_DAY}")
MONTH_FIRST = DateFormat("M/D/Y", "M/d/yyyy", f"{_MONTH}/{_DAY}/{_YEAR}")
MONTH_NAME = DateFormat("D-Mon-Y", "d-MMM-yyyy", f"{_DAY}-[A-Za-z]{{3}}-{_YEAR}")
DAY_FIRST = DateFormat("D/M/Y", "d/M/yyyy", f"{_DAY}/{_MONTH}/{_YEAR}")
DATE_FORMATS = (ISO, MONTH_FIRST, MONTH_NAME, DAY_FIRST)


def read_date(text: Column) -> Column:
    """Parse cleaned text with the first matching date format, so 03/04/2025 is 4 March."""
    return F.coalesce(*(date_format.read(text) for date_format in DATE_FORMATS))


def date_format_name(text: Column) -> Column:
    """Return the name of the format :func:`read_date` uses for the text, or null if none match."""
    return F.coalesce(
        *(F.when(fmt.read(text).isNotNull(), fmt.name) for fmt in DATE_FORMATS)
    )


def epoch_ms_to_timestamp(epoch_ms: Column, unit_ms: int = MS_PER_SECOND) -> Column:
    """Convert epoch milliseconds to a timestamp floored to ``unit_ms``; null outside years 1-9999."""
    floored_ms = epoch_ms - F.pmod(epoch_ms, F.lit(unit_ms))
    return F.when(
        epoch_ms.between(_MIN_EPOCH_MS, _MAX_EPOCH_MS), F.timestamp_millis(floored_ms)
    )


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_millis(timestamp) / (24 * MS_PER_HOUR)).cast("int")
    )
