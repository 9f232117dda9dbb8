"""Column expressions for epoch timestamps and release dates, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source files use epoch seconds and the site writes milliseconds. Values at or above this are milliseconds.
MIN_MILLISECOND_TIMESTAMP = 10**11
MAX_EPOCH_SECONDS = 253_402_300_799
SECONDS_PER_DAY = 86_400

MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"
RELEASE_DATE_PATTERN = r"^([A-Za-z]+) ([0-9]{1,2}), ((?!0000)[0-9]{4})\z"


def is_milliseconds(ts: Column) -> Column:
    """Return true if an epoch timestamp is in milliseconds rather than seconds."""
    return ts >= MIN_MILLISECOND_TIMESTAMP


def whole_seconds(milliseconds: Column) -> Column:
    """Convert milliseconds to seconds using exact integer floor division."""
    return F.call_function("div", milliseconds, F.lit(1000)) - (
        milliseconds % 1000 < 0
    ).cast("int")


def epoch_seconds(ts: Column) -> Column:
    """Normalize an epoch timestamp in seconds or milliseconds to seconds."""
    return F.when(is_milliseconds(ts), whole_seconds(ts)).otherwise(ts)


def epoch_milliseconds(ts: Column) -> Column:
    """Normalize an epoch timestamp in seconds or milliseconds to milliseconds; null on negative overflow."""
    return F.when(is_milliseconds(ts), ts).otherwise(F.try_multiply(ts, F.lit(1000)))


def year_month(ts: Column) -> Column:
    """Return the UTC month of an epoch timestamp as `yyyymm`, or null if before 1970 or after 9999."""
    seconds = epoch_seconds(ts)
    day = F.date_from_unix_date((seconds / SECONDS_PER_DAY).cast("int"))
    return F.when(
        seconds.between(0, MAX_EPOCH_SECONDS), F.year(day) * 100 + F.month(day)
    )


def release_date(issue: Column | str) -> Column:
    """Parse a date like "March 9, 1999"; return null for other formats and invalid dates."""
    month_name, day, year = (
        F.regexp_extract(F.trim(issue), RELEASE_DATE_PATTERN, group)
        for group in (1, 2, 3)
    )
    month = F.find_in_set(F.lower(month_name), F.lit(MONTH_NAMES))
    return F.when(month > 0, F.concat_ws("-", year, month, day).try_cast("date"))
