"""Event-time and landing-time column expressions.

Event times arrive as ISO text (``2024-01-01T10:00:00.123Z``, millis optional)
or as browser date text (``Mon Jan 01 2024 01:00:00 GMT+0300 (zone name)``),
which is local wall time at the given offset. Both become UTC instants; any
other text, or null, gives null. All of it runs as JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Browser date text: weekday, then month day year time, then the GMT offset and
# an optional zone name in parentheses. The weekday and zone name are ignored.
BROWSER_TIME = r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2}) GMT([+-]\d{4})(?: \(.*\))?$"

ISO_WITH_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
ISO_WITHOUT_MILLIS = "yyyy-MM-dd'T'HH:mm:ssX"
BROWSER_PATTERN = "MMM dd yyyy HH:mm:ss Z"

# Raw file paths read <topic>/year=YYYY/month=MM/day=DD/<file>; the day is the landing day.
LANDING_DAY = r"year=(\d{4})/month=(\d{2})/day=(\d{2})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c: str | Column) -> Column:
    """Parse ISO or browser-style event time text into a UTC timestamp."""
    text = _col(c)
    wall = F.regexp_extract(text, BROWSER_TIME, 1)
    offset = F.regexp_extract(text, BROWSER_TIME, 2)
    browser = F.when(wall != "", F.try_to_timestamp(F.concat(wall, F.lit(" "), offset), F.lit(BROWSER_PATTERN)))
    return F.coalesce(iso_utc_time(text), browser)


def iso_utc_time(c: str | Column) -> Column:
    """Parse ISO text only (``...T...[.SSS]Z``); anything else, other offsets included, gives null."""
    text = _col(c)
    parsed = F.coalesce(F.try_to_timestamp(text, F.lit(ISO_WITH_MILLIS)), F.try_to_timestamp(text, F.lit(ISO_WITHOUT_MILLIS)))
    return F.when(text.endswith("Z"), parsed)


def utc_date_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd`` of a timestamp in UTC (the session runs in UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def landing_day(path: str | Column) -> Column:
    """``yyyy-MM-dd`` landing day read from a raw file path, null if absent."""
    p = _col(path)
    y = F.regexp_extract(p, LANDING_DAY, 1)
    return F.when(y != "", F.concat_ws("-", y, F.regexp_extract(p, LANDING_DAY, 2), F.regexp_extract(p, LANDING_DAY, 3)))


def batch_id(path: str | Column) -> Column:
    """Commit number ``yyyyMMdd`` of the landing day of a raw file, as a bigint."""
    p = _col(path)
    y = F.regexp_extract(p, LANDING_DAY, 1)
    digits = F.concat(y, F.regexp_extract(p, LANDING_DAY, 2), F.regexp_extract(p, LANDING_DAY, 3))
    return F.when(y != "", digits.cast("bigint"))


def landing_midnight(path: str | Column) -> Column:
    """00:00 UTC of the landing day of a raw file."""
    return F.to_timestamp(landing_day(path), "yyyy-MM-dd")
