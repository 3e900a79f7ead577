"""UTC timestamp and date expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Components of an ISO-8601 timestamp. Calendar date validation is left to the cast.
LOCAL_DATETIME_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,9})?"
)
_UTC_OFFSET_PATTERN = r"[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00)"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def epoch() -> Column:
    """1970-01-01T00:00:00Z."""
    return F.timestamp_seconds(F.lit(0))


def parse_instant(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.fraction]Z``, truncated to milliseconds; null if invalid."""
    return to_instant(F.when(text.rlike(rf"\A{LOCAL_DATETIME_PATTERN}Z\z"), text))


def parse_instant_leniently(text: Column) -> Column:
    """Like `parse_instant`, but also accept a ``+HH:MM`` offset or no zone (treated as UTC)."""
    zoned_text = F.when(
        text.rlike(rf"\A{LOCAL_DATETIME_PATTERN}(?:Z|{_UTC_OFFSET_PATTERN})\z"), text
    ).when(text.rlike(rf"\A{LOCAL_DATETIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return to_instant(zoned_text)


def to_instant(zoned_text: Column) -> Column:
    """Cast a zoned ISO-8601 string to a timestamp truncated to milliseconds; null if invalid."""
    return F.date_trunc("millisecond", zoned_text.try_cast("timestamp"))


def format_instant(instant: Column) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss.SSSZ``, omitting the fraction if it is 000."""
    seconds = _floor_div(F.unix_millis(instant), 1_000)
    millis = F.pmod(F.unix_millis(instant), 1_000)
    utc_datetime = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction = F.when(
        millis != 0, F.concat(F.lit("."), F.lpad(millis.cast("string"), 3, "0"))
    )
    return F.concat_ws(
        "", F.translate(utc_datetime.cast("string"), " ", "T"), fraction, F.lit("Z")
    )


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = _floor_div(F.unix_seconds(instant), SECONDS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def interval_start(instant: Column, seconds: int = SECONDS_PER_HOUR) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `instant`."""
    return F.timestamp_seconds(_floor_div(F.unix_seconds(instant), seconds) * seconds)


def _floor_div(dividend: Column, divisor: int) -> Column:
    return F.floor(dividend / divisor)
