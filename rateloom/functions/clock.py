"""UTC date and time arithmetic on epoch seconds, which is cheap and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 604_800

_ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd[ HH:mm[:ss[.SSSSSSSSS]]]XXX"


def period_number(ts: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and ``ts``."""
    return F.floor(F.unix_seconds(ts) / period_seconds)


def period_start(ts: Column | str, period_seconds: int) -> Column:
    """Truncate ``ts`` to the start of its period, such as the UTC minute, hour or day."""
    return F.timestamp_seconds(period_number(ts, period_seconds) * period_seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_seconds(end) - F.unix_seconds(start)


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(period_number(ts, HOUR), F.lit(24))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Return the UTC date, month, day of month and hour of ``ts``, keyed by column name."""
    date = utc_date(ts)
    return {
        "date": date,
        "month": F.month(date).cast("bigint"),
        "day": F.dayofmonth(date).cast("bigint"),
        "hour": utc_hour(ts),
    }


def timestamp_from_date_hour(date: Column | str, hour: Column | int = 0) -> Column:
    """Return the timestamp at the start of ``hour`` on the given UTC date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY + hour * HOUR)


def format_utc(ts: Column | str, date_pattern: str) -> Column:
    """Format ``ts`` in UTC as ``<date_pattern> HH:mm:ss``."""
    fields = (
        utc_hour(ts),
        F.pmod(period_number(ts, MINUTE), F.lit(60)),
        F.pmod(F.unix_seconds(ts), F.lit(60)),
    )
    time_of_day = F.concat_ws(
        ":", *(F.lpad(field.cast("string"), 2, "0") for field in fields)
    )
    return F.concat(F.date_format(utc_date(ts), date_pattern), F.lit(" "), time_of_day)


def coerce_timestamp(value: Column) -> Column:
    """Convert a view's time column to a timestamp, regardless of the session time zone.

    Timestamps are unchanged. Dates, ``timestamp_ntz`` values and ISO strings without an offset are interpreted as UTC.
    Unparseable values become null.
    """
    text = F.replace(value.cast("string"), F.lit("T"), F.lit(" "))
    parsed = (
        F.try_to_timestamp(candidate, F.lit(_ISO_TIMESTAMP_FORMAT))
        for candidate in (F.concat(text, F.lit("Z")), text)
    )
    return F.when(
        F.typeof(value) == "timestamp", value.try_cast("timestamp")
    ).otherwise(F.coalesce(*parsed))
