"""Time handling that does not depend on the session time zone.

Incident times arrive as text and are read as UTC; calendar dates and hours are
taken in UTC by arithmetic on epoch microseconds, so results are the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Accepted incident time text: YYYY-MM-DD, optionally followed by a space or T
# and hh:mm:ss with up to nine fraction digits, and an optional trailing Z.
START_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?)?Z?\z"


def parse_utc_text(text: Column) -> Column:
    """Timestamp of an accepted time text, read as UTC; NULL for anything else.

    Fraction digits beyond microseconds are cut, a date alone means midnight.
    """
    day = F.regexp_extract(text, START_TIME_PATTERN, 1)
    clock = F.regexp_extract(text, START_TIME_PATTERN, 2)
    frac = F.regexp_extract(text, START_TIME_PATTERN, 3)
    iso = F.concat(
        day, F.lit(" "),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.lit("."), F.rpad(F.substring(frac, 1, 6), 6, "0"), F.lit("+00:00"),
    )
    parsed = F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))
    return F.when(text.rlike(START_TIME_PATTERN), parsed)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(utc_date(ts), "month")


def epoch_seconds(ts: Column) -> Column:
    """Seconds since the epoch as a double, microseconds kept."""
    return F.unix_micros(ts) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD hh:mm:ss`` in UTC, with ``.ffffff`` only when the fraction is not zero."""
    micros = F.unix_micros(ts)
    day = utc_date(ts).cast("string")
    of_day = micros - F.floor(micros / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)
    secs = F.floor(of_day / F.lit(MICROS_PER_SECOND))
    frac = of_day - secs * F.lit(MICROS_PER_SECOND)
    clock = F.format_string("%02d:%02d:%02d", F.floor(secs / 3600).cast("int"),
                            F.floor((secs % 3600) / 60).cast("int"), (secs % 60).cast("int"))
    text = F.concat(day, F.lit(" "), clock,
                    F.when(frac != 0, F.format_string(".%06d", frac.cast("int"))).otherwise(F.lit("")))
    return F.when(ts.isNotNull(), text)
