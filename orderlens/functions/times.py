"""Time parsing and calendar bucketing.

Stored times are zoneless UTC (``TIMESTAMP_NTZ``) cut to milliseconds. Report
buckets are calendar dates in a named zone, whose rules (including historical
daylight-saving jumps) come from ``convert_timezone``, never a fixed offset.
None of these expressions depend on ``spark.sql.session.timeZone``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an explicit offset: date, hour:minute, optional
# seconds and fraction (any number of digits), then 'Z' or +hh:mm / +hhmm / +hh.
ISO_WITH_OFFSET = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2})(:\d{2})?(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)$"
)


_EPOCH = "1970-01-01 00:00:00"


def iso_to_utc_ms(col: Column | str) -> Column:
    """Parse ISO-8601 text with an offset into a UTC ``TIMESTAMP_NTZ`` cut to ms.

    Non-ISO text, text without an offset, impossible dates and NULL give NULL.
    The text is read as an instant (its own offset decides), turned into
    epoch microseconds and rebuilt on the zoneless epoch, so the session
    time zone and its daylight-saving gaps never enter.
    """
    text = F.col(col) if isinstance(col, str) else col
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})([Z+-])", "$1:00$2")
    micros = F.unix_micros(F.try_to_timestamp(with_seconds))
    millis = micros - F.pmod(micros, F.lit(1000))
    return F.when(text.rlike(ISO_WITH_OFFSET),
                  F.timestamp_add("MICROSECOND", millis, F.lit(_EPOCH).cast("timestamp_ntz")))


def local_date(ts: Column | str, tz: str) -> Column:
    """Calendar date in ``tz`` of a zoneless UTC timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), c))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(d, "week")


def iso_date_text(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM-dd")
