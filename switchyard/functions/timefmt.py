"""Timestamp parsing and the text form used in hashes and attribute values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, 'T' or space, hours and minutes, optional seconds
# and fraction, optional offset (Z, +hh, +hhmm or +hh:mm).
ISO_DATETIME = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?"
    r"([Zz]|[+-]\d{2}(:?\d{2})?)?$"
)
_HAS_OFFSET = r"([Zz]|[+-]\d{2}(:?\d{2})?)$"
_TIME_PART = r"[T ]\d{2}:\d{2}"
# All forms: the date by month (2026-08-16 or 20260816), week (2026-W33-7) or
# day of the year (2026-228); the time down to hours, minutes or seconds, with
# or without colons, and a fraction after a point or comma.
_ANY_FORM = (
    r"^(\d{4})(?:-(\d\d)-(\d\d)|(\d\d)(\d\d)|-?W(\d\d)-?([1-7])|-?(\d{3}))"
    r"[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,9}))?)?)?([Zz]|[+-]\d\d(?::?\d\d)?)?$"
)


def _from_any_form(text: Column) -> Column:
    """The same date-time as ``2026-08-16T20:53:07.5Z``; null if there is none."""
    def part(*groups: int) -> Column:
        return F.coalesce(*[F.nullif(F.regexp_extract(text, _ANY_FORM, g), F.lit("")) for g in groups])

    def number(*groups: int) -> Column:
        return part(*groups).cast("int")

    new_year = F.try_to_date(F.concat(part(1), F.lit("-01-01")), "yyyy-MM-dd")
    by_month = F.try_to_date(F.concat_ws("-", part(1), part(2, 4), part(3, 5)), "yyyy-MM-dd")
    # The week with January 4th is the first one.
    by_week = F.date_add(F.trunc(F.date_add(new_year, 3), "week"), 7 * (number(6) - 1) + number(7) - 1)
    by_week = F.when(F.extract(F.lit("YEAROFWEEK"), by_week) == number(1), by_week)
    by_day = F.date_add(new_year, number(8) - 1)
    by_day = F.when(F.year(by_day) == number(1), by_day)
    day = F.when(part(2, 4).isNotNull(), by_month).when(part(6).isNotNull(), by_week).otherwise(by_day)
    clock = F.concat_ws(":", part(9), F.coalesce(part(10), F.lit("00")), F.coalesce(part(11), F.lit("00")))
    fraction = F.coalesce(part(12), F.lit("0"))
    midnight = (clock == "24:00:00") & fraction.rlike("^0+$")  # the end of the day
    return F.concat(F.when(midnight, F.date_add(day, 1)).otherwise(day).cast("string"), F.lit("T"),
                    F.when(midnight, F.lit("00:00:00")).otherwise(clock), F.lit("."), fraction, F.upper(F.coalesce(part(13), F.lit("Z"))))


def to_utc_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text into a UTC timestamp; offset-less text is UTC.

    Returns null for anything that is not an ISO-8601 date-time.  The offset
    is made explicit before the cast so the result never depends on the
    session time zone.
    """
    # Only the date-time part may carry the offset; a bare "-05" after the
    # date would otherwise look like one.
    has_offset = F.regexp_extract(text, _TIME_PART + r".*" + _HAS_OFFSET, 0) != F.lit("")
    explicit = F.upper(F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))))
    explicit = F.regexp_replace(explicit, r"([T ]\d{2}:\d{2})(Z|[+-])", "$1:00$2")  # the cast wants seconds
    usual = F.when(text.rlike(ISO_DATETIME), explicit.try_cast("timestamp"))
    return F.coalesce(usual, _from_any_form(text).try_cast("timestamp"))


def timestamp_text(ts: Column) -> Column:
    """``2026-08-16T20:53:07+00:00``, with six fraction digits only when non-zero.

    Relies on the session time zone being UTC (see ``session.configure``).
    """
    micros = F.unix_micros(ts) % F.lit(1_000_000)
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def date_text(now: datetime) -> str:
    """UTC calendar date of an instant as ``YYYY-MM-DD``."""
    return as_utc(now).strftime("%Y-%m-%d")


def as_utc(now: datetime) -> datetime:
    if now.tzinfo is None:
        return now.replace(tzinfo=timezone.utc)
    return now.astimezone(timezone.utc)


def instant(now: datetime) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    return F.lit(as_utc(now).strftime("%Y-%m-%dT%H:%M:%S.%fZ")).cast("timestamp")
