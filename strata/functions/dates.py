"""Calendar helpers as column expressions.

All of them work on whole columns and stay on the JVM.  Instants are handled
through epoch arithmetic (``unix_micros``) or explicit zones, so results do not
depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_text(ts: Column) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC (fractions dropped)."""
    micros = F.unix_micros(ts)
    secs_of_day = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            utc_date(ts).cast("string"),
            (secs_of_day / 3600).cast("int"),
            ((secs_of_day % 3600) / 60).cast("int"),
            (secs_of_day % 60).cast("int"),
        ),
    )


def parse_utc_text(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse wall-clock text that is known to be UTC into an instant; invalid gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit("+0000")), F.lit(pattern + "Z"))


def parse_compact_date(c: Column) -> Column:
    """``yyyyMMdd`` in the first eight characters to a date; invalid dates give null."""
    return F.try_to_date(F.substring(c, 1, 8), "yyyyMMdd")


def parse_date_prefix(c: Column, pattern: str = "yyyy-MM-dd") -> Column:
    """Date from the leading ``len(pattern)`` characters, so trailing time text is ignored."""
    return F.try_to_date(F.substring(c, 1, len(pattern)), pattern)


def local_midnight_utc(day: Column, zone: str = "CST") -> Column:
    """The instant of 00:00 of ``day`` in ``zone``.

    Short zone ids follow Java's table, so ``CST`` is US Central time
    (America/Chicago, with daylight saving), not China.
    """
    return F.make_timestamp(
        F.year(day), F.month(day), F.dayofmonth(day), F.lit(0), F.lit(0), F.lit(0), F.lit(zone)
    )


def compact(day: Column) -> Column:
    """A date as ``yyyyMMdd`` text."""
    return F.date_format(day, "yyyyMMdd")


def month_start(day: Column) -> Column:
    """First day of the month of ``day``."""
    return F.trunc(day, "month")


def month_end(day: Column) -> Column:
    """Last day of the month of ``day``, leap years honoured."""
    return F.last_day(day)


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def week_end(day: Column) -> Column:
    """The Sunday on or after ``day``."""
    return F.date_add(week_start(day), 6)


def shift_days(day: Column, n: int) -> Column:
    """``day`` plus ``n`` calendar days."""
    return F.date_add(day, n)


def trailing_weeks_start(day: Column, n: int) -> Column:
    """First day of the ``n``-week period that ends on ``day``."""
    return F.date_add(day, 1 - 7 * n)


def days_between(start: Column, end: Column) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(end, start)


def digit_count(c: Column) -> Column:
    """How many characters 0-9 the text holds."""
    return F.length(F.regexp_replace(c, "[^0-9]", ""))


def infer_date_format(c: Column) -> Column:
    """Guess a strftime-style format from how many digits the text holds."""
    n = digit_count(c)
    return (
        F.when(n <= 4, "%Y")
        .when(n <= 6, "%Y%m")
        .when(n <= 8, "%Y%m%d")
        .otherwise("")
    )


def _range_pieces(lo: Column, hi: Column, unit: str, step: str) -> Column:
    first = F.trunc(lo, unit)
    starts = F.sequence(first, F.trunc(hi, unit), F.expr(f"INTERVAL {step}"))
    return F.when(lo.isNotNull() & hi.isNotNull() & (lo <= hi), starts)


def month_pieces(lo: Column, hi: Column) -> Column:
    """Array of month starts meeting ``[lo, hi]``; null for a reversed or null range."""
    return _range_pieces(lo, hi, "month", "1 MONTH")


def week_pieces(lo: Column, hi: Column) -> Column:
    """Array of Mondays of weeks meeting ``[lo, hi]``; null for a reversed or null range."""
    return _range_pieces(lo, hi, "week", "7 DAYS")
