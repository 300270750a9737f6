"""Time parsing and calendar arithmetic on ``timestamp_ntz`` values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exact import round_ratio

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
SECONDS_PER_DAY = 86400


def parse_time(text: Column | str, fmt: str = TIME_FORMAT) -> Column:
    """Parse text as a zone-less timestamp.

    NULL, empty or blank text gives NULL.  Any other text that does not match
    ``fmt`` raises an error when the job runs, whatever the session's ANSI
    setting, so bad exports fail loudly instead of silently losing rows.
    """
    c = F.col(text) if isinstance(text, str) else text
    wrong = F.raise_error(F.concat(F.lit("not a time: "), c)).cast("timestamp_ntz")
    return F.when(c.isNull() | (F.trim(c) == ""), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(F.to_timestamp_ntz(c, F.lit(fmt)), wrong)
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", start, end)


def days_between(start: Column | str, end: Column | str, places: int = 2) -> Column:
    """Signed days from ``start`` to ``end``, rounded half away from zero."""
    return round_ratio(seconds_between(start, end), F.lit(SECONDS_PER_DAY), places)


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Floored days: one hour early is -1, ten hours late is 0."""
    s = seconds_between(start, end)
    return ((s - F.pmod(s, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).cast("long")


def weekday0(ts: Column | str) -> Column:
    """Day of week with 0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def period_start(ts: Column | str, unit: str) -> Column:
    """First day of the month or quarter of ``ts`` (a date)."""
    return F.trunc(F.to_date(ts), unit)


def year_month_label(d: Column | str) -> Column:
    """``yyyy-MM``, e.g. ``2017-08``."""
    return F.date_format(d, "yyyy-MM")


def year_quarter_label(d: Column | str) -> Column:
    """``yyyy-Tq``, e.g. ``2018-T2``."""
    return F.concat(F.year(d).cast("string"), F.lit("-T"), F.quarter(d).cast("string"))


def month_ordinal(d: Column | str) -> Column:
    """year * 100 + month, for sorting month labels."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def quarter_ordinal(d: Column | str) -> Column:
    """year * 10 + quarter, for sorting quarter labels."""
    return (F.year(d) * 10 + F.quarter(d)).cast("int")
