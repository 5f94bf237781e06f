"""Column expressions shared by the trip reports. All are built-in Spark
expressions, so they stay inside whole-stage code generation, and all work on
zone-less timestamps without consulting the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starfold.plans.feeds import LICENCE_CODES


def col(name: str) -> Column:
    return F.col(f"`{name}`")


def calendar_day(ts: Column) -> Column:
    """The calendar day of a timestamp (NULL stays NULL)."""
    return F.to_date(ts)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month."""
    return F.trunc(F.to_date(ts), "month")


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to the whole hour, still zone-less."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, microsecond fractions kept."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (dates)."""
    return F.datediff(later, earlier)


def known_licence(licence: Column) -> Column:
    """True when the licence number is exactly one of the four licensed companies."""
    return licence.isin(*LICENCE_CODES)


def flag_is(value: Column, expected: str = "Y") -> Column:
    """Exact text flag test; NULL counts as false."""
    return F.coalesce(value == F.lit(expected), F.lit(False))


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false), as bigint; 0 without rows."""
    return F.count(F.when(cond, 1))


def ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when the denominator is 0 or NULL."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(
        num.cast("double") / den.cast("double"))


_EPOCH_NTZ = "1970-01-01 00:00:00"


def ntz_to_instant(ts: Column) -> Column:
    """A zone-less timestamp as the instant it names read as UTC (a ``timestamp``).

    Event-time watermarks need instants; this mapping is exact and does not
    depend on the session time zone, so durations and window edges keep their
    wall-clock meaning.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts))


def instant_to_ntz(ts: Column) -> Column:
    """Inverse of :func:`ntz_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
