"""Column expressions shared by the reports, checks and builders.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | _dt.datetime | _dt.date) -> Column:
    """A typed `timestamp_ntz` literal, so filters fold to constants and reach the Parquet scan."""
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")


def in_range(c: Column | str, start, end) -> Column:
    """Half-open time range `[start, end)`."""
    c = col(c)
    return (c >= ts(start)) & (c < ts(end))


def in_months(df: DataFrame, month_col: str, start, end) -> DataFrame:
    """Of rows stored by month, the months that overlap the half-open time range."""
    first = _dt.date.fromisoformat(str(start)[:10]).replace(day=1)
    return df.where((F.col(month_col) >= F.lit(first)) & (F.col(month_col) < ts(end)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed microseconds from `start` to `end`; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed hours as a double, for statistics that are doubles by definition."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def exceeds_hours(start: Column | str, end: Column | str, hours: Column | str) -> Column:
    """True when `end - start` is strictly longer than `hours` whole hours."""
    return micros_between(start, end) > col(hours).cast("long") * F.lit(MICROS_PER_HOUR)


def month_start(c: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(col(c)), "month")


def day_key(c: Column | str) -> Column:
    """The calendar day of a timestamp or date as the integer yyyymmdd."""
    c = col(c)
    return F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)


def unscaled(c: Column | str, scale: int) -> Column:
    """A decimal with `scale` places as its exact integer count of units (e.g. money as cents)."""
    return (col(c) * F.lit(10**scale)).cast("decimal(38,0)")


def rounded_ratio(num: Column | str, den: Column | str, places: int,
                  factor: int = 1, precision: int = 20) -> Column:
    """`round(factor * num / den, places)`, half away from zero, computed exactly.

    `num` and `den` must hold whole numbers (counts, or money made whole with
    `unscaled`). The quotient is floor((2|a|s + |b|) / 2|b|), formed on
    decimal(38,0) by removing the remainder before dividing, so the division is
    exact and no binary or intermediate-decimal rounding can move a result
    across a half. NULL when either side is NULL or `den` is 0.
    """
    a = col(num).cast("decimal(38,0)")
    b = col(den).cast("decimal(38,0)")
    scale = factor * 10**places
    x = F.abs(a) * F.lit(2 * scale) + F.abs(b)
    y = F.abs(b) * F.lit(2)
    q = ((x - x % y) / y).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    out = signed / F.lit(10**places)
    return F.when(b != 0, out.cast(f"decimal({precision},{places})"))


def draw(seed: int, tag: str, id_col: Column | str) -> Column:
    """A uniform draw on [0, 1) fixed by (seed, tag, id) alone.

    It is a hash of the row id, so the value does not depend on partitioning,
    task order or retries, unlike `rand()`.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(str(tag)), col(id_col))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def draw_int(seed: int, tag: str, id_col: Column | str, low: int, high: int) -> Column:
    """A uniform integer in `[low, high]`, fixed by (seed, tag, id)."""
    span = high - low + 1
    return (F.lit(low) + F.floor(draw(seed, tag, id_col) * F.lit(span))).cast("long")


def pretty_size(size_bytes: Column | str) -> Column:
    """Bytes in the largest of bytes, kB, MB, GB or TB (powers of 1024) keeping the number >= 1."""
    b = col(size_bytes).cast("double")
    units = [("TB", 4), ("GB", 3), ("MB", 2), ("kB", 1)]
    expr = F.concat(F.round(b, 0).cast("long").cast("string"), F.lit(" bytes"))
    for unit, power in reversed(units):
        expr = F.when(
            b >= F.lit(float(1024**power)),
            F.concat(F.round(b / F.lit(float(1024**power)), 0).cast("long").cast("string"),
                     F.lit(" " + unit)),
        ).otherwise(expr)
    return expr
