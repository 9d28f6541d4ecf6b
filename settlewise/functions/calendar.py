"""Calendar expressions: pay date, week start, the sale cycle and boost weekdays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sale cycle: the first 7 days of every 30-day cycle from the origin date.
SALE_CYCLE_DAYS = 30
SALE_LENGTH_DAYS = 7
# Boost weekdays per channel, Monday = 0 as in Spark's weekday().
BOOST_WEEKDAYS = {"short_video": (2, 5), "live": (3, 6)}


def pay_date(c="pay_time") -> Column:
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def week_start(c) -> Column:
    """The Monday on or before a date."""
    d = F.col(c) if isinstance(c, str) else c
    return F.date_sub(d, F.weekday(d))


def in_super_sale(date_col, origin, cycle: int = SALE_CYCLE_DAYS, length: int = SALE_LENGTH_DAYS) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    o = F.col(origin) if isinstance(origin, str) else origin
    return F.pmod(F.datediff(d, o), F.lit(cycle)) < length


def is_boost_day(date_col, channel_col, weekdays: dict = BOOST_WEEKDAYS) -> Column:
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    ch = F.col(channel_col) if isinstance(channel_col, str) else channel_col
    cond = F.lit(False)
    for channel, days in weekdays.items():
        cond = cond | ((ch == channel) & F.weekday(d).isin(*days))
    return F.coalesce(cond, F.lit(False))


def utc_date(ts) -> Column:
    """The UTC calendar date of a ``timestamp``, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def wallclock_micros(ntz) -> Column:
    """Microseconds since the epoch of a wall-clock ``timestamp_ntz`` read as UTC, session-independent."""
    t = F.col(ntz) if isinstance(ntz, str) else ntz
    seconds = F.hour(t).cast("long") * 3600 + F.minute(t).cast("long") * 60
    micros = (F.date_part(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    return F.unix_date(F.to_date(t)).cast("long") * F.lit(86_400_000_000) + seconds * F.lit(1_000_000) + micros
