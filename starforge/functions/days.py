"""Day offsets counted from 1960-01-01 and the calendar attributes derived from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.casts import ColumnOrName, _col

# Day zero of the arrivals feed: offsets are days since this date.
EPOCH = "1960-01-01"


def whole_days(c: ColumnOrName) -> Column:
    """A day offset stored as a double, cut toward zero to int; NaN and NULL give NULL."""
    return _col(c).try_cast("int")


def epoch_days_to_date(days: ColumnOrName, epoch: str = EPOCH) -> Column:
    """1960-01-01 plus a whole-day offset (negative offsets give earlier dates)."""
    return F.date_add(F.lit(epoch).cast("date"), whole_days(days))


def calendar_parts(date: ColumnOrName) -> dict[str, Column]:
    """Year, month (1-12), day of month and quarter (1-4) of a date column, as ints."""
    d = _col(date)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "quarter": F.quarter(d),
    }


def date_key(date: ColumnOrName) -> Column:
    """The ``yyyymmdd`` surrogate key of a date as bigint (1960-01-01 -> 19600101).

    Computable from the date alone, so a fact can carry its date keys without a join.
    """
    d = _col(date)
    return F.year(d).cast("bigint") * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def date_of_key(key: ColumnOrName) -> Column:
    """The date that a ``yyyymmdd`` key stands for, with no join to a time dimension."""
    k = _col(key).cast("bigint")
    day = F.pmod(k, F.lit(100))
    month = F.pmod((k - day) / 100, F.lit(100))
    return F.make_date(((k - month * 100 - day) / 10000).cast("int"), month.cast("int"), day.cast("int"))
