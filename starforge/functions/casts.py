"""Safe numeric casts.

Spark 4 runs in ANSI mode, where an overflowing cast raises. Raw feeds carry NaN, fractions
and out-of-range values, so every cast here is a ``try_cast``: NaN, NULL and values outside
the target range become NULL, and fractions are cut toward zero (731.9 -> 731, -0.5 -> 0).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c: ColumnOrName) -> Column:
    """Cut a number toward zero to a 32-bit int; NULL for NULL, NaN or out of range."""
    return _col(c).try_cast("int")


def to_bigint(c: ColumnOrName) -> Column:
    """Cut a number toward zero to a 64-bit whole number (record numbers exceed int)."""
    return _col(c).try_cast("bigint")


def to_whole_decimal(c: ColumnOrName, precision: int = 18) -> Column:
    """Round to a whole number, halves away from zero, as ``decimal(precision, 0)``.

    Eleven-digit admission numbers keep every digit. NULL and NaN give NULL.
    """
    return F.round(_col(c), 0).try_cast(f"decimal({precision},0)")


def align_key(c: ColumnOrName, key_type: str = "int") -> Column:
    """Bring a join key to the lookup's declared key type before an equi-join.

    Codes stored as doubles (731.5) are cut to the integer code (731); a value beyond the
    target range matches nothing because it becomes NULL.
    """
    return _col(c).try_cast(key_type)
