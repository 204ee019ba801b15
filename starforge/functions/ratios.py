"""Ratios that never raise on a zero denominator."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starforge.functions.casts import ColumnOrName, _col


def percentage(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` as an unrounded double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double") * F.lit(100.0), _col(whole).cast("double"))


def share(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``part / whole`` as a double; NULL when ``whole`` is 0 or NULL."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
