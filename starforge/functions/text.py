"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starforge.functions.casts import ColumnOrName, _col

# Placeholder written where an optional text attribute is missing.
UNKNOWN = "Unknown"


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing space characters (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def trim_strings(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Trim outer spaces of every string column (or of ``columns``); others pass unchanged."""
    targets = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, StringType)
    }
    return df.select(
        *[trim_spaces(name).alias(name) if name in targets else F.col(name) for name in df.columns]
    )


def fill_unknown(c: ColumnOrName, placeholder: str = UNKNOWN) -> Column:
    """NULL becomes ``placeholder``; empty strings and long texts stay as they are."""
    return F.coalesce(_col(c), F.lit(placeholder))
