"""Column naming and projection."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_name(name: str) -> str:
    """Strip outer spaces, then turn each space or hyphen into ``_``; case is kept."""
    return re.sub(r"[ \-]", "_", name.strip())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename raw header names into usable identifiers, keeping types and values.

    Renaming is metadata only (``toDF``), so filters and column pruning still reach the
    scan. Two names that become equal raise ``ValueError``; under Spark's default
    case-insensitive resolution, names differing only in case count as equal.
    """
    new = [normalized_name(n) for n in df.columns]
    case_sensitive = df.sparkSession.conf.get("spark.sql.caseSensitive", "false") == "true"
    seen: dict[str, str] = {}
    for old, name in zip(df.columns, new):
        key = name if case_sensitive else name.lower()
        if key in seen:
            raise ValueError(
                f"columns {seen[key]!r} and {old!r} both normalise to {name!r}"
            )
        seen[key] = old
    return df.toDF(*new)


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select, reorder and rename columns: ``{source: target}`` in output order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
