"""Row-level cleaning: completeness, validation with reasons, first-row-per-key, distincts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows holding NULL (or NaN, in floating columns) in any of ``subset`` (default all).

    Empty strings are not NULL and stay.
    """
    return df.dropna(how="any", subset=subset)


@dataclass(frozen=True)
class Rule:
    """A named validity rule. A NULL outcome counts as a failure (three-valued logic)."""

    name: str
    passes: Column

    def holds(self) -> Column:
        return F.coalesce(self.passes, F.lit(False))


def all_hold(rules: list[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.holds()
    return cond


def filter_valid(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Rows passing every rule, unchanged. Together with ``rejected_rows`` it is the input."""
    return df.where(all_hold(rules))


def failure_reasons(rules: list[Rule], sep: str = ",") -> Column:
    """Names of the failed rules in rule order, joined by ``sep``."""
    return F.concat_ws(
        sep, *[F.when(~rule.holds(), F.lit(rule.name)) for rule in rules]
    )


def rejected_rows(df: DataFrame, rules: list[Rule], reasons: str = "reasons") -> DataFrame:
    """Rows failing at least one rule, with every failed rule's name in ``reasons``."""
    return df.where(~all_hold(rules)).withColumn(reasons, failure_reasons(rules))


def keep_first(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Keep, per key, the row with the lowest ``order`` value (e.g. the first in file order).

    Written as a grouped ``min`` over (order, row) rather than a ranking window, so the
    work is combined map-side: a key holding a large share of the rows never lands whole
    in one task. ``order`` must be unique within a key for the result to be repeatable.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(F.col(order).alias("_o"), F.struct(*[F.col(c) for c in others]).alias("row"))
    picked = df.groupBy(*keys).agg(F.min(ranked).alias("_first"))
    return picked.select(*[F.col(k) for k in keys], "_first.row.*").select(*df.columns)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL is a value of its own."""
    return df.select(*columns).distinct()


def union_values(df: DataFrame, columns: list[Column], name: str) -> DataFrame:
    """The set union of several columns' values, in one scan (``explode`` of an array)."""
    return df.select(F.explode(F.array(*columns)).alias(name)).distinct()
