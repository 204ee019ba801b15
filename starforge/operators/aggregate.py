"""Counting, ordering and ranking operators for reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.functions.ratios import share
from starforge.operators.keys import sequential_keys

COUNT = "visitor_count"


def count_by(df: DataFrame, columns: list[str | Column], name: str = COUNT) -> DataFrame:
    """Rows per group (``count(*)``); NULL is a group of its own. Combined map-side."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def _sort_keys(count: str, ties: list[str]) -> list[Column]:
    return [F.col(count).desc()] + [F.col(t).asc_nulls_first() for t in ties]


def sort_by_count(df: DataFrame, count: str = COUNT, ties: list[str] | None = None) -> DataFrame:
    """Largest count first; ``ties`` (ascending) make the order total when given."""
    return df.orderBy(*_sort_keys(count, ties or []))


def with_positions(
    df: DataFrame, count: str = COUNT, ties: list[str] | None = None, name: str = "position",
    rows_bound: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` in order of ``count`` descending, then ``ties`` ascending.

    Meant for aggregated, report-sized results; the numbering is one ordered pass. ``rows_bound`` states how
    many rows there are at most; without it they are counted first, which works the report out twice.
    """
    ranked = sequential_keys(df, _sort_keys(count, ties or []), name=name, rows_bound=rows_bound)
    return ranked.withColumn(name, F.col(name).cast("int"))


def top_n(
    df: DataFrame, n: int, count: str = COUNT, ties: list[str] | None = None, name: str = "rank"
) -> DataFrame:
    """The ``n`` rows with the largest ``count`` (ties by ``ties``), ranked 1..n.

    ``orderBy().limit()`` plans as a distributed take-ordered (a per-task heap of n rows),
    so only n rows per task ever travel; the final numbering sees at most n rows.
    """
    keys = _sort_keys(count, ties or [])
    head = df.orderBy(*keys).limit(n)
    w = Window.orderBy(*keys)
    return head.withColumn(name, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: list[str],
    k: int,
    order: list[Column],
    name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (which should be total per group).

    Catalyst's window group limit pushes the ``rank <= k`` filter below the shuffle, so each
    task keeps only its local top k per group before the exchange.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def share_of_group(
    df: DataFrame, group: list[str], count: str = COUNT, name: str = "share"
) -> DataFrame:
    """Add ``count / sum(count)`` over ``group`` (an empty group means the whole table).

    The totals are aggregated separately and joined back, so no window ever holds a whole
    group in one task.
    """
    if not group:
        total = df.agg(F.sum(count).alias("_total"))
        return df.crossJoin(F.broadcast(total)).withColumn(
            name, share(count, "_total")
        ).drop("_total")
    totals = df.groupBy(*group).agg(F.sum(count).alias("_total"))
    return df.join(totals, group, "inner").withColumn(name, share(count, "_total")).drop("_total")


def rollup_counts(
    df: DataFrame, levels: list[str], level_names: list[str], count: str = COUNT
) -> DataFrame:
    """Counts at every prefix of ``levels`` plus a grand total, labelled in ``level``.

    ``level_names[i]`` names rows grouped by the first ``len(levels) - i`` columns; the last
    name labels the grand total. Uses ``rollup`` (one aggregation with grouping sets).
    """
    gid = F.grouping_id(*levels)
    agg = df.rollup(*levels).agg(F.count(F.lit(1)).alias(count), gid.alias("_gid"))
    label = None
    for i in range(len(levels) + 1):
        code = (1 << i) - 1
        cond = F.col("_gid") == code
        label = F.when(cond, F.lit(level_names[i])) if label is None else label.when(
            cond, F.lit(level_names[i])
        )
    return agg.select(label.alias("level"), *levels, count)
