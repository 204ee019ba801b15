"""Surrogate keys.

Four kinds, chosen by table shape:

- ``sequential_keys``: 1, 2, 3, ... in the order of a natural key. Repeatable under any
  partitioning of the input because the order is total. Small tables (a proven bound of
  ``SINGLE_PASS_ROWS``) are numbered in one ordered pass; larger ones are range-partitioned
  and numbered per partition plus the row counts of the partitions before it.
- ``stored_row_keys``: a reserved range of ids for the rows of stored files, without a shuffle.
- ``extend_keys``: keeps existing members' ids, takes their changed attributes and numbers
  new members after the maximum, for incremental refreshes.
- ``period_row_ids``: unique ids for fact rows computed in place, without any shuffle:
  the filing period in the high bits and the row's position in its input split below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import checkpoint_root

# Largest table numbered in a single ordered pass; larger tables are numbered by range.
SINGLE_PASS_ROWS = 200_000


def _ordering(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def sequential_keys(
    df: DataFrame,
    order: list[str | Column],
    name: str = "id",
    start: int = 1,
    rows_bound: int | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... following ``order``, which must be total (unique).

    ``rows_bound`` is a proven upper bound on the row count (e.g. the row count of the
    lookup file a dimension comes from); without one the rows are counted, up to
    ``SINGLE_PASS_ROWS``. Within that bound the numbering is one ordered pass; beyond it,
    ``range_keys`` numbers the rows across range partitions, so no task sees them all.
    """
    if rows_bound is None:
        rows_bound = df.limit(SINGLE_PASS_ROWS + 1).count()
    if rows_bound > SINGLE_PASS_ROWS:
        return range_keys(df, order, name, start)
    w = Window.orderBy(*_ordering(order))
    numbered = df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("bigint"))
    return numbered.select(name, *df.columns)


def range_keys(
    df: DataFrame, order: list[str | Column], name: str = "id", start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in ``order`` without sending them through one task.

    The rows are range-partitioned and sorted by ``order``, then checkpointed (to the
    session's shared checkpoint folder) so partition contents and order are fixed. Each row
    gets its position within its partition plus the row count of all earlier partitions;
    only those per-partition counts (one row per partition) are combined centrally.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordering = _ordering(order)
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    ranged = df.repartitionByRange(n, *ordering).sortWithinPartitions(*ordering).checkpoint()
    mid = F.monotonically_increasing_id()
    tagged = ranged.select(
        "*", F.shiftright(mid, 33).alias("_part"), mid.bitwiseAND(F.lit((1 << 33) - 1)).alias("_pos")
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint")
    )
    return numbered.select(name, *df.columns)


def stored_row_keys(stored: DataFrame, name: str = "id", start: int = 1) -> DataFrame:
    """Number the rows of Parquet files start, start+1, ... as they are read; replaces a column ``name``.

    ``stored`` must read the files without filters or joins. A row's number follows from its place in its
    file and the rows of the files before it, so a task that runs again gives the same numbers.
    """
    place = stored.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    sizes = place.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_file", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + start).alias("_first"))
    numbered = place.join(F.broadcast(first), "_file").withColumn(name, F.col("_first") + F.col("_row"))
    return numbered.select(*stored.columns, *([] if name in stored.columns else [name]))


def extend_keys(
    existing: DataFrame,
    candidates: DataFrame,
    natural_key: list[str],
    order: list[str | Column],
    name: str = "id",
) -> DataFrame:
    """Existing members with their ids kept, and new ones numbered after the maximum id.

    A member that ``candidates`` also has takes its other columns from there; one that it lacks
    stays as it was, since stored facts may refer to it.
    """
    top = existing.agg(F.coalesce(F.max(name), F.lit(0)).alias("_top"))
    known = existing.select(name, *natural_key)
    updated = candidates.join(known, natural_key)
    absent = existing.join(candidates.select(*natural_key), natural_key, "left_anti")
    new = candidates.join(known, natural_key, "left_anti")
    numbered = sequential_keys(new, order, name="_rank")
    fresh = numbered.crossJoin(F.broadcast(top)).withColumn(
        name, (F.col("_top") + F.col("_rank")).cast("bigint")
    )
    parts = [part.select(*existing.columns) for part in (absent, updated, fresh)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Bit layout of period_row_ids: month from 1900, in turn | input split | row within the split.
_PERIOD_BITS = 12
_SPLIT_BITS = 23
_ROW_BITS = 28


def pack_row_id(year: Column, month: Column, position: Column) -> Column:
    """One positive bigint from a month and a row's place as ``monotonically_increasing_id`` gives it.

    Months are numbered from 1 in January 1900, and again from 1 after 341 years; a missing month counts as
    the first. Raises beyond 2**23 splits (1 PiB at 128 MiB each) or 2**28 rows in one.
    """
    split, row = F.shiftright(position, 33), position.bitwiseAND(F.lit((1 << 33) - 1))
    number = (year.try_cast("int").cast("bigint") - 1900) * 12 + month.try_cast("int") - 1
    period = F.pmod(F.coalesce(number, F.lit(0)), F.lit((1 << _PERIOD_BITS) - 1)) + 1
    packed = F.shiftleft(period, _SPLIT_BITS + _ROW_BITS) + F.shiftleft(split, _ROW_BITS) + row
    fits = (split < 1 << _SPLIT_BITS) & (row < 1 << _ROW_BITS)
    return F.when(fits, packed).otherwise(F.raise_error(F.lit("a row's place does not fit its id")).cast("bigint"))


def period_row_ids(year: str | Column, month: str | Column) -> Column:
    """A unique positive bigint per row, computed where the row is read.

    High bits hold the filing month, so ids of different months never collide and one month
    can be rebuilt alone. The low bits hold the input split and the row's position in it.
    Evaluate it directly over the scan so recomputation after a lost executor reproduces the
    same values. See :func:`pack_row_id` for its bounds.
    """
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return pack_row_id(y, m, F.monotonically_increasing_id())
