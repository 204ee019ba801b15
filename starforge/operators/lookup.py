"""Lookups against dimension-sized tables: conform to sentinels, resolve keys, star joins.

Every join here is a single-key equi-join against a small table. The small side is
broadcast only after its rows and bytes have been checked against a bound; a larger side is
joined by shuffle, with rows of frequent keys dealt over several tasks. Keys are checked for
uniqueness first, so a repeated code fails loudly instead of multiplying rows.

``key_filter`` is for key sets of any size: it parts the rows that may match from those that can't, so that
only the former need a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bounds under which a lookup side is broadcast to every task: rows, and bytes of its values as text.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 << 20
# A shuffled join deals keys that hold more than this part of the rows over several tasks.
SLICES = 4096
# Slots of a key filter. 64 of them make a row, so a filter has at most 2**20 short rows.
FILTER_SLOTS = 1 << 26


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` is small enough, by rows and by bytes, to be sent to every task."""
    width = sum((F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c in df.columns), F.lit(0).cast("long"))
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return rows <= max_rows and size <= max_bytes


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it keeps within both bounds, else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def spread_join(df: DataFrame, side: DataFrame, on: list[str], how: str = "left", slices: int = SLICES) -> DataFrame:
    """Join ``side`` by shuffle on the columns ``on``, with frequent keys dealt over several tasks.

    A key that holds more than one in ``slices`` of the rows is cut into slices of about that size, by a hash
    of the whole row, and its rows of ``side`` are repeated for each slice. There are fewer than
    ``slices`` such keys, so their list is small however large the tables are. Rows with a NULL key match
    nothing and are dealt by that hash too. ``how`` is ``"left"`` or ``"inner"``.
    """
    counts = df.dropna(subset=on).groupBy(*on).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    frequent = counts.crossJoin(F.broadcast(total)).where(F.col("_n") * slices > F.col("_total"))
    frequent = F.broadcast(frequent.select(*on, F.ceil(F.col("_n") * slices / F.col("_total")).cast("int").alias("_slices")))
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in on])
    pieces = F.when(missing, slices).otherwise(F.coalesce("_slices", F.lit(1)))
    dealt = df.join(frequent, on, "left").withColumn("_slice", F.pmod(F.xxhash64(*df.columns), pieces).cast("int"))
    copies = side.join(frequent, on, "left").withColumn("_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1)))
    joined = dealt.drop("_slices").join(copies.drop("_slices"), [*on, "_slice"], how)
    return joined.select(*df.columns, *[c for c in side.columns if c not in on])


def key_filter(keys: DataFrame, key: Column) -> DataFrame:
    """A small stand-in for the set of ``key`` values, for ``held`` and ``not_held``.

    Each value marks one of ``FILTER_SLOTS`` slots, kept as the bits of whole numbers. So its size is bounded
    however many values there are; the more there are, the more other values share a marked slot.
    """
    slots = keys.select(F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS)).alias("slot"))
    mark = F.expr("shiftleft(1L, CAST(slot % 64 AS INT))")
    return slots.groupBy(F.shiftright("slot", 6).alias("_word")).agg(F.bit_or(mark).alias("_marks"))


def _marked(key: Column) -> Column:
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS))
    return (F.shiftright(slot, 6) == F.col("_word")) & (F.getbit("_marks", (slot % 64).cast("int")) == 1)


def held(df: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` may be in the filter ``known``: all that are, and a few that are not. No shuffle."""
    return df.join(F.broadcast(known), _marked(key), "left_semi")


def not_held(df: DataFrame, key: Column, known: DataFrame) -> DataFrame:
    """The rows of ``df`` that ``held`` leaves out: their ``key`` is surely not in the filter ``known``."""
    return df.join(F.broadcast(known), _marked(key), "left_anti")


def conform(
    df: DataFrame,
    code: Column,
    known: DataFrame,
    known_code: str,
    sentinel,
    out: str,
    bounded: bool = False,
) -> DataFrame:
    """Add ``out`` = ``code`` when it equals a known code, else ``sentinel`` (also for NULL).

    ``known`` is reduced to its distinct codes first, so the row count never changes.
    ``bounded=True`` states that the caller has already sized ``known`` and hinted it to be
    broadcast if small, so it is not counted again.
    """
    codes = known.select(F.col(known_code).alias("_known")).distinct()
    side = codes if bounded else checked_broadcast(codes)
    joined = df.join(side, code == F.col("_known"), "left")
    return joined.withColumn(
        out, F.when(F.col("_known").isNotNull(), code).otherwise(F.lit(sentinel))
    ).drop("_known")


def lookup(
    df: DataFrame,
    key: Column,
    dim: DataFrame,
    dim_key: str,
    take: dict[str, str],
    how: str = "left",
    check_unique: bool = True,
    bounded: bool = False,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``dim`` on ``key == dim[dim_key]`` and add its columns ``{dim_col: new_name}``.

    ``how="left"`` keeps every row (unmatched columns are NULL); ``"inner"`` keeps only
    matched rows. With ``check_unique`` a repeated dimension key raises. ``bounded=True``
    states that the caller has already sized the dimension and hinted it to be broadcast if
    small, so no further job is run.
    """
    side = dim.select(
        F.col(dim_key).alias("_lk"), *[F.col(c).alias(n) for c, n in take.items()]
    )
    if check_unique:
        side = guard_unique(side, "_lk", f"lookup on {dim_key}")
    if bounded:
        return df.join(side, key == F.col("_lk"), how).drop("_lk")
    if fits_broadcast(side, max_rows):
        return df.join(F.broadcast(side), key == F.col("_lk"), how).drop("_lk")
    return spread_join(df.withColumn("_lk", key), side, ["_lk"], how).drop("_lk")


def guard_unique(df: DataFrame, key: str, what: str) -> DataFrame:
    """``df`` unchanged, but the query fails if a non-NULL ``key`` value repeats.

    The check runs inside the same job (a count per key over the small lookup side, which
    is shuffled by key), so a repeated code aborts the query instead of multiplying rows,
    at no extra job.
    """
    w = Window.partitionBy(key)
    n = F.count(F.lit(1)).over(w)
    guarded = F.when(
        F.col(key).isNull() | (n <= 1), F.col(key)
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{what}: key value repeats: "), F.col(key).cast("string")))
    )
    return df.select(*[guarded.alias(c) if c == key else F.col(c) for c in df.columns])


def check_lookups(tables: dict[str, tuple[DataFrame, str]]) -> dict[str, int]:
    """Check in one job that no key of several lookups ``{name: (df, key column)}`` repeats.

    Returns their row counts; raises otherwise.
    """
    stats = []
    for name, (df, key) in tables.items():
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        stats.append(
            per_key.agg(
                F.lit(name).alias("name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.max(F.when(F.col("_k").isNotNull(), F.col("_n"))), F.lit(0))
                .cast("bigint").alias("top"),
                F.max_by(F.col("_k").cast("string"), F.when(F.col("_k").isNotNull(), F.col("_n"))).alias("hot"),
            )
        )
    rows = reduce(lambda a, b: a.unionByName(b), stats).collect()
    problems = []
    for r in rows:
        if r["top"] > 1:
            problems.append(f"{r['name']}: key value {r['hot']!r} occurs {r['top']} times")
    if problems:
        raise ValueError("lookup check failed: " + "; ".join(problems))
    return {r["name"]: int(r["rows"]) for r in rows}


def star_join(
    fact: DataFrame, links: list[tuple[DataFrame, str, dict[str, str]]], max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Inner-join the fact to dimensions on ``fact[fk] == dim.id``; unmatched rows drop out.

    ``links`` holds ``(dimension, foreign key column, {dim column: output name})``. Dimensions of more than
    ``max_rows`` rows are joined by :func:`spread_join`.
    """
    out = fact
    for dim, fk, take in links:
        out = lookup(out, F.col(fk), dim, "id", take, how="inner", max_rows=max_rows)
    return out
