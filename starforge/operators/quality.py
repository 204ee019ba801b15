"""Data-quality checks, each returned as a small DataFrame so it can be stored or shown.

``raise_on_failure`` turns a check result into an exception naming every failed row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    StringType,
    StructField,
    StructType,
)


class CheckFailed(RuntimeError):
    """Raised when one or more data-quality checks fail."""


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name`` and ``row_count`` (all rows, NULLs and repeats)."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name, df in tables.items()
        ]
    )


def check_non_empty(reports: dict[str, DataFrame]) -> DataFrame:
    """One row per report: ``check_name``, ``row_count`` and ``passed`` = row_count > 0."""
    counts = row_counts(reports).withColumnRenamed("table_name", "check_name")
    return counts.withColumn("passed", F.col("row_count") > 0)


def raise_on_failure(result: DataFrame, name_col: str, passed_col: str = "passed") -> DataFrame:
    """Run a check result once; raise ``CheckFailed`` naming every failed row, else return it.

    The returned DataFrame holds the already-computed rows, so they are not recomputed.
    """
    rows = result.collect()
    failed = [r[name_col] for r in rows if not r[passed_col]]
    if failed:
        raise CheckFailed(f"failed checks: {', '.join(str(f) for f in failed)}")
    return result.sparkSession.createDataFrame(rows, result.schema)


def key_check(df: DataFrame, table: str, key: str) -> DataFrame:
    """A key is unique and never NULL: row_count, null_keys, distinct_keys, passed."""
    stats = df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
    )
    return stats.select(
        F.lit(table).alias("table_name"),
        F.lit(key).alias("key_column"),
        "row_count",
        "null_keys",
        "distinct_keys",
        ((F.col("null_keys") == 0) & (F.col("distinct_keys") == F.col("row_count"))).alias(
            "passed"
        ),
    )


def check_primary_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``key_check`` for several ``{table: (df, key column)}``, one row each."""
    return _union([key_check(df, name, key) for name, (df, key) in tables.items()])


def check_row_ids(df: DataFrame, name: str, key: str = "id") -> DataFrame:
    """One row (check_name, passed): the whole numbers in ``key`` are unique and never NULL.

    Each range of 32,768 numbers becomes a bitmap, so that bitmaps are shuffled and not the numbers.
    Suited to numbers given out in runs, as row ids are.
    """
    ranges = df.groupBy(F.bitmap_bucket_number(key)).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position(key)).alias("bits")
    )
    passed = F.coalesce(F.sum("rows") == F.sum(F.bitmap_count("bits")), F.lit(True))
    return ranges.agg(passed.alias("passed")).select(F.lit(name).alias("check_name"), "passed")


def check_foreign_keys(fact: DataFrame, links: dict[str, DataFrame]) -> DataFrame:
    """Per link ``{fk column: dimension}``: fact rows whose key is NULL and orphan keys.

    ``null_keys`` counts rows whose key did not resolve (NULL); ``orphan_keys`` counts
    non-NULL keys absent from the dimension's ``id`` (0 in a correct build).

    One scan of the fact counts the rows of each key of each link, combined map-side. Dimensions meet only
    these counts, so neither a large dimension nor a key that most rows hold matters, and a dimension of
    several links is built once.
    """
    keys = F.array(*[F.struct(F.lit(fk).alias("link"), F.col(fk).cast("bigint").alias("key")) for fk in links])
    counted = fact.select(F.explode(keys).alias("k")).groupBy("k.link", "k.key").agg(F.count(F.lit(1)).alias("rows"))
    roles: dict[int, tuple[DataFrame, list[str]]] = {}
    for fk, dim in links.items():
        roles.setdefault(id(dim), (dim, []))[1].append(fk)
    members = _union([
        dim.select(F.col("id").cast("bigint").alias("key")).distinct().select(F.explode(F.array(*map(F.lit, names))).alias("link"), "key")
        for dim, names in roles.values()
    ]).withColumn("known", F.lit(True))
    found = counted.join(members, ["link", "key"], "left")
    null, orphan = F.col("key").isNull(), F.col("key").isNotNull() & F.col("known").isNull()
    # A fact without rows has counts of 0 for every link.
    every = fact.sparkSession.createDataFrame([(fk,) for fk in links], "link string")
    return every.join(found, "link", "left").groupBy("link").agg(
        F.coalesce(F.sum(F.when(null, F.col("rows"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).alias("orphan_keys"),
    )


def find_duplicates(df: DataFrame, keys: list[str], name: str = "copies") -> DataFrame:
    """Key values on two or more rows, with the number of rows; NULL keys are ignored."""
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    return (
        df.where(present)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULL count (NaN is not NULL) and exact distinct non-NULL values.

    Each row becomes narrow (column, value) pairs, which are counted map-side: only a column's distinct
    values are shuffled, and a value that most rows hold is one of them. Every task sums up its share of a
    column before the shares meet, so no task holds all values of one. Values are compared as text.
    """
    cells = [
        # adding zero turns -0.0 into 0.0, which it equals
        F.struct(F.lit(name).alias("column_name"), (F.col(f"`{name}`") + 0.0 if kind == "double" else F.col(f"`{name}`")).cast("string").alias("value"))
        for name, kind in df.dtypes
    ]
    counted = df.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.column_name", "c.value").agg(F.count(F.lit(1)).alias("n"))
    summed = counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values")
    )
    every = df.sparkSession.createDataFrame([(name,) for name in df.columns], "column_name string")
    return every.join(summed, "column_name", "left").fillna(0, ["rows", "nulls", "distinct_values"])


_DRIFT_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("arrivals_type", StringType(), True),
        StructField("resent_type", StringType(), True),
        StructField("same_type", BooleanType(), False),
    ]
)


def schema_drift(
    spark: SparkSession, left: DataFrame, right: DataFrame, names: tuple[str, str] = ("arrivals_type", "resent_type")
) -> DataFrame:
    """Compare two tables' columns: each side's simple type name, NULL where absent.

    Only schemas are compared (footer metadata), so no data is scanned.
    """
    lt = {f.name: f.dataType.simpleString() for f in left.schema.fields}
    rt = {f.name: f.dataType.simpleString() for f in right.schema.fields}
    order = list(lt) + [c for c in rt if c not in lt]
    rows = [(c, lt.get(c), rt.get(c), c in lt and c in rt and lt[c] == rt[c]) for c in order]
    schema = StructType(
        [
            _DRIFT_SCHEMA["column_name"],
            StructField(names[0], StringType(), True),
            StructField(names[1], StringType(), True),
            _DRIFT_SCHEMA["same_type"],
        ]
    )
    return spark.createDataFrame(rows, schema)
