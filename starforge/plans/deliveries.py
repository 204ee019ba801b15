"""Comparing a resent delivery of arrival records with the records already held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.lookup import checked_broadcast
from starforge.plans.inputs import ARRIVAL_COLUMNS, read_raw
from starforge.session import scratch_dir


def _values(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per column of each record: its place among the columns, its name and value as text."""
    kinds = dict(rows.dtypes)
    cells = [
        F.struct(
            F.lit(place).alias("place"), F.lit(name).alias("name"),
            # adding zero turns -0.0 into 0.0, which it equals
            (F.col(name) + F.lit(0.0) if kinds[name] == "double" else F.col(name)).cast("string").alias("value"),
        )
        for place, name in enumerate(ARRIVAL_COLUMNS)
    ]
    return rows.select("cicid", *keep, F.explode(F.array(*cells)).alias("cell")).select("cicid", *keep, "cell.*")


def compare_deliveries(arrivals: DataFrame, resent: DataFrame) -> DataFrame:
    """Whether each resent record is new, changed or repeated, and which columns changed.

    A record is ``repeated`` if ``arrivals`` holds an equal one, ``changed`` if it holds its record
    number, else ``new``. ``changed_columns`` of a changed record lists, joined by commas, the columns
    whose value no held record of that number has. NULL equals NULL, and NaN equals NaN.

    Values are compared as narrow (record number, column, value) rows, each kept once for the
    held records, so a number repeated very often never meets in one task.
    """
    spark = resent.sparkSession
    path = scratch_dir(spark, "resent")
    resent.select(*ARRIVAL_COLUMNS, F.monotonically_increasing_id().alias("row")).write.parquet(path)
    rows = spark.read.parquet(path)
    held = arrivals.select(*ARRIVAL_COLUMNS).join(checked_broadcast(rows.select("cicid").distinct()), "cicid", "left_semi")
    whole = F.struct(*ARRIVAL_COLUMNS)
    equal = held.select(whole.alias("held")).distinct()
    differing = rows.join(equal, whole == F.col("held"), "left_anti")
    known = _values(held).select("cicid", "place", F.col("value").alias("known")).distinct()
    cells = _values(differing, "row").alias("r")
    unseen = cells.join(
        known.alias("k"),
        (F.col("r.cicid") == F.col("k.cicid")) & (F.col("r.place") == F.col("k.place"))
        & F.col("value").eqNullSafe(F.col("known")),
        "left_anti",
    )
    names = F.transform(F.array_sort(F.collect_list(F.struct("place", "name"))), lambda cell: cell["name"])
    changes = differing.select("row", F.lit(True).alias("differs")).join(
        unseen.groupBy("row").agg(names.alias("names")), "row", "left"
    )
    # A record number that no held record has is itself an unseen value.
    change = (
        F.when(F.col("differs").isNull(), "repeated")
        .when(F.array_contains("names", "cicid"), "new").otherwise("changed")
    )
    return rows.join(changes, "row", "left").withColumn("change", change).select(
        "cicid", "i94yr", "i94mon", "change",
        F.when(F.col("change") == "changed", F.concat_ws(",", "names")).alias("changed_columns"),
    )


def run_compare_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    return compare_deliveries(read_raw(spark, source_dir, "arrivals"), read_raw(spark, source_dir, "arrivals_resent"))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

_HELD = "SELECT 1 FROM arrivals a WHERE a.cicid = r.cicid"
_SAME = " AND ".join(f'a."{c}" IS NOT DISTINCT FROM r."{c}"' for c in ARRIVAL_COLUMNS)
_CHANGED = ", ".join(
    f"""CASE WHEN NOT EXISTS ({_HELD} AND a."{c}" IS NOT DISTINCT FROM r."{c}") THEN '{c}' END""" for c in ARRIVAL_COLUMNS
)

COMPARE_DELIVERIES_SQL = f"""SELECT cicid, i94yr, i94mon, change,
  CASE WHEN change = 'changed' THEN names END AS changed_columns
FROM (SELECT cicid, i94yr, i94mon, concat_ws(',', {_CHANGED}) AS names,
  CASE WHEN EXISTS ({_HELD} AND {_SAME}) THEN 'repeated' WHEN EXISTS ({_HELD}) THEN 'changed' ELSE 'new' END AS change
  FROM arrivals_resent r) t"""
