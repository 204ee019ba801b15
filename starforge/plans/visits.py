"""Visits over time: how soon visitors return, and how many are in the country on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import epoch_days_to_date, to_int, to_whole_decimal, whole_days
from starforge.operators.lookup import checked_broadcast
from starforge.plans.dimensions import day_offsets
from starforge.plans.inputs import (
    COUNTRY_LIST_SQL,
    STATE_TOTALS_SQL,
    VALID_ARRIVALS_SQL,
    country_list,
    read_inputs,
    read_raw,
    state_totals,
    valid_arrivals,
    with_sql,
)


def repeat_visit_intervals(valid: DataFrame, countries: DataFrame) -> DataFrame:
    """Days between consecutive arrivals of one admission number, per country of residence.

    Arrivals of a number on one day count as one. An interval counts once for each country of
    residence recorded on its later day. Returns country_name, days_between, intervals and
    cumulative_share, the share of the country's intervals that are no longer.

    Rows are reduced to one per number and day first, so the window of a number holds days, not
    records.
    """
    days = valid.select(
        to_whole_decimal("admnum").alias("admnum"), whole_days("arrdate").alias("day"), to_int("i94res").alias("code")
    ).where(F.col("admnum").isNotNull()).groupBy("admnum", "day").agg(F.collect_set("code").alias("codes"))
    since = F.col("day") - F.lag("day").over(Window.partitionBy("admnum").orderBy("day"))
    gaps = days.select("codes", since.alias("days_between")).where(F.col("days_between").isNotNull())
    counts = gaps.select(F.explode("codes").alias("country_code"), "days_between").groupBy("country_code", "days_between").count()
    names = checked_broadcast(countries.select("country_code", "country_name"))
    named = counts.join(names, "country_code").groupBy("country_name", "days_between").agg(F.sum("count").alias("intervals"))
    country = Window.partitionBy("country_name")
    upto = F.sum("intervals").over(country.orderBy("days_between"))
    return named.withColumn("cumulative_share", upto / F.sum("intervals").over(country))


def visitors_present_by_day(valid: DataFrame, states: DataFrame) -> DataFrame:
    """Visitors in the country per destination state on each day that some valid arrival names.

    A visitor is present from the arrival day to the departure day, both included. Each stay adds
    one on its first day and takes one off after its last; sums of these per state and day are
    all that the running total sees.
    """
    codes = states.select(F.col("state_code").alias("i94addr")).distinct()
    stays = valid.select("i94addr", whole_days("arrdate").alias("first"), whole_days("depdate").cast("bigint").alias("last"))
    turns = F.array(
        F.struct(F.col("first").cast("bigint").alias("day"), F.lit(1).alias("step")),
        F.struct((F.col("last") + 1).alias("day"), F.lit(-1).alias("step")),
    )
    steps = (
        stays.where("last >= first").join(checked_broadcast(codes), "i94addr", "left_semi")
        .select("i94addr", F.explode(turns).alias("turn")).select("i94addr", "turn.*", F.lit(False).alias("listed"))
    )
    listed = day_offsets(valid).crossJoin(F.broadcast(codes.agg(F.collect_set("i94addr").alias("codes")))).select(
        F.explode("codes").alias("i94addr"), F.col("i94_date").cast("bigint").alias("day"), F.lit(0).alias("step"),
        F.lit(True).alias("listed"),
    )
    per_day = steps.unionByName(listed).groupBy("i94addr", "day").agg(F.sum("step").alias("step"), F.max("listed").alias("listed"))
    present = F.sum("step").over(Window.partitionBy("i94addr").orderBy("day"))
    return per_day.withColumn("visitors_present", present).where("listed AND visitors_present > 0").select(
        F.col("i94addr").alias("state_code"), epoch_days_to_date("day").alias("date"), "visitors_present"
    )


def overlapping_stays(valid: DataFrame) -> DataFrame:
    """Stays that begin before an earlier stay of the same admission number has ended.

    A stay is an arrival and a departure day not before it; records that repeat one count in ``records``. Stays
    are ordered by arrival, then departure. Returns admnum, arrival_date, departure_date and ``present_until``, the
    latest departure among all stays ahead in that order. Windows see distinct stays only, so a number
    repeated very often costs no more than its different pairs of days.
    """
    stays = valid.select(
        to_whole_decimal("admnum").alias("admnum"), whole_days("arrdate").alias("first"), whole_days("depdate").alias("last")
    ).where("admnum IS NOT NULL AND last >= first").groupBy("admnum", "first", "last").agg(F.count(F.lit(1)).alias("records"))
    ahead = Window.partitionBy("admnum").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    found = stays.withColumn("until", F.max("last").over(ahead)).where("first < until")
    return found.select(
        "admnum", epoch_days_to_date("first").alias("arrival_date"), epoch_days_to_date("last").alias("departure_date"),
        epoch_days_to_date("until").alias("present_until"), "records",
    )


def run_overlapping_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return overlapping_stays(valid_arrivals(read_raw(spark, source_dir, "arrivals")))


def run_repeat_visit_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = read_inputs(spark, source_dir)
    return repeat_visit_intervals(valid_arrivals(inputs.arrivals), country_list(inputs.country_codes))


def run_visitors_present_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    inputs = read_inputs(spark, source_dir)
    return visitors_present_by_day(valid_arrivals(inputs.arrivals), state_totals(inputs.city_demographics))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

REPEAT_VISIT_INTERVALS_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL) + """,
visits AS (
  SELECT DISTINCT TRY_CAST(round(admnum) AS DECIMAL(18,0)) AS admnum, TRY_CAST(trunc(arrdate) AS INTEGER) AS day,
         TRY_CAST(trunc(i94res) AS INTEGER) AS code
  FROM valid WHERE TRY_CAST(round(admnum) AS DECIMAL(18,0)) IS NOT NULL
),
gaps AS (
  SELECT admnum, day, day - lag(day) OVER (PARTITION BY admnum ORDER BY day) AS days_between
  FROM (SELECT DISTINCT admnum, day FROM visits) t
),
counted AS (
  SELECT country_name, days_between, count(*) AS intervals
  FROM gaps JOIN visits USING (admnum, day) JOIN countries ON code = country_code
  WHERE days_between IS NOT NULL GROUP BY 1, 2
)
SELECT country_name, days_between, intervals,
  sum(intervals) OVER (PARTITION BY country_name ORDER BY days_between) / sum(intervals) OVER (PARTITION BY country_name)
FROM counted"""

VISITORS_PRESENT_BY_DAY_SQL = with_sql(VALID_ARRIVALS_SQL, STATE_TOTALS_SQL) + """,
stays AS (
  SELECT i94addr, TRY_CAST(trunc(arrdate) AS INTEGER) AS first_day, TRY_CAST(trunc(depdate) AS INTEGER) AS last_day FROM valid
),
days AS (SELECT first_day AS day FROM stays UNION SELECT last_day FROM stays)
SELECT i94addr AS state_code, DATE '1960-01-01' + day AS date, count(*) AS visitors_present
FROM stays JOIN days ON day BETWEEN first_day AND last_day
WHERE i94addr IN (SELECT state_code FROM states) GROUP BY 1, 2"""


OVERLAPPING_STAYS_SQL = with_sql(VALID_ARRIVALS_SQL) + """,
stays AS (
  SELECT TRY_CAST(round(admnum) AS DECIMAL(18,0)) AS admnum, TRY_CAST(trunc(arrdate) AS INTEGER) AS first_day,
    TRY_CAST(trunc(depdate) AS INTEGER) AS last_day, count(*) AS records
  FROM valid GROUP BY 1, 2, 3 HAVING admnum IS NOT NULL AND last_day >= first_day
)
SELECT s.admnum, DATE '1960-01-01' + s.first_day AS arrival_date, DATE '1960-01-01' + s.last_day AS departure_date,
  DATE '1960-01-01' + max(e.last_day) AS present_until, any_value(s.records) AS records
FROM stays s JOIN stays e ON e.admnum = s.admnum AND (e.first_day, e.last_day) < (s.first_day, s.last_day)
GROUP BY s.admnum, s.first_day, s.last_day HAVING max(e.last_day) > s.first_day"""
