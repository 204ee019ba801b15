"""Jobs over raw arrival records: validation, casts, day offsets, profiling.

Each ``run_*`` function reads the raw tables of a folder and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import (
    align_key,
    epoch_days_to_date,
    fill_unknown,
    to_bigint,
    to_int,
    to_whole_decimal,
    whole_days,
)
from starforge.operators.aggregate import count_by
from starforge.operators.lookup import checked_broadcast
from starforge.operators.cleaning import distinct_values, filter_valid, rejected_rows
from starforge.operators.quality import column_profile, find_duplicates, row_counts, schema_drift
from starforge.plans.dimensions import calendar_of, day_offsets, dim_visa_type
from starforge.plans.inputs import (
    ARRIVAL_COLUMNS,
    VALID_ARRIVALS_SQL,
    arrival_rules,
    read_raw,
    valid_arrivals,
    with_sql,
)

RAW_TABLES = ["arrivals", "arrivals_resent", "country_codes", "port_codes", "city_demographics"]


def run_filter_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival records passing every validity rule, all 28 columns unchanged."""
    return filter_valid(read_raw(spark, source_dir, "arrivals"), arrival_rules())


def run_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records failing validation with every failed rule (arrival, departure, gender)."""
    raw = read_raw(spark, source_dir, "arrivals").select(
        "cicid", "i94yr", "i94mon", "arrdate", "depdate", "gender"
    )
    return rejected_rows(raw, arrival_rules())


def run_negative_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct negative whole-day offsets among raw arrival and departure dates."""
    raw = read_raw(spark, source_dir, "arrivals")
    days = raw.select(F.explode(F.array(whole_days("arrdate"), whole_days("depdate"))).alias("i94_date"))
    return days.where(F.col("i94_date") < 0).distinct()


def run_union_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return day_offsets(valid_arrivals(read_raw(spark, source_dir, "arrivals")))


def run_calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    cal = calendar_of(day_offsets(valid_arrivals(read_raw(spark, source_dir, "arrivals"))))
    return cal.select("i94_date", "date", "year", "month", "day", "quarter")


def run_epoch_days_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "arrivals").select("arrdate")
    days = raw.where(F.col("arrdate").isNotNull() & ~F.isnan("arrdate")).distinct()
    return days.select("arrdate", epoch_days_to_date("arrdate").alias("arrival_date"))


def run_cast_integers(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "arrivals")
    return raw.select(
        to_bigint("cicid").alias("cicid"),
        to_int("i94cit").alias("i94cit"),
        to_int("i94res").alias("i94res"),
        to_int("i94bir").alias("i94bir"),
    )


def run_cast_decimals(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir, "arrivals")
    return raw.select(
        to_bigint("cicid").alias("cicid"),
        to_whole_decimal("biryear").alias("visitor_birth_year"),
        to_whole_decimal("admnum").alias("admnum"),
    )


def run_fill_unknown(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = valid_arrivals(read_raw(spark, source_dir, "arrivals"))
    return valid.select(
        to_bigint("cicid").alias("cicid"),
        fill_unknown("visapost").alias("visapost_1"),
        fill_unknown("occup").alias("occup_1"),
    )


def run_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_values(read_raw(spark, source_dir, "arrivals"), ["i94port"])


def run_dim_visa_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_visa_type(read_raw(spark, source_dir, "arrivals"))


def run_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts({name: read_raw(spark, source_dir, name) for name in RAW_TABLES})


def run_find_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return find_duplicates(read_raw(spark, source_dir, "arrivals"), ["cicid"])


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_profile(read_raw(spark, source_dir, "arrivals").select(*ARRIVAL_COLUMNS))


def run_schema_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-by-column type comparison of the two deliveries, from their stored schemas."""
    from starforge.session import table_path

    left = spark.read.parquet(table_path(source_dir, "arrivals"))
    right = spark.read.parquet(table_path(source_dir, "arrivals_resent"))
    return schema_drift(spark, left, right)


def late_records(arrivals: DataFrame) -> DataFrame:
    """Rows filed under a (year, month) other than their arrival date's, counted per pair."""
    dated = arrivals.where(F.col("arrdate").isNotNull() & ~F.isnan("arrdate")).select(
        to_int("i94yr").alias("i94yr"),
        to_int("i94mon").alias("i94mon"),
        epoch_days_to_date("arrdate").alias("d"),
    )
    parts = dated.select(
        "i94yr", "i94mon", F.year("d").alias("arrival_year"), F.month("d").alias("arrival_month")
    )
    late = parts.where(
        ~F.coalesce(
            (F.col("i94yr") == F.col("arrival_year")) & (F.col("i94mon") == F.col("arrival_month")),
            F.lit(False),
        )
    )
    return count_by(late, ["i94yr", "i94mon", "arrival_year", "arrival_month"], "rows")


def run_late_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_records(read_raw(spark, source_dir, "arrivals"))


def run_align_key_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw residence codes (doubles) matched to integer country codes."""
    raw = read_raw(spark, source_dir, "arrivals").select("i94res")
    codes = raw.where(F.col("i94res").isNotNull() & ~F.isnan("i94res")).distinct()
    known = read_raw(spark, source_dir, "country_codes").select(
        F.col("country_code").alias("_code")
    ).where(F.col("_code").isNotNull()).distinct()
    joined = codes.join(checked_broadcast(known), align_key("i94res") == F.col("_code"), "left")
    return joined.select("i94res", F.col("_code").alias("country_code"))


def rejection_summary(arrivals: DataFrame) -> DataFrame:
    """Rejected records per filing period and combination of failed rules.

    Columns: i94yr, i94mon (int), reasons (failed rule names joined by ','), rows. A feed
    whose rejections jump for one month or one rule shows up here first.
    """
    rejected = rejected_rows(arrivals.select("i94yr", "i94mon", "arrdate", "depdate", "gender"), arrival_rules())
    return count_by(
        rejected.select(to_int("i94yr").alias("i94yr"), to_int("i94mon").alias("i94mon"), "reasons"),
        ["i94yr", "i94mon", "reasons"],
        "rows",
    )


def run_rejection_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejection_summary(read_raw(spark, source_dir, "arrivals"))


def run_count_by(spark: SparkSession, source_dir: str) -> DataFrame:
    valid = valid_arrivals(read_raw(spark, source_dir, "arrivals"))
    return count_by(
        valid.select(to_int("i94mode").alias("i94mode"), to_int("i94visa").alias("i94visa")),
        ["i94mode", "i94visa"],
    )


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

_WHOLE_ARR = "TRY_CAST(trunc(arrdate) AS INTEGER)"
_WHOLE_DEP = "TRY_CAST(trunc(depdate) AS INTEGER)"

FILTER_VALID_SQL = with_sql(VALID_ARRIVALS_SQL) + "SELECT * FROM valid"

REJECTED_ROWS_SQL = f"""SELECT cicid, i94yr, i94mon, arrdate, depdate, gender,
  concat_ws(',',
    CASE WHEN NOT coalesce({_WHOLE_ARR} >= 0, false) THEN 'arrival' END,
    CASE WHEN NOT coalesce({_WHOLE_DEP} >= 0, false) THEN 'departure' END,
    CASE WHEN gender IS NULL THEN 'gender' END) AS reasons
FROM arrivals
WHERE NOT (coalesce({_WHOLE_ARR} >= 0, false) AND coalesce({_WHOLE_DEP} >= 0, false)
           AND gender IS NOT NULL)"""

NEGATIVE_DATES_SQL = f"""SELECT DISTINCT d AS i94_date FROM (
  SELECT {_WHOLE_ARR} AS d FROM arrivals UNION ALL SELECT {_WHOLE_DEP} FROM arrivals) t
WHERE d < 0"""

UNION_DATES_SQL = with_sql(VALID_ARRIVALS_SQL) + f"""SELECT DISTINCT d AS i94_date FROM (
  SELECT {_WHOLE_ARR} AS d FROM valid UNION ALL SELECT {_WHOLE_DEP} FROM valid) t"""

CALENDAR_PARTS_SQL = with_sql(VALID_ARRIVALS_SQL) + f"""SELECT i94_date, dt AS date,
  CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
  CAST(day(dt) AS INTEGER) AS day, CAST(quarter(dt) AS INTEGER) AS quarter
FROM (SELECT DISTINCT d AS i94_date, DATE '1960-01-01' + d AS dt FROM (
  SELECT {_WHOLE_ARR} AS d FROM valid UNION ALL SELECT {_WHOLE_DEP} FROM valid) t) u"""

EPOCH_DAYS_TO_DATE_SQL = f"""SELECT DISTINCT arrdate, DATE '1960-01-01' + {_WHOLE_ARR} AS arrival_date
FROM arrivals WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)"""

CAST_INTEGERS_SQL = """SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid,
  TRY_CAST(trunc(i94cit) AS INTEGER) AS i94cit, TRY_CAST(trunc(i94res) AS INTEGER) AS i94res,
  TRY_CAST(trunc(i94bir) AS INTEGER) AS i94bir FROM arrivals"""

CAST_DECIMALS_SQL = """SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid,
  TRY_CAST(round(biryear) AS DECIMAL(18,0)) AS visitor_birth_year,
  TRY_CAST(round(admnum) AS DECIMAL(18,0)) AS admnum FROM arrivals"""

FILL_UNKNOWN_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid,
  coalesce(visapost, 'Unknown') AS visapost_1, coalesce(occup, 'Unknown') AS occup_1 FROM valid"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT i94port FROM arrivals"

DIM_VISA_TYPE_SQL = "SELECT DISTINCT visatype FROM arrivals"

ROW_COUNT_SQL = """SELECT 'arrivals' AS table_name, count(*) AS row_count FROM arrivals
UNION ALL SELECT 'arrivals_resent', count(*) FROM arrivals_resent
UNION ALL SELECT 'country_codes', count(*) FROM country_codes
UNION ALL SELECT 'port_codes', count(*) FROM port_codes
UNION ALL SELECT 'city_demographics', count(*) FROM city_demographics"""

FIND_DUPLICATES_SQL = """SELECT cicid, count(*) AS copies FROM arrivals
WHERE cicid IS NOT NULL GROUP BY cicid HAVING count(*) > 1"""

LATE_RECORDS_SQL = f"""SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon,
  CAST(year(d) AS INTEGER) AS arrival_year, CAST(month(d) AS INTEGER) AS arrival_month, count(*) AS rows
FROM (SELECT *, DATE '1960-01-01' + {_WHOLE_ARR} AS d FROM arrivals
      WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)) t
WHERE NOT coalesce(CAST(trunc(i94yr) AS INTEGER) = year(d) AND CAST(trunc(i94mon) AS INTEGER) = month(d), false)
GROUP BY 1, 2, 3, 4"""

ALIGN_KEY_TYPES_SQL = """SELECT r.i94res, c.country_code FROM
  (SELECT DISTINCT i94res FROM arrivals WHERE i94res IS NOT NULL AND NOT isnan(i94res)) r
  LEFT JOIN (SELECT DISTINCT country_code FROM country_codes WHERE country_code IS NOT NULL) c
  ON TRY_CAST(trunc(r.i94res) AS INTEGER) = c.country_code"""

COUNT_BY_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode,
  TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa, count(*) AS visitor_count FROM valid GROUP BY 1, 2"""

COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f'SELECT \'{c}\' AS column_name, count(*) AS rows, count(*) - count("{c}") AS nulls, '
    f'count(DISTINCT "{c}") AS distinct_values FROM arrivals'
    for c in ARRIVAL_COLUMNS
)

REJECTION_SUMMARY_SQL = f"""SELECT CAST(trunc(i94yr) AS INTEGER) AS i94yr, CAST(trunc(i94mon) AS INTEGER) AS i94mon, reasons,
  count(*) AS rows FROM ({REJECTED_ROWS_SQL}) t GROUP BY 1, 2, 3"""
