"""Jobs over the lookup tables and the dimension builders, plus key resolution for arrivals.

Each ``run_*`` function reads the raw tables of a folder and returns one result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import date_key, epoch_days_to_date, percentage, to_bigint, to_int, trim_strings
from starforge.operators.cleaning import drop_incomplete
from starforge.operators.lookup import lookup
from starforge.plans.dimensions import dim_country, dim_port, dim_state, dim_time
from starforge.plans.fact import clean_arrivals, known_countries, known_ports
from starforge.plans.inputs import (
    COUNTRY_LIST_SQL,
    PORT_LIST_SQL,
    STATE_TOTALS_SQL,
    VALID_ARRIVALS_SQL,
    city_figures,
    country_list,
    read_inputs,
    read_raw,
    state_totals,
    valid_arrivals,
    with_sql,
)
from starforge.plans.star import build_dimensions


def run_drop_incomplete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Port lookup rows with no NULL field, values untouched."""
    return drop_incomplete(read_raw(spark, source_dir, "port_codes"))


def run_trim_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every text column of the port lookup trimmed of outer spaces."""
    return trim_strings(read_raw(spark, source_dir, "port_codes"))


def run_keep_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First complete country row per trimmed name, in file order."""
    return country_list(read_raw(spark, source_dir, "country_codes"))


def run_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable country ids: (country_code, id)."""
    return dim_country(read_raw(spark, source_dir, "country_codes")).select("country_code", "id")


def run_dedup_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_figures(read_raw(spark, source_dir, "city_demographics"))


def run_sum_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_totals(read_raw(spark, source_dir, "city_demographics"))


def run_percentage(spark: SparkSession, source_dir: str) -> DataFrame:
    totals = state_totals(read_raw(spark, source_dir, "city_demographics"))
    return totals.select(
        "state", "state_code",
        percentage("foreign_population", "state_population").alias("percentage_foreign_population"),
    )


def run_dim_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_country(read_raw(spark, source_dir, "country_codes"))


def run_dim_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_port(read_raw(spark, source_dir, "port_codes"))


def run_dim_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_state(read_raw(spark, source_dir, "city_demographics"))


def run_dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_time(valid_arrivals(read_raw(spark, source_dir, "arrivals")))


# ---- arrivals resolved against lookups ----------------------------------------------------


def run_clean_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    return clean_arrivals(ins.arrivals, ins.country_codes, ins.port_codes)


def run_conform_port(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    return clean_arrivals(
        ins.arrivals, ins.country_codes, ins.port_codes, ["cicid", "i94port", "i94port_cleaned"]
    )


def run_conform_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    return clean_arrivals(
        ins.arrivals, ins.country_codes, ins.port_codes, ["cicid", "i94cit_cleaned", "i94res_cleaned"]
    )


def country_keys(clean: DataFrame, countries: DataFrame, checked: bool = False) -> DataFrame:
    """Names and ids of both country roles (NULL where the code is unknown).

    ``checked``: ``countries`` is a checked dimension (bounded, unique codes)."""
    countries = known_countries(countries)
    out = lookup(clean, F.col("i94cit_cleaned"), countries, "country_code",
                 {"country_name": "citizenship_name", "id": "country_of_citizenship_id"},
                 bounded=checked, check_unique=not checked)
    out = lookup(out, F.col("i94res_cleaned"), countries, "country_code",
                 {"country_name": "residence_name", "id": "country_of_residence_id"},
                 bounded=checked, check_unique=not checked)
    return out


def run_lookup_country_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    dims = build_dimensions(spark, ins)
    clean = clean_arrivals(ins.arrivals, ins.country_codes, ins.port_codes,
                           ["cicid", "i94cit_cleaned", "i94res_cleaned"])
    return country_keys(clean, dims.country, checked=True).select(
        "cicid", "citizenship_name", "residence_name",
        "country_of_citizenship_id", "country_of_residence_id",
    )


def run_lookup_state_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """State of each arrival's destination code; a code held by several states gives a row each."""
    ins = read_inputs(spark, source_dir)
    clean = clean_arrivals(ins.arrivals, ins.country_codes, ins.port_codes, ["cicid", "i94addr"])
    out = lookup(clean, F.col("i94addr"), dim_state(ins.city_demographics), "state_province_code",
                 {"state": "state", "id": "destination_state_id"}, check_unique=False)
    return out.select("cicid", "i94addr", "state", "destination_state_id")


def run_lookup_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrival and departure dates with their time keys (``yyyymmdd``, computed, no join)."""
    valid = valid_arrivals(read_raw(spark, source_dir, "arrivals"))
    dated = valid.select(
        to_bigint("cicid").alias("cicid"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        epoch_days_to_date("depdate").alias("departure_date"),
    )
    return dated.select(
        "cicid", "arrival_date", "departure_date",
        date_key("arrival_date").alias("arrival_date_id"),
        date_key("departure_date").alias("departure_date_id"),
    )


def run_lookup_port_key(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    dims = build_dimensions(spark, ins)
    clean = clean_arrivals(ins.arrivals, ins.country_codes, ins.port_codes,
                           ["cicid", "i94port_cleaned"])
    out = lookup(clean, F.col("i94port_cleaned"), known_ports(dims.port), "code",
                 {"location": "location", "id": "port_of_entry_id"}, bounded=True, check_unique=False)
    return out.select("cicid", "i94port_cleaned", "location", "port_of_entry_id")


def run_lookup_mode_key(spark: SparkSession, source_dir: str) -> DataFrame:
    ins = read_inputs(spark, source_dir)
    dims = build_dimensions(spark, ins)
    clean = clean_arrivals(ins.arrivals, ins.country_codes, ins.port_codes, ["cicid", "i94mode"])
    out = lookup(clean, to_int("i94mode"), dims.entry_mode, "entry_type_code",
                 {"entry_type": "entry_type", "id": "i94_entry_mode_id"}, bounded=True, check_unique=False)
    return out.select("cicid", to_int("i94mode").alias("i94mode"), "entry_type", "i94_entry_mode_id")


def run_fact_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    from starforge.plans.star import star_from

    return star_from(spark, source_dir).fact


# ---- reference SQL (DuckDB) ---------------------------------------------------------------

DROP_INCOMPLETE_SQL = """SELECT * FROM port_codes
WHERE line_no IS NOT NULL AND code IS NOT NULL AND location IS NOT NULL AND state IS NOT NULL"""

TRIM_STRINGS_SQL = """SELECT line_no, trim(code) AS code, trim(location) AS location,
       trim(state) AS state FROM port_codes"""

KEEP_FIRST_SQL = with_sql(COUNTRY_LIST_SQL) + "SELECT * FROM countries"

DEDUP_CITIES_SQL = with_sql(STATE_TOTALS_SQL) + "SELECT state, city, total_population, foreign_born, state_code FROM cities"

SUM_BY_STATE_SQL = with_sql(STATE_TOTALS_SQL) + "SELECT * FROM states"

PERCENTAGE_SQL = with_sql(STATE_TOTALS_SQL) + """SELECT state, state_code,
  CASE WHEN state_population = 0 THEN NULL
       ELSE CAST(foreign_population AS DOUBLE) * 100.0 / state_population END AS percentage_foreign_population
FROM states"""

CONFORM_PORT_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, i94port,
  CASE WHEN i94port IN (SELECT code FROM ports) THEN i94port ELSE 'xxx' END AS i94port_cleaned
FROM valid"""

CONFORM_COUNTRIES_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL) + """SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid,
  CASE WHEN TRY_CAST(trunc(i94cit) AS INTEGER) IN (SELECT country_code FROM countries)
       THEN TRY_CAST(trunc(i94cit) AS INTEGER) ELSE 9999 END AS i94cit_cleaned,
  CASE WHEN TRY_CAST(trunc(i94res) AS INTEGER) IN (SELECT country_code FROM countries)
       THEN TRY_CAST(trunc(i94res) AS INTEGER) ELSE 9999 END AS i94res_cleaned
FROM valid"""

# Dimensions number their rows in natural-key order, so their ids can be stated in SQL too.
DIM_COUNTRY_SQL = with_sql(COUNTRY_LIST_SQL) + """SELECT CAST(row_number() OVER (ORDER BY country_code, line_no) AS BIGINT) AS id,
  region, country_code, country_name FROM countries"""

SURROGATE_KEYS_SQL = with_sql(COUNTRY_LIST_SQL) + """SELECT country_code,
  CAST(row_number() OVER (ORDER BY country_code, line_no) AS BIGINT) AS id FROM countries"""

DIM_PORT_SQL = with_sql(PORT_LIST_SQL) + """SELECT CAST(row_number() OVER (ORDER BY code, line_no) AS BIGINT) AS id,
  code, location, state FROM ports"""

DIM_STATE_SQL = with_sql(STATE_TOTALS_SQL) + """SELECT CAST(row_number() OVER (ORDER BY state_code, state) AS BIGINT) AS id,
  state, state_code AS state_province_code, state_population, foreign_population,
  CASE WHEN state_population = 0 THEN NULL
       ELSE CAST(foreign_population AS DOUBLE) * 100.0 / state_population END AS percentage_foreign_population
FROM states"""

DIM_TIME_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT CAST(year(dt) * 10000 + month(dt) * 100 + day(dt) AS BIGINT) AS id,
  i94_date, dt AS date, CAST(month(dt) AS INTEGER) AS month, CAST(year(dt) AS INTEGER) AS year,
  CAST(day(dt) AS INTEGER) AS day, CAST(quarter(dt) AS INTEGER) AS quarter
FROM (SELECT DISTINCT d AS i94_date, DATE '1960-01-01' + d AS dt FROM (
  SELECT TRY_CAST(trunc(arrdate) AS INTEGER) AS d FROM valid
  UNION ALL SELECT TRY_CAST(trunc(depdate) AS INTEGER) FROM valid) t) u"""

LOOKUP_DATE_KEYS_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, a AS arrival_date,
  d AS departure_date, CAST(year(a) * 10000 + month(a) * 100 + day(a) AS BIGINT) AS arrival_date_id,
  CAST(year(d) * 10000 + month(d) * 100 + day(d) AS BIGINT) AS departure_date_id
FROM (SELECT cicid, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS a,
             DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS d FROM valid) t"""

LOOKUP_MODE_KEY_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT TRY_CAST(trunc(v.cicid) AS BIGINT) AS cicid,
  TRY_CAST(trunc(v.i94mode) AS INTEGER) AS i94mode, m.entry_type, m.id AS i94_entry_mode_id
FROM valid v LEFT JOIN (VALUES (1, 'Air', CAST(1 AS BIGINT)), (2, 'Sea', 2), (3, 'Land', 3), (9, 'Not Reported', 4))
  m(code, entry_type, id) ON TRY_CAST(trunc(v.i94mode) AS INTEGER) = m.code"""

LOOKUP_COUNTRY_KEYS_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL) + """, dim AS (
  SELECT CAST(row_number() OVER (ORDER BY country_code, line_no) AS BIGINT) AS id, country_code, country_name
  FROM countries
)
SELECT TRY_CAST(trunc(v.cicid) AS BIGINT) AS cicid, c.country_name AS citizenship_name,
  r.country_name AS residence_name, c.id AS country_of_citizenship_id, r.id AS country_of_residence_id
FROM valid v
LEFT JOIN dim c ON TRY_CAST(trunc(v.i94cit) AS INTEGER) = c.country_code
LEFT JOIN dim r ON TRY_CAST(trunc(v.i94res) AS INTEGER) = r.country_code"""

LOOKUP_PORT_KEY_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """, dim AS (
  SELECT CAST(row_number() OVER (ORDER BY code, line_no) AS BIGINT) AS id, code, location FROM ports
)
SELECT TRY_CAST(trunc(v.cicid) AS BIGINT) AS cicid,
  CASE WHEN d.code IS NULL THEN 'xxx' ELSE v.i94port END AS i94port_cleaned, d.location, d.id AS port_of_entry_id
FROM valid v LEFT JOIN dim d ON v.i94port = d.code"""

LOOKUP_STATE_KEY_SQL = with_sql(VALID_ARRIVALS_SQL, STATE_TOTALS_SQL) + """, dim AS (
  SELECT CAST(row_number() OVER (ORDER BY state_code, state) AS BIGINT) AS id, state, state_code FROM states
)
SELECT TRY_CAST(trunc(v.cicid) AS BIGINT) AS cicid, v.i94addr, d.state, d.id AS destination_state_id
FROM valid v LEFT JOIN dim d ON v.i94addr = d.state_code"""
