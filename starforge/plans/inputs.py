"""The raw inputs of the arrivals warehouse and the rules that clean them.

Raw admission records (``arrivals``) come with three lookups: countries, ports of entry and
city demographics. Everything here is lazy: functions return DataFrames whose plans Spark
optimises as a whole, so filters and column pruning reach the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starforge.functions import trim_spaces, whole_days
from starforge.operators.cleaning import Rule, drop_incomplete, filter_valid, keep_first
from starforge.operators.columns import normalize_columns
from starforge.session import table_path
from starforge.sources.readers import scan_csv

# The 28 columns of a raw arrivals delivery, in delivery order.
ARRIVAL_COLUMNS = [
    "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode",
    "i94addr", "depdate", "i94bir", "i94visa", "count", "dtadfile", "visapost", "occup",
    "entdepa", "entdepd", "entdepu", "matflag", "biryear", "dtaddto", "gender", "insnum",
    "airline", "admnum", "fltno", "visatype",
]

# Sentinels for codes that match no lookup row.
UNKNOWN_COUNTRY = 9999
UNKNOWN_PORT = "xxx"

# Entry modes of the feed: (code, label).
ENTRY_MODES = [(1, "Air"), (2, "Sea"), (3, "Land"), (9, "Not Reported")]

# Visa categories of the feed: (code, label).
VISA_CATEGORIES = [(1, "Business"), (2, "Pleasure"), (3, "Student")]


# Declared layouts of the raw tables (Spark DDL). Reading with a declared schema skips
# footer-based schema discovery; a file whose types differ fails loudly at read time.
_DOUBLES = {"cicid", "i94yr", "i94mon", "i94cit", "i94res", "arrdate", "i94mode", "depdate",
            "i94bir", "i94visa", "count", "biryear", "admnum"}
ARRIVALS_DDL = ", ".join(
    f"`{c}` {'double' if c in _DOUBLES else 'string'}" for c in ARRIVAL_COLUMNS
)
RESENT_DDL = ARRIVALS_DDL + ", `validres` double, `delete_dup` double"
COUNTRY_CODES_DDL = "line_no bigint, region string, country_code int, country_name string"
PORT_CODES_DDL = "line_no bigint, code string, location string, state string"
CITY_DEMOGRAPHICS_DDL = (
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_of_veterans int, foreign_born int, "
    "average_household_size double, state_code string, race string, `count` int"
)
SCHEMAS = {
    "arrivals": ARRIVALS_DDL,
    "arrivals_resent": RESENT_DDL,
    "country_codes": COUNTRY_CODES_DDL,
    "port_codes": PORT_CODES_DDL,
    "city_demographics": CITY_DEMOGRAPHICS_DDL,
}


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<source_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(source_dir, name))


@dataclass(frozen=True)
class Inputs:
    """Raw tables of one delivery. Any may be replaced by a user-built DataFrame."""

    arrivals: DataFrame
    country_codes: DataFrame
    port_codes: DataFrame
    city_demographics: DataFrame


def read_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Read the four raw tables stored as ``<source_dir>/<name>.parquet``."""

    def read(name: str) -> DataFrame:
        return read_raw(spark, source_dir, name)

    return Inputs(
        arrivals=read("arrivals"),
        country_codes=read("country_codes"),
        port_codes=read("port_codes"),
        city_demographics=read("city_demographics"),
    )


def read_lookup_text(spark: SparkSession, path: str, name: str, sep: str = ",") -> DataFrame:
    """The lookup ``name`` from a delimited text file with a header and unquoted fields.

    Headers may be padded, in any case, and hold spaces or hyphens for underscores. Surplus fields
    are cut; empty or missing ones, and numbers that can't be read, are NULL. ``line_no`` follows the
    file's order, for which one task reads the whole file: these are dimension-sized.
    """
    text = normalize_columns(scan_csv(spark, path, sep, infer_types=False, quote="", multiLine=True))
    columns = {c.lower(): F.col(f"`{c}`") for c in text.columns} | {"line_no": F.monotonically_increasing_id() + 1}
    schema = StructType.fromDDL(SCHEMAS[name])
    return text.select(*[
        columns[f.name] if isinstance(f.dataType, StringType) else F.trim(columns[f.name].cast("string")).try_cast(f.dataType)
        for f in schema
    ]).toDF(*schema.names)


def read_delivery(
    spark: SparkSession, arrivals: DataFrame, countries: str, ports: str, cities: str
) -> Inputs:
    """Arrivals with their lookups as first received: countries and ports separated by commas, city
    demographics by semicolons."""
    return Inputs(
        arrivals=arrivals,
        country_codes=read_lookup_text(spark, countries, "country_codes"),
        port_codes=read_lookup_text(spark, ports, "port_codes"),
        city_demographics=read_lookup_text(spark, cities, "city_demographics", ";"),
    )


def read_arrivals(spark: SparkSession, source_dir: str, name: str = "arrivals") -> DataFrame:
    """Raw arrival records (or the resent delivery with ``name="arrivals_resent"``)."""
    return read_raw(spark, source_dir, name)


def arrival_rules() -> list[Rule]:
    """Validity rules of an arrival record, in reporting order.

    Dates are whole days (cut toward zero; NaN is NULL) that must be present and not
    negative; departure before arrival is not checked. Gender must be recorded.
    """
    return [
        Rule("arrival", whole_days("arrdate") >= 0),
        Rule("departure", whole_days("depdate") >= 0),
        Rule("gender", F.col("gender").isNotNull()),
    ]


def admitted_rules() -> list[Rule]:
    """Arrival and gender rules only: admitted records whose departure may be missing."""
    return [r for r in arrival_rules() if r.name != "departure"]


def valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrival records passing every rule, unchanged; repeated rows each pass."""
    return filter_valid(arrivals, arrival_rules())


def country_list(country_codes: DataFrame) -> DataFrame:
    """Complete country rows, trimmed, first in file order per trimmed name (case matters).

    Columns: line_no, region, country_code, country_name.
    """
    complete = drop_incomplete(country_codes.select("line_no", "region", "country_code", "country_name"))
    trimmed = complete.select(
        "line_no",
        trim_spaces("region").alias("region"),
        "country_code",
        trim_spaces("country_name").alias("country_name"),
    )
    return keep_first(trimmed, ["country_name"], "line_no")


def port_list(port_codes: DataFrame) -> DataFrame:
    """Complete port rows with code, location and state trimmed of outer spaces."""
    complete = drop_incomplete(port_codes.select("line_no", "code", "location", "state"))
    return complete.select(
        "line_no",
        trim_spaces("code").alias("code"),
        trim_spaces("location").alias("location"),
        trim_spaces("state").alias("state"),
    )


def complete_cities(city_demographics: DataFrame) -> DataFrame:
    """City rows with no NULL (or NaN) in any column."""
    return drop_incomplete(city_demographics)


def city_figures(city_demographics: DataFrame) -> DataFrame:
    """Distinct (state, city, total_population, foreign_born, state_code) of complete rows.

    A city repeats once per population group; rows with different figures both survive.
    State name and code are trimmed first, so padding does not split a city.
    """
    return complete_cities(city_demographics).select(
        trim_spaces("state").alias("state"),
        "city",
        "total_population",
        "foreign_born",
        trim_spaces("state_code").alias("state_code"),
    ).distinct()


def state_totals(city_demographics: DataFrame) -> DataFrame:
    """Population and foreign-born totals per (state, state_code) over listed cities."""
    return city_figures(city_demographics).groupBy("state", "state_code").agg(
        F.sum("total_population").cast("bigint").alias("state_population"),
        F.sum("foreign_born").cast("bigint").alias("foreign_population"),
    )


# Reference SQL (DuckDB dialect) over the raw tables, shared by the per-query reference
# SQL constants that tests compare queries with. Whole days: TRY_CAST(trunc(x) AS INTEGER).
VALID_ARRIVALS_SQL = """valid AS (
  SELECT * FROM arrivals
  WHERE TRY_CAST(trunc(arrdate) AS INTEGER) >= 0
    AND TRY_CAST(trunc(depdate) AS INTEGER) >= 0
    AND gender IS NOT NULL
)"""

COUNTRY_LIST_SQL = """countries AS (
  SELECT line_no, region, country_code, country_name FROM (
    SELECT line_no, trim(region) AS region, country_code, trim(country_name) AS country_name,
           row_number() OVER (PARTITION BY trim(country_name) ORDER BY line_no) AS rn
    FROM country_codes
    WHERE line_no IS NOT NULL AND region IS NOT NULL
      AND country_code IS NOT NULL AND country_name IS NOT NULL
  ) t WHERE rn = 1
)"""

PORT_LIST_SQL = """ports AS (
  SELECT line_no, trim(code) AS code, trim(location) AS location, trim(state) AS state
  FROM port_codes
  WHERE line_no IS NOT NULL AND code IS NOT NULL AND location IS NOT NULL AND state IS NOT NULL
)"""

STATE_TOTALS_SQL = """cities AS (
  SELECT DISTINCT trim(state) AS state, city, total_population, foreign_born,
         trim(state_code) AS state_code
  FROM city_demographics
  WHERE city IS NOT NULL AND state IS NOT NULL AND median_age IS NOT NULL
    AND NOT isnan(median_age) AND male_population IS NOT NULL
    AND female_population IS NOT NULL AND total_population IS NOT NULL
    AND number_of_veterans IS NOT NULL AND foreign_born IS NOT NULL
    AND average_household_size IS NOT NULL AND NOT isnan(average_household_size)
    AND state_code IS NOT NULL AND race IS NOT NULL AND count IS NOT NULL
),
states AS (
  SELECT state, state_code, CAST(sum(total_population) AS BIGINT) AS state_population,
         CAST(sum(foreign_born) AS BIGINT) AS foreign_population
  FROM cities GROUP BY state, state_code
)"""

# Valid arrivals resolved to their country of residence (inner: unresolved rows drop out).
RESIDENT_ARRIVALS_SQL = """resident AS (
  SELECT v.*, c.country_name, c.region,
         DATE '1960-01-01' + TRY_CAST(trunc(v.arrdate) AS INTEGER) AS arrival_date
  FROM valid v JOIN countries c ON TRY_CAST(trunc(v.i94res) AS INTEGER) = c.country_code
)"""


def with_sql(*ctes: str) -> str:
    """Join CTE definitions into one ``WITH`` clause."""
    return "WITH " + ",\n".join(ctes) + "\n"
