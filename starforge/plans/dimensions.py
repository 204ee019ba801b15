"""Dimension tables of the arrivals star.

Every dimension has a surrogate ``id`` (positive bigint) first. Lookup-based dimensions are
numbered in the order of their natural key, so reruns and any partitioning of the input
give every member the same id. ``dim_time`` uses the date itself as key (``yyyymmdd``),
which lets the fact compute its date keys without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from starforge.functions import calendar_parts, date_key, epoch_days_to_date, percentage, whole_days
from starforge.operators.cleaning import distinct_values, union_values
from starforge.operators.keys import sequential_keys
from starforge.sources.readers import literal_table
from starforge.plans.inputs import (
    ENTRY_MODES,
    VISA_CATEGORIES,
    country_list,
    port_list,
    state_totals,
)


def dim_country(country_codes: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """One row per country name (first in file order): id, region, country_code, country_name."""
    countries = country_list(country_codes)
    keyed = sequential_keys(countries, ["country_code", "line_no"], rows_bound=rows_bound)
    return keyed.select("id", "region", "country_code", "country_name")


def dim_port(port_codes: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """One row per complete port row: id, code, location, state (all trimmed)."""
    keyed = sequential_keys(port_list(port_codes), ["code", "line_no"], rows_bound=rows_bound)
    return keyed.select("id", "code", "location", "state")


def dim_state(city_demographics: DataFrame, rows_bound: int | None = None) -> DataFrame:
    """Cities rolled up to states with the foreign-born percentage.

    Columns: id, state, state_province_code, state_population, foreign_population,
    percentage_foreign_population (unrounded; NULL when the population is 0).
    """
    totals = state_totals(city_demographics).select(
        "state",
        F.col("state_code").alias("state_province_code"),
        "state_population",
        "foreign_population",
        percentage("foreign_population", "state_population").alias(
            "percentage_foreign_population"
        ),
    )
    return sequential_keys(totals, ["state_province_code", "state"], rows_bound=rows_bound)


def day_offsets(valid: DataFrame) -> DataFrame:
    """Distinct whole-day offsets used as arrival or departure (``i94_date``), in one scan."""
    return union_values(
        valid, [whole_days("arrdate"), whole_days("depdate")], "i94_date"
    ).where(F.col("i94_date").isNotNull())


def calendar_of(days: DataFrame, day_col: str = "i94_date") -> DataFrame:
    """Date and calendar parts of each day offset: i94_date, date, year, month, day, quarter."""
    dated = days.select(F.col(day_col).alias("i94_date"), epoch_days_to_date(day_col).alias("date"))
    parts = calendar_parts("date")
    return dated.select(
        "i94_date", "date", parts["year"].alias("year"), parts["month"].alias("month"),
        parts["day"].alias("day"), parts["quarter"].alias("quarter"),
    )


def dim_time(valid: DataFrame) -> DataFrame:
    """Days seen in valid arrivals (not a gap-free calendar), keyed ``yyyymmdd``.

    Columns: id, i94_date, date, month, year, day, quarter.
    """
    cal = calendar_of(day_offsets(valid))
    return cal.select(
        date_key("date").alias("id"), "i94_date", "date", "month", "year", "day", "quarter"
    )


def _literal_dimension(
    spark: SparkSession, rows: list[tuple[int, str]], code: str, label: str
) -> DataFrame:
    schema = StructType(
        [
            StructField("id", LongType(), False),
            StructField(code, IntegerType(), False),
            StructField(label, StringType(), False),
        ]
    )
    data = [(i + 1, c, name) for i, (c, name) in enumerate(sorted(rows))]
    return literal_table(spark, data, schema)


def dim_entry_mode(spark: SparkSession) -> DataFrame:
    """Entry modes: id, entry_type_code, entry_type (1 Air, 2 Sea, 3 Land, 9 Not Reported)."""
    return _literal_dimension(spark, ENTRY_MODES, "entry_type_code", "entry_type")


def dim_visa_category(spark: SparkSession) -> DataFrame:
    """Visa categories: id, visa_code, visa_type (1 Business, 2 Pleasure, 3 Student)."""
    return _literal_dimension(spark, VISA_CATEGORIES, "visa_code", "visa_type")


def dim_visa_type(arrivals: DataFrame) -> DataFrame:
    """Distinct raw visa classes, NULL included, compared exactly."""
    return distinct_values(arrivals, ["visatype"])
