"""Visitor reports over the arrivals star.

Each report counts fact rows ("visitors" are admissions, not distinct people). Reports
aggregate the fact by its foreign keys first and only then join the small aggregated
result to the dimensions, so the fact itself is never joined row by row here: one scan,
a map-side partial count, and a shuffle of a few hundred rows.

Country reports take ``role``: ``"residence"`` (default) counts by the country of
residence, ``"citizenship"`` by the country of citizenship.

``run_*`` functions build the star from raw tables in a folder and run one report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import calendar_parts, percentage
from starforge.functions.days import date_of_key
from starforge.operators.aggregate import COUNT, count_by, sort_by_count, with_positions
from starforge.operators.quality import check_non_empty, raise_on_failure
from starforge.plans.inputs import (
    COUNTRY_LIST_SQL,
    PORT_LIST_SQL,
    RESIDENT_ARRIVALS_SQL,
    STATE_TOTALS_SQL,
    VALID_ARRIVALS_SQL,
    with_sql,
)
from starforge.plans.star import Star, star_from

ROLE_KEYS = {
    "residence": "country_of_residence_id",
    "citizenship": "country_of_citizenship_id",
}


def _sum_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(COUNT).cast("bigint").alias(COUNT))


def _counts_with(
    star: Star, fact_keys: list[str], joins: list[tuple[DataFrame, str, dict[str, str]]]
) -> DataFrame:
    """Fact rows counted per ``fact_keys``, then joined (inner) to dimensions by id."""
    counts = count_by(star.fact_with(fact_keys), fact_keys)
    for dim, fk, take in joins:
        side = dim.select(F.col("id").alias(f"_id_{fk}"), *[F.col(c).alias(n) for c, n in take.items()])
        counts = counts.join(side, F.col(fk) == F.col(f"_id_{fk}"), "inner")
    return counts


def _country_counts(star: Star, role: str, extra_keys: list[str] | None = None) -> DataFrame:
    fk = ROLE_KEYS[role]
    joins = [(star.dims.country, fk, {"country_name": "country_name", "region": "region"})]
    return _counts_with(star, [fk] + (extra_keys or []), joins)


def _with_calendar(counts: DataFrame) -> DataFrame:
    """Year, month and quarter of arrival, from the date key alone."""
    parts = calendar_parts(date_of_key("arrival_date_id"))
    return counts.withColumns({name: parts[name] for name in ("year", "month", "quarter")})


def visitors_by_country(star: Star, role: str = "residence") -> DataFrame:
    """(country_name, region, visitor_count), largest first."""
    out = _sum_counts(_country_counts(star, role), ["country_name", "region"])
    return sort_by_count(out, ties=["country_name", "region"])


def visitors_by_region(star: Star, role: str = "residence") -> DataFrame:
    """(region, visitor_count), largest first; variant spellings stay separate rows."""
    out = _sum_counts(_country_counts(star, role), ["region"])
    return sort_by_count(out, ties=["region"])


def visitors_by_state(star: Star) -> DataFrame:
    """(state, foreign_population, visitor_count), largest first; states without visitors absent."""
    counts = _counts_with(
        star, ["destination_state_id"], [(star.dims.state, "destination_state_id", {"state": "state"})]
    )
    per_state = _sum_counts(counts, ["state"])
    foreign = star.dims.state.groupBy("state").agg(
        F.sum("foreign_population").cast("bigint").alias("foreign_population")
    )
    out = per_state.join(foreign, "state").select("state", "foreign_population", COUNT)
    return sort_by_count(out, ties=["state"])


def visitors_by_region_quarter(star: Star, role: str = "residence", by_year: bool = False) -> DataFrame:
    """(region, quarter, visitor_count) by arrival date; quarters without the year by default."""
    keys = ["region", "quarter"] + (["year"] if by_year else [])
    counts = _with_calendar(_country_counts(star, role, ["arrival_date_id"]))
    return _sum_counts(counts, keys).select(*keys, COUNT)


def visitors_by_port(star: Star, by_quarter: bool = True) -> DataFrame:
    """(location, quarter, visitor_count), largest first; ports sharing a location merge."""
    keys = ["location"] + (["quarter"] if by_quarter else [])
    joins = [(star.dims.port, "port_of_entry_id", {"location": "location"})]
    fact_keys = ["port_of_entry_id"]
    if by_quarter:
        counts = _with_calendar(_counts_with(star, [*fact_keys, "arrival_date_id"], joins))
    else:
        counts = _counts_with(star, fact_keys, joins)
    out = _sum_counts(counts, keys)
    return sort_by_count(out, ties=keys)


def visitors_by_country_quarter(star: Star, role: str = "residence") -> DataFrame:
    """(country_name, quarter, visitor_count) by arrival date, quarters without the year."""
    counts = _with_calendar(_country_counts(star, role, ["arrival_date_id"]))
    return _sum_counts(counts, ["country_name", "quarter"])


def visitors_by_region_month(star: Star, role: str = "residence") -> DataFrame:
    """(region, month, visitor_count) by calendar month of arrival, months without the year."""
    counts = _with_calendar(_country_counts(star, role, ["arrival_date_id"]))
    return _sum_counts(counts, ["region", "month"])


def state_visitor_share(star: Star) -> DataFrame:
    """Each state's share of visitors beside its foreign-born percentage.

    Columns: state, visitor_count, visitor_percentage (of all counted visitors),
    percentage_foreign_population (NULL when the state's population sum is 0).
    """
    counts = _counts_with(
        star, ["destination_state_id"], [(star.dims.state, "destination_state_id", {"state": "state"})]
    )
    per_state = _sum_counts(counts, ["state"])
    figures = star.dims.state.groupBy("state").agg(
        F.sum("foreign_population").alias("_foreign"), F.sum("state_population").alias("_pop")
    )
    total = per_state.agg(F.sum(COUNT).alias("_all"))
    out = per_state.join(figures, "state").crossJoin(F.broadcast(total))
    return out.select(
        "state",
        COUNT,
        percentage(COUNT, "_all").alias("visitor_percentage"),
        percentage("_foreign", "_pop").alias("percentage_foreign_population"),
    )


def visitors_by_visa_category(star: Star) -> DataFrame:
    """(visa_type, visitor_count), largest first: arrivals per visa category label.

    Uses the fact's visa category key; records with an unknown category are not counted.
    """
    counts = _counts_with(
        star, ["visa_category_id"], [(star.dims.visa_category, "visa_category_id", {"visa_type": "visa_type"})]
    )
    return sort_by_count(_sum_counts(counts, ["visa_type"]), ties=["visa_type"])


def star_join_rows(star: Star, role: str = "residence") -> DataFrame:
    """Fact rows fully matched to country and arrival date, with names and the quarter.

    Columns: cicid, country_name, region, arrival_date, quarter. Rows whose country key is
    unresolved drop out. The date comes from its key, so that the fact isn't shuffled for it.
    """
    fk = ROLE_KEYS[role]
    country = star.dims.country.select(
        F.col("id").alias("_cid"), "country_name", "region"
    )
    fact = star.fact_with(["cicid", fk, "arrival_date_id"])
    out = fact.join(country, F.col(fk) == F.col("_cid"), "inner")
    date = date_of_key("arrival_date_id")
    return out.select("cicid", "country_name", "region", date.alias("arrival_date"), F.quarter(date).alias("quarter"))


def ranked_countries(star: Star, role: str = "residence") -> DataFrame:
    """The visitors-by-country report with a 1-based ``position``; ties by name, then region."""
    countries = star.dims.country.count()
    ranked = with_positions(visitors_by_country(star, role), ties=["country_name", "region"], rows_bound=countries)
    return ranked.select("position", "country_name", "region", COUNT).orderBy("position")


# The five warehouse reports that must be non-empty before a build is published.
WAREHOUSE_REPORTS = {
    "visitors_by_country": visitors_by_country,
    "visitors_by_region": visitors_by_region,
    "visitors_by_state": visitors_by_state,
    "visitors_by_region_quarter": visitors_by_region_quarter,
    "visitors_by_port": visitors_by_port,
}


def report_checks(star: Star) -> DataFrame:
    """(check_name, row_count, passed) for the five warehouse reports."""
    return check_non_empty({name: fn(star) for name, fn in WAREHOUSE_REPORTS.items()})


# Fact keys and dimension joins that make each warehouse report produce a row.
_REPORT_LINKS = {
    "visitors_by_country": [("country_of_residence_id", "country")],
    "visitors_by_region": [("country_of_residence_id", "country")],
    "visitors_by_state": [("destination_state_id", "state")],
    "visitors_by_region_quarter": [("country_of_residence_id", "country")],
    "visitors_by_port": [("port_of_entry_id", "port")],
}


def report_presence(star: Star) -> DataFrame:
    """(check_name, passed): whether each warehouse report would return at least one row.

    A report is non-empty exactly when some fact row resolves all of its dimension joins,
    so each check is an existence test (``limit(1)``): tasks stop at their first match
    instead of aggregating the whole fact.
    """
    parts = []
    for name, links in _REPORT_LINKS.items():
        rows = star.fact_with([fk for fk, _ in links])
        for fk, dim in links:
            ids = getattr(star.dims, dim).select(F.col("id").alias(f"_{fk}"))
            rows = rows.join(ids, F.col(fk) == F.col(f"_{fk}"), "left_semi")
        found = rows.limit(1).agg(F.count(F.lit(1)).alias("n"))
        parts.append(found.select(F.lit(name).alias("check_name"), (F.col("n") > 0).alias("passed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_reports(star: Star) -> DataFrame:
    """Run the five report checks; raise naming every empty report after running all five."""
    return raise_on_failure(report_checks(star), "check_name")


# ---- jobs over the raw tables of a folder -------------------------------------------------


def run_visitors_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_country(star_from(spark, source_dir))


def run_visitors_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_region(star_from(spark, source_dir))


def run_visitors_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_state(star_from(spark, source_dir))


def run_visitors_by_region_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_region_quarter(star_from(spark, source_dir))


def run_visitors_by_port(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_port(star_from(spark, source_dir))


def run_visitors_by_country_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_country_quarter(star_from(spark, source_dir))


def run_visitors_by_region_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_region_month(star_from(spark, source_dir))


def run_state_visitor_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return state_visitor_share(star_from(spark, source_dir))


def run_visitors_by_visa_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return visitors_by_visa_category(star_from(spark, source_dir))


def run_star_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return star_join_rows(star_from(spark, source_dir))


def run_sort_by_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranked_countries(star_from(spark, source_dir))


def run_check_non_empty(spark: SparkSession, source_dir: str) -> DataFrame:
    return require_reports(star_from(spark, source_dir))


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

VISITORS_BY_COUNTRY_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT country_name, region, count(*) AS visitor_count
FROM resident GROUP BY country_name, region ORDER BY visitor_count DESC"""

VISITORS_BY_REGION_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT region, count(*) AS visitor_count
FROM resident GROUP BY region ORDER BY visitor_count DESC"""

VISITORS_BY_STATE_SQL = with_sql(VALID_ARRIVALS_SQL, STATE_TOTALS_SQL) + """,
counted AS (
  SELECT s.state, count(*) AS visitor_count
  FROM valid v JOIN states s ON v.i94addr = s.state_code GROUP BY s.state
)
SELECT c.state, f.foreign_population, c.visitor_count
FROM counted c JOIN (SELECT state, CAST(sum(foreign_population) AS BIGINT) AS foreign_population
                     FROM states GROUP BY state) f ON c.state = f.state
ORDER BY c.visitor_count DESC"""

VISITORS_BY_REGION_QUARTER_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT region, CAST(quarter(arrival_date) AS INTEGER) AS quarter, count(*) AS visitor_count
FROM resident GROUP BY 1, 2"""

VISITORS_BY_PORT_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """
SELECT p.location, CAST(quarter(DATE '1960-01-01' + TRY_CAST(trunc(v.arrdate) AS INTEGER)) AS INTEGER) AS quarter,
       count(*) AS visitor_count
FROM valid v JOIN ports p ON v.i94port = p.code
GROUP BY 1, 2 ORDER BY visitor_count DESC"""

VISITORS_BY_COUNTRY_QUARTER_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT country_name, CAST(quarter(arrival_date) AS INTEGER) AS quarter, count(*) AS visitor_count
FROM resident GROUP BY 1, 2"""

VISITORS_BY_REGION_MONTH_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT region, CAST(month(arrival_date) AS INTEGER) AS month, count(*) AS visitor_count
FROM resident GROUP BY 1, 2"""

STATE_VISITOR_SHARE_SQL = with_sql(VALID_ARRIVALS_SQL, STATE_TOTALS_SQL) + """,
counted AS (
  SELECT s.state, count(*) AS visitor_count
  FROM valid v JOIN states s ON v.i94addr = s.state_code GROUP BY s.state
),
figures AS (
  SELECT state, sum(foreign_population) AS f, sum(state_population) AS p FROM states GROUP BY state
)
SELECT c.state, c.visitor_count,
       100.0 * c.visitor_count / sum(c.visitor_count) OVER () AS visitor_percentage,
       CASE WHEN g.p = 0 THEN NULL ELSE CAST(g.f AS DOUBLE) * 100.0 / g.p END AS percentage_foreign_population
FROM counted c JOIN figures g ON c.state = g.state"""

STAR_JOIN_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, country_name, region, arrival_date,
       CAST(quarter(arrival_date) AS INTEGER) AS quarter
FROM resident"""

SORT_BY_COUNT_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, RESIDENT_ARRIVALS_SQL) + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, country_name, region) AS INTEGER) AS position,
       country_name, region, count(*) AS visitor_count
FROM resident GROUP BY country_name, region ORDER BY position"""

CHECK_NON_EMPTY_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS check_name, count(*) AS row_count, count(*) > 0 AS passed FROM ({sql}) t"
    for name, sql in [
        ("visitors_by_country", VISITORS_BY_COUNTRY_SQL),
        ("visitors_by_region", VISITORS_BY_REGION_SQL),
        ("visitors_by_state", VISITORS_BY_STATE_SQL),
        ("visitors_by_region_quarter", VISITORS_BY_REGION_QUARTER_SQL),
        ("visitors_by_port", VISITORS_BY_PORT_SQL),
    ]
)

VISITORS_BY_VISA_CATEGORY_SQL = with_sql(VALID_ARRIVALS_SQL) + """SELECT c.visa_type, count(*) AS visitor_count
FROM valid v JOIN (VALUES (1, 'Business'), (2, 'Pleasure'), (3, 'Student')) c(code, visa_type)
  ON TRY_CAST(trunc(v.i94visa) AS INTEGER) = c.code
GROUP BY 1 ORDER BY visitor_count DESC"""
