"""How published figures change when corrected records arrive."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.aggregate import COUNT
from starforge.plans.inputs import ARRIVAL_COLUMNS, COUNTRY_LIST_SQL, read_inputs, read_raw, with_sql
from starforge.plans.reports import visitors_by_country_quarter
from starforge.plans.warehouse import Warehouse, build_warehouse, published_star
from starforge.session import scratch_dir
from starforge.sources.versions import latest_version


def replace_records(arrivals: DataFrame, resent: DataFrame) -> DataFrame:
    """``resent`` and the arrivals whose record number it doesn't hold."""
    kept = arrivals.join(resent.select("cicid").distinct(), "cicid", "left_anti")
    return kept.select(*ARRIVAL_COLUMNS).unionByName(resent.select(*ARRIVAL_COLUMNS))


def report_revisions(spark: SparkSession, warehouse: Warehouse, before: int, after: int) -> DataFrame:
    """Visitors per country of residence and quarter that differ between two published versions.

    Returns country_name, quarter, visitors_before and visitors_after, 0 where a version has none.
    """
    key = ["country_name", "quarter"]
    old, new = (visitors_by_country_quarter(published_star(spark, warehouse, version)) for version in (before, after))
    both = old.withColumnRenamed(COUNT, "old").join(new.withColumnRenamed(COUNT, "new"), key, "full")
    figures = both.select(*key, F.coalesce("old", F.lit(0)).alias("visitors_before"), F.coalesce("new", F.lit(0)).alias("visitors_after"))
    return figures.where("visitors_before <> visitors_after")


def run_report_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the arrivals, then the same with resent records in place of earlier ones, and compare."""
    warehouse = Warehouse(scratch_dir(spark, "revisions"), f"revisions_{uuid.uuid4().hex[:8]}")
    inputs = read_inputs(spark, source_dir)
    build_warehouse(spark, inputs, warehouse)
    before = latest_version(spark, warehouse.database)
    corrected = replace_records(inputs.arrivals, read_raw(spark, source_dir, "arrivals_resent"))
    build_warehouse(spark, replace(inputs, arrivals=corrected), warehouse)
    return report_revisions(spark, warehouse, before, latest_version(spark, warehouse.database))


# Reference SQL (DuckDB) over the raw tables.
REPORT_REVISIONS_SQL = with_sql(COUNTRY_LIST_SQL) + """,
versions AS (
  SELECT 0 AS version, i94res, arrdate, depdate, gender FROM arrivals
  UNION ALL SELECT 1, i94res, arrdate, depdate, gender FROM arrivals_resent
  UNION ALL SELECT 1, i94res, arrdate, depdate, gender FROM arrivals a
  WHERE NOT EXISTS (SELECT 1 FROM arrivals_resent r WHERE r.cicid = a.cicid)
)
SELECT country_name, CAST(quarter(DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER)) AS INTEGER) AS quarter,
  count(*) FILTER (WHERE version = 0) AS visitors_before, count(*) FILTER (WHERE version = 1) AS visitors_after
FROM versions JOIN countries ON TRY_CAST(trunc(i94res) AS INTEGER) = country_code
WHERE TRY_CAST(trunc(arrdate) AS INTEGER) >= 0 AND TRY_CAST(trunc(depdate) AS INTEGER) >= 0 AND gender IS NOT NULL
GROUP BY 1, 2 HAVING visitors_before <> visitors_after"""
