"""Handing the published star to an external warehouse's bulk loader, one file per table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.inputs import COUNTRY_LIST_SQL, PORT_LIST_SQL, STATE_TOTALS_SQL, VALID_ARRIVALS_SQL, read_inputs, with_sql
from starforge.plans.star import TABLES, Star, read_star
from starforge.plans.warehouse import Warehouse, build_warehouse, published_star
from starforge.session import scratch_dir
from starforge.sources.sinks import write_parquet

# Columns of the loader's fact table, in its order: bulk loaders match columns by position.
LOADED_FACT_COLUMNS = [
    "id", "cicid", "visitor_birth_year", "gender", "i94_entry_mode_id", "insnum", "airline", "admnum", "fltno",
    "i94visa", "visapost_1", "occup_1", "dtadfile", "entdepa", "entdepd", "matflag", "arrival_date_id",
    "country_of_citizenship_id", "country_of_residence_id", "port_of_entry_id", "destination_state_id", "departure_date_id",
]


def export_star(star: Star, folder: str) -> dict[str, int]:
    """Write each table of a star as a single Parquet file in ``<folder>/<table>``, replacing earlier ones.

    The fact has the columns of ``LOADED_FACT_COLUMNS``. One task writes each file, which is what such a
    loader asks for; to load in parallel, use ``write_parquet``. Of a stored star that task reads the table itself,
    as compressed columns, since shuffled rows would be several times as large. A star built from raw inputs is
    worked out in parallel first. Returns rows written per table.
    """
    tables = star.tables() | {"fact_arrivals": star.fact_with(LOADED_FACT_COLUMNS)}
    stored = star.stored_fact is not None
    return {
        name: write_parquet(df.coalesce(1) if stored else df, f"{folder}/{name}", single_file=not stored)
        for name, df in tables.items()
    }


def described_arrivals(star: Star) -> DataFrame:
    """Every arrival of a star with what its keys stand for; NULL where a key is."""
    fact, dims = star.fact, star.dims
    links = [
        (dims.time, "arrival_date_id", "date", "arrival_date"), (dims.time, "departure_date_id", "date", "departure_date"),
        (dims.entry_mode, "i94_entry_mode_id", "entry_type", "entry_type"),
        (dims.country, "country_of_citizenship_id", "country_name", "citizenship"),
        (dims.country, "country_of_residence_id", "country_name", "residence"),
        (dims.port, "port_of_entry_id", "code", "port_code"),
        (dims.state, "destination_state_id", "state_province_code", "state_code"),
    ]
    for dim, key, column, name in links:
        fact = fact.join(dim.select(F.col("id").alias(key), F.col(column).alias(name)), key, "left")
    return fact.select("cicid", "visitor_birth_year", "gender", "airline", "dtadfile", *[link[3] for link in links])


def run_export_for_bulk_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the warehouse, export it, and describe the arrivals from the exported files alone."""
    root = scratch_dir(spark, "export")
    warehouse = Warehouse(root, f"export_{uuid.uuid4().hex[:8]}")
    build_warehouse(spark, read_inputs(spark, source_dir), warehouse)
    export_star(published_star(spark, warehouse), f"{root}/files")
    return described_arrivals(read_star(spark, {name: f"{root}/files/{name}" for name in TABLES}))


# Reference SQL (DuckDB) over the raw tables.
EXPORT_FOR_BULK_LOAD_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, PORT_LIST_SQL, STATE_TOTALS_SQL) + """
SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, TRY_CAST(round(biryear) AS DECIMAL(18,0)) AS visitor_birth_year, gender, airline,
  dtadfile, DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
  DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date,
  CASE TRY_CAST(trunc(i94mode) AS INTEGER) WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not Reported' END AS entry_type,
  c.country_name AS citizenship, r.country_name AS residence, p.code AS port_code, s.state_code
FROM valid v
LEFT JOIN countries c ON TRY_CAST(trunc(i94cit) AS INTEGER) = c.country_code
LEFT JOIN countries r ON TRY_CAST(trunc(i94res) AS INTEGER) = r.country_code
LEFT JOIN ports p ON i94port = p.code
LEFT JOIN (SELECT DISTINCT state_code FROM states) s ON i94addr = s.state_code"""
