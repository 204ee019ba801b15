"""An archive of arrival deliveries as received, each held exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.warehouse import Warehouse
from starforge.sources.readers import scan_parquet_merged
from starforge.sources.sinks import write_parquet
from starforge.sources.versions import latest_version, publish_version, version_locations, version_parts

TABLE = "deliveries"


def archived_deliveries(spark: SparkSession, archive: Warehouse) -> DataFrame:
    """Every archived row with the name of its ``delivery``; columns that a delivery lacked are NULL."""
    held = version_locations(spark, archive.database, latest_version(spark, archive.database))
    return scan_parquet_merged(spark, *sorted(held[TABLE].values()))


def archive_delivery(spark: SparkSession, archive: Warehouse, name: str, rows: DataFrame) -> int:
    """Add a delivery under its ``name``; returns its rows, or 0 if the archive already holds that name.

    New columns are taken up. A column whose type differs from the archive's raises ``ValueError``. Rows are
    written to a folder of their own and appear only when all are there, so a load that stopped can be
    repeated. Names and row counts are listed by ``version_parts``.
    """
    start = latest_version(spark, archive.database)
    listed = {row["partition"]: row for row in version_parts(spark, archive.database, start).collect()}
    if name in listed:
        return 0
    if listed:
        kinds = dict(archived_deliveries(spark, archive).dtypes)
        differing = [column for column, kind in rows.dtypes if kinds.get(column, kind) != kind]
        if differing:
            raise ValueError(f"delivery {name}: types differ from the archive's in {', '.join(differing)}")
    build = archive.new_build()
    count = write_parquet(rows.select(F.lit(name).alias("delivery"), *rows.columns), f"{build}/rows")
    places = {part: row["location"] for part, row in listed.items()} | {name: f"{build}/rows"}
    counts = {(TABLE, part): row["row_count"] for part, row in listed.items()} | {(TABLE, name): count}
    publish_version(spark, archive.database, f"{build}/version", {TABLE: places}, start, counts)
    return count
