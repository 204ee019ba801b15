"""Versions of a set of tables that is published as a whole.

A version lists where each of its tables lies. It is published by creating one catalog table,
``version_<number>``, over that list, which either happens or not: readers see all tables of one
version, never some of two. Two writers that start from the same version can't both publish the
next, so neither overwrites what it hasn't seen. Earlier versions stay readable.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

#: Of each table, the folder of each partition; a table without partitions has one, named "".
Locations = dict[str, dict[str, str]]

_LAYOUT = "table_name string, partition string, location string, row_count long"


class VersionConflict(RuntimeError):
    """Raised when another writer has published since the version that a change started from."""


def latest_version(spark: SparkSession, database: str) -> int:
    """Number of the version that readers see; 0 before the first."""
    if not spark.catalog.databaseExists(database):
        return 0
    names = [row["tableName"] for row in spark.sql(f"SHOW TABLES IN `{database}` LIKE 'version_*'").collect()]
    return max((int(name.removeprefix("version_")) for name in names), default=0)


def version_parts(spark: SparkSession, database: str, version: int) -> DataFrame:
    """What a version holds: table_name, partition, location and row_count (NULL if not counted)."""
    if not version:
        return spark.createDataFrame([], _LAYOUT)
    return spark.table(f"`{database}`.`version_{version}`")


def version_locations(spark: SparkSession, database: str, version: int) -> Locations:
    found: Locations = {}
    for row in version_parts(spark, database, version).collect():
        found.setdefault(row["table_name"], {})[row["partition"]] = row["location"]
    return found


def publish_version(
    spark: SparkSession, database: str, folder: str, tables: Locations, after: int,
    row_counts: dict[tuple[str, str], int] | None = None,
) -> int:
    """Make ``tables`` the version that follows ``after``; returns its number.

    The list is written to ``folder``, which must be new. Raises :class:`VersionConflict`, and
    changes nothing, if ``after`` isn't the latest version any more.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    counts = row_counts or {}
    rows = [(name, part, place, counts.get((name, part))) for name, parts in tables.items() for part, place in parts.items()]
    spark.createDataFrame(rows, _LAYOUT).coalesce(1).write.parquet(folder)
    try:
        spark.sql(f"CREATE TABLE `{database}`.`version_{after + 1}` ({_LAYOUT}) USING parquet LOCATION '{folder}'")
    except AnalysisException as error:
        if "ALREADY_EXISTS" in (error.getCondition() or ""):
            raise VersionConflict(f"{database}: version {after + 1} was published by another writer") from error
        raise
    return after + 1


def read_parts(spark: SparkSession, parts: dict[str, str], schema=None) -> DataFrame:
    """One table from the folders of its partitions, which may lie under several roots.

    A partition named ``year=2016/month=3`` lies in a folder that ends so; its values are read from there.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if set(parts) == {""}:
        return reader.parquet(parts[""])
    roots: dict[str, list[str]] = {}
    for part, place in parts.items():
        roots.setdefault(place.removesuffix(f"/{part}"), []).append(place)
    frames = [reader.option("basePath", root).parquet(*places) for root, places in sorted(roots.items())]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
