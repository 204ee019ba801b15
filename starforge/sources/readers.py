"""Readers: Parquet folders with drifting schemas, delimited text lookups, literal tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_parquet_merged(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files or folders whose files differ in columns, as one table.

    The schema is the union of the files' columns (absent columns read as NULL). A column
    present with conflicting types raises rather than being cast silently. No row is
    validated or dropped.
    """
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def scan_csv(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    header: bool = True,
    schema: StructType | str | None = None,
    infer_types: bool = True,
    **options,
) -> DataFrame:
    """Read a delimited text file with a header row, keeping ragged rows.

    Values keep their spaces; empty fields read as NULL. Short rows are padded with NULL
    and long rows keep their first fields (permissive mode). Types are inferred from the
    data unless a ``schema`` is given; declaring one avoids the extra inference pass. Other
    ``options`` go to Spark's reader.
    """
    reader = (
        spark.read.option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**options)
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_types)
    return reader.csv(path)


def literal_table(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A small typed table from in-code rows (reference data such as code lists)."""
    return spark.createDataFrame(rows, schema)
