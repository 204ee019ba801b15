"""Lines of raw lookup files that lose values, or don't reach their dimension at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import to_int, trim_spaces
from starforge.operators.aggregate import COUNT

# Of each lookup file: the place of its code among a line's fields, and of the name that must not repeat.
FILES = {"countries": (1, 2), "ports": (0, None)}
FIELDS = 3


def line_problems(spark: SparkSession, path: str, code: int, name: int | None, sep: str = ",") -> DataFrame:
    """Lines of an unquoted text file with a header that are read only in part or dropped.

    Returns ``line`` (from 1 below the header), ``content``, the line's trimmed ``code`` and ``problems``,
    joined by commas: ``cut`` (more fields than are read), ``incomplete`` (a field is empty or missing)
    and ``repeated`` (complete, but an earlier complete line has the same trimmed ``name``). The file must be
    dimension-sized: one task numbers its lines.
    """
    lines = spark.read.text(path).coalesce(1).select(F.monotonically_increasing_id().alias("line"), F.col("value").alias("content"))
    parts = F.split("content", f"[{sep}]", -1)
    fields = [F.nullif(F.get(parts, F.lit(place)), F.lit("")) for place in range(FIELDS)]
    complete = F.forall(F.array(*fields), lambda field: field.isNotNull())
    read = lines.where("line > 0").select(
        "line", "content", trim_spaces(fields[code]).alias("code"), (F.size(parts) > FIELDS).alias("cut"),
        complete.alias("complete"), (trim_spaces(fields[name]) if name is not None else F.col("line").cast("string")).alias("name"),
    )
    first = F.min(F.when(F.col("complete"), F.col("line"))).over(Window.partitionBy("name"))
    problems = F.concat_ws(
        ",", F.when(F.col("cut"), "cut"), F.when(~F.col("complete"), "incomplete"),
        F.when(F.col("complete") & (first < F.col("line")), "repeated"),
    )
    return read.withColumn("problems", problems).where("problems <> ''").select("line", "content", "code", "problems")


def audit_lookup_files(spark: SparkSession, valid: DataFrame, paths: dict[str, str]) -> DataFrame:
    """Problems in the files ``paths`` gives for ``countries`` and ``ports``, with the valid arrivals that carry each
    line's code: file, line, content, problems, visitor_count."""
    visits = {"countries": to_int("i94res").cast("string"), "ports": F.col("i94port")}
    found = None
    for file, path in paths.items():
        counts = valid.groupBy(visits[file].alias("code")).agg(F.count(F.lit(1)).alias(COUNT))
        lines = line_problems(spark, path, *FILES[file])
        if file == "countries":
            lines = lines.withColumn("code", F.col("code").try_cast("int").cast("string"))
        part = lines.join(counts, "code", "left").select(
            F.lit(file).alias("file"), "line", "content", "problems", F.coalesce(COUNT, F.lit(0)).alias(COUNT)
        )
        found = part if found is None else found.unionByName(part)
    return found
