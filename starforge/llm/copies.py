"""Exact copies of documents, found by splitting the corpus on successive bytes of its texts.

All documents start in one group. Each round splits every group by the next block of bytes. A
group of one document is settled, and so is one whose texts all end in the block: its members are
equal. The others go on to the next round, so most texts are compared on their first bytes alone and
only copies are read to their end. Blocks grow from round to round.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_dir, table_path

#: Bytes that the first round splits by, how many times more each later round takes, and the most.
FIRST, GROWTH, MOST = 64, 32, 1 << 20
#: A group with over one in so many of the rows left is frequent.
FREQUENT = 1000


def normal(text: Column) -> Column:
    """The text in UTF-8 with A-Z in lower case and nothing else changed; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # lower() is much faster, and means the same where all characters are ASCII.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(lower).cast("binary")


def _with_groups(rows: DataFrame, groups: DataFrame, total: int) -> DataFrame:
    """Rows with the columns of their group, which is known by ``part`` and ``block``.

    Fewer than ``FREQUENT`` groups are frequent, and together their blocks hold no more bytes than
    so many average texts. They are broadcast, so that no task gets all rows of one. The rest are
    joined by shuffle.
    """
    frequent = F.broadcast(groups.where(F.col("n") > total / FREQUENT))
    rare = groups.where(F.col("n") <= total / FREQUENT)
    key = ["part", "block"]
    return rows.join(frequent, key).unionByName(rows.join(frequent, key, "left_anti").join(rare, key))


def exact_copies(docs: DataFrame, first: int = FIRST) -> DataFrame:
    """Groups of documents whose whole texts are equal but for the case of A-Z.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and a NULL text counts as an
    empty one. Of each group the row with the largest ``doc_id`` stays; a NULL id is smaller than any
    other. Rows that share both id and text can't be told apart and stay or go together.

    Returns one row per document: ``doc_id``, ``keep_id`` (the ``doc_id`` that stays),
    ``group_size``, ``kept`` and ``text_sha256`` of the text as compared. Texts are equal because
    their bytes are; the checksum takes no part in that.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "copies")
    rows = docs.select("doc_id", F.col("text").alias("raw"), F.lit(0).cast("long").alias("part"))
    # The first block is cut from the first characters, so that the rest need not be normalised for it.
    rows = rows.withColumn("block", F.substring(normal(F.substring("raw", 1, first)), 1, first))
    text, at, width, settled = normal(F.col("raw")), 0, first, []
    while True:
        path = f"{root}/{len(settled)}"
        ended = F.length("block") < width
        groups = rows.groupBy("part", "block").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keep_id"))
        groups.withColumn("next", F.monotonically_increasing_id()).write.parquet(f"{path}/groups")
        groups = spark.read.parquet(f"{path}/groups")
        total, left = groups.agg(F.sum("n"), F.count_if((F.col("n") > 1) & ~ended)).first()
        done = (F.col("n") == 1) | ended
        _with_groups(rows, groups, total or 0).select(
            "doc_id", "keep_id", F.col("n").alias("group_size"), F.when(done, F.sha2(text, 256)).alias("text_sha256"),
            F.when(~done, text).alias("text"), F.col("next").alias("part"), done.alias("done"),
        ).write.parquet(f"{path}/rows")
        stored = spark.read.parquet(f"{path}/rows")
        settled.append(stored.where("done").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
        if not left:
            break
        at, width, text = at + width, min(MOST, width * GROWTH), F.col("text")
        rows = stored.where("NOT done").select("doc_id", "text", "part", F.substring("text", at + 1, width).alias("block"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    return found


def run_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact copies in the documents table."""
    return exact_copies(spark.read.parquet(table_path(folder, "documents")))
