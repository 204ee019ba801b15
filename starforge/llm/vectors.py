"""Near-duplicate vectors, found by counting collisions in many one-dimensional projections.

Vectors that point nearly the same way lie close together in almost every projection. Each vector
opens a window around its own place in each sorted projection. Another vector in most of its
windows is a candidate, and only candidates have their cosine worked out. The number of
windows asked for is set from the threshold, so that a pair just at it is almost never missed.

Half-spaces of further projections deal the vectors into cells, so that the vectors compared with
each other grow far slower than the square of the table. Equal vectors are compared as one, and counted as often
as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrow import merge_roots, whole_groups
from starforge.operators.graph import pair_components
from starforge.operators.lookup import spread_join
from starforge.session import scratch_dir, table_path

COSINE = 0.98
PROJECTIONS = 16
#: Half the width of a window, in standard deviations of how far a pair at the threshold lies apart.
WINDOW = 2.0
#: Chance of missing a pair at the threshold, in the cells and again in the count.
MISSED = 1e-5
#: Vectors that a cell should hold, and the most that meet in a task.
CELL, LARGEST = 512, 4096


def needed_collisions(projections: int = PROJECTIONS, window: float = WINDOW, missed: float = MISSED) -> int:
    """The most collisions that a pair at the threshold reaches but for a chance of ``missed``."""
    hit = math.erf(window / math.sqrt(2))
    below = 0.0
    for count in range(projections + 1):
        below += math.comb(projections, count) * hit**count * (1 - hit) ** (projections - count)
        if below > missed:
            return count
    return projections


def cell_plan(largest_group: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Half-spaces per cell, and how many independent ways to deal vectors into cells."""
    halves = max(0, math.ceil(math.log2(max(1, largest_group) / CELL)))
    together = (1 - math.acos(cosine) / math.pi) ** halves
    return halves, 1 if together == 1 else math.ceil(math.log(missed) / math.log(1 - together))


def directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def near_pairs(units: np.ndarray, cosine: float, first: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs of unit vectors with at least the given cosine, a block at a time.

    With ``first``, only pairs of one vector where it is true and one where it is false.
    """
    places = units @ directions(units.shape[1], PROJECTIONS, 1)
    half = WINDOW * math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    rank = np.empty(places.shape, dtype=np.uint16)
    low, width = np.empty_like(rank), np.empty_like(rank)
    for j, place in enumerate(places.T):
        order = np.argsort(place)
        rank[order, j] = np.arange(len(place), dtype=np.uint16)
        low[:, j] = np.searchsorted(place[order], place - half, "left")
        width[:, j] = np.searchsorted(place[order], place + half, "right") - low[:, j]
    rank = np.ascontiguousarray(rank.T)
    needed, step = needed_collisions(), max(1, (1 << 20) // len(units))
    for at in range(0, len(units), step):
        rows = slice(at, at + step)
        count = np.zeros((len(units[rows]), len(units) - at), dtype=np.uint8)
        for j in range(PROJECTIONS):
            count += rank[j, at:] - low[rows, j, None] < width[rows, j, None]
        a, b = np.nonzero(count >= needed)
        a, b = a + at, b + at
        keep = a < b if first is None else (a < b) & (first[a] != first[b])
        a, b = a[keep], b[keep]
        keep = np.einsum("ij,ij->i", units[a], units[b]) >= cosine
        yield a[keep], b[keep]


def vector_components(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``, and their groups.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Nothing is
    linked to a vector whose label is NULL, or which is NULL, empty, all zero or has a NULL or
    non-finite component; nor are vectors of different lengths. Labels may be numbers or text. Cosines are worked out in double precision. Rows
    without a ``vec_id`` are left out; of rows that share one, the first by label and vector counts.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable through links) and ``kept`` (true for that
    vector itself).
    """
    spark = vectors.sparkSession
    root = scratch_dir(spark, "vectors")
    one = vectors.where("vec_id IS NOT NULL").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    alike = F.sha2(F.concat_ws("|", F.col("embedding").cast("string"), F.col("label").cast("string")), 256)
    one = one.select("vec_id", F.col("v.label").cast("string").alias("label"), "v.embedding")
    one.withColumn("alike", F.when(F.col("label").isNotNull() & sound, alike)).write.parquet(f"{root}/rows")
    rows = spark.read.parquet(f"{root}/rows")
    merged = rows.where("alike IS NOT NULL").groupBy("alike").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    merged.write.parquet(f"{root}/merged")
    merged = spark.read.parquet(f"{root}/merged")
    usable = rows.drop("alike").join(merged.select("vec_id", "copies"), "vec_id")
    largest = usable.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    halves, ways = cell_plan(largest, cosine)

    @F.arrow_udf("array<long>")
    def cells(embeddings: pa.Array) -> pa.Array:
        """For each way of dealing, the number of the vector's cell."""
        lengths = embeddings.value_lengths().to_numpy()
        flat, ends = embeddings.flatten().to_numpy().astype(np.float64), np.cumsum(lengths)
        found = np.zeros((len(lengths), ways), dtype=np.int64)
        for size in np.unique(lengths):
            at = np.flatnonzero(lengths == size)
            block = flat[(ends[at] - size)[:, None] + np.arange(size)]
            sides = (block @ directions(size, ways * halves, 2) > 0).reshape(len(at), ways, halves)
            found[at] = sides @ (1 << np.arange(halves, dtype=np.int64))
        return pa.ListArray.from_arrays(np.arange(len(lengths) + 1, dtype=np.int32) * ways, found.ravel())

    keyed = usable.withColumn("kind", F.xxhash64("label")).withColumn("size", F.size("embedding")).withColumn("cells", cells("embedding"))
    keyed.write.parquet(f"{root}/cells")
    keyed = spark.read.parquet(f"{root}/cells")
    cell = ["kind", "size", "way", "cell"]
    dealt = keyed.select("*", F.posexplode("cells").alias("way", "cell"))
    crowded = dealt.groupBy(*cell).count().where(F.col("count") > LARGEST // 2)
    crowded = crowded.select(*cell, F.ceil(F.col("count") / (LARGEST // 2)).alias("parts"))
    parts = F.lit(1)
    if not crowded.isEmpty():
        dealt, parts = dealt.join(crowded, cell, "left"), F.coalesce("parts", F.lit(1))
    # The parts of a crowded cell meet two at a time, each pair of parts in a group of its own.
    mine = F.pmod(F.xxhash64("vec_id"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1))
    met = dealt.withColumn("mine", mine).withColumn("other", other).select(
        *cell, F.least("mine", "other").alias("p"), F.greatest("mine", "other").alias("q"), "mine", "vec_id", "copies", "label", "embedding", "cells"
    )
    group = [*cell, "p", "q"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            keys = np.stack([table.column(key).to_numpy().astype(np.int64) for key in group])
            new = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for at, to in zip([0, *new], [*new, table.num_rows], strict=True):
                if to - at < 2:
                    continue
                part = table.slice(at, to - at).combine_chunks()
                size, way, p, q = keys[[1, 2, 4, 5], at]
                units = part.column("embedding").combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                dealt_to = part.column("cells").combine_chunks().flatten().to_numpy().reshape(len(units), -1)
                first = None if p == q else part.column("mine").to_numpy() == p
                copies = part.column("copies").to_numpy()
                labels = part.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
                tied, links = np.arange(len(units)), np.zeros(len(units), dtype=np.int64)
                for a, b in near_pairs(units, cosine, first):
                    # A pair that meets in several cells counts in the first of them.
                    mine = (dealt_to[a, :way] != dealt_to[b, :way]).all(axis=1) & (labels[a] == labels[b])
                    a, b = a[mine], b[mine]
                    np.add.at(links, a, copies[b])
                    np.add.at(links, b, copies[a])
                    merge_roots(tied, a, b)
                some = np.flatnonzero(links)
                ids = part.column("vec_id").to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(ids[tied[some]]), pa.array(links[some])], names=["a", "b", "links"])

    found = met.repartition(*group).sortWithinPartitions(*group).mapInArrow(link, "a long, b long, links long")
    found.write.parquet(f"{root}/links")
    found = spark.read.parquet(f"{root}/links")
    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("links").alias("links"))
    of_vector = pair_components(found).withColumnRenamed("node", "vec_id")
    linked = merged.join(counts, "vec_id", "left").join(of_vector, "vec_id", "left").select(
        "alike", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "vec_id").alias("component"),
    )
    component = F.coalesce("component", "vec_id")
    return spread_join(rows.select("vec_id", "alike"), linked, ["alike"]).select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept"),
    )


def run_vector_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return vector_components(spark.read.parquet(table_path(folder, "embeddings")))
