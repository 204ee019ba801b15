"""Near-duplicate documents by SimHash: 64-bit fingerprints a few bits apart.

The fingerprints within the allowed distance are found by joining a binary trie with itself:
pairs of nodes are walked down together, each bit in which they part counts against the
distance, and a pair of nodes is dropped as soon as it has parted too often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrow import merge_roots, new_runs, whole_groups
from starforge.operators.graph import pair_components
from starforge.session import scratch_dir, table_path

WORDS = 3
DISTANCE = 2
BITS = 64
#: Shingles whose bits are counted at once, which bounds the memory that a long text takes.
BLOCK = 1 << 15


def shingle_hashes(text: bytes, words: int, seed: int = 42) -> Iterator[np.ndarray]:
    """Blocks of XXH64 hashes of a text's shingles of ``words`` words, repeats included.

    Words are runs of bytes other than ASCII white space and are joined by one space. A text
    of fewer words has one shingle, all of it; one without words has none.
    """
    parts = text.split()
    if not parts:
        return
    ends = np.cumsum([len(part) + 1 for part in parts]).tolist()
    joined, count = b" ".join(parts), max(1, len(parts) - words + 1)
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    last = min(words, len(parts)) - 1
    for at in range(0, count, BLOCK):
        to = min(count, at + BLOCK)
        yield np.fromiter(
            (digest(joined[i : j - 1], seed) for i, j in zip(starts[at:to], ends[at + last : to + last], strict=True)),
            dtype=np.uint64, count=to - at,
        )


def simhash(text: str | None, words: int = WORDS) -> int:
    """The text's fingerprint: a bit is 1 if set in over half of the hashes of its shingles."""
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    for hashes in shingle_hashes((text or "").encode("utf-8", "surrogatepass").lower(), words):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of each row's whole ``text``."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        values = np.array([simhash(text.as_py(), words) for text in texts], dtype=np.uint64)
        return pa.array(values.view(np.int64))

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def block_masks(distance: int) -> list[int]:
    """Masks of bits of which two fingerprints within ``distance`` share at least one whole mask.

    The 64 bits are cut into ``distance + 1`` blocks: one of them holds no differing bit. The
    bits outside it are cut again in the same way.
    """

    def cut(bits: list[int]) -> list[list[int]]:
        return [part.tolist() for part in np.array_split(bits, distance + 1)]

    masks = []
    for block in cut(list(range(BITS))):
        for more in cut([bit for bit in range(BITS) if bit not in block]):
            masks.append(sum(1 << bit for bit in block + more))
    return masks


def trie_pairs(values: np.ndarray, starts: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of values that differ in at most ``distance`` bits, within groups.

    ``values`` holds unsigned 64-bit numbers, ascending and distinct within each group;
    ``starts`` has each group's first position. A trie node is a range of positions that share
    their leading bits. All node pairs of one depth are moved down by a bit together.
    """
    ends = np.append(starts[1:], len(values))
    many = ends - starts > 1
    a0, a1 = starts[many], ends[many]
    b0, b1, gone = a0, a1, np.zeros(len(a0), dtype=np.int8)
    for bit in range(BITS - 1, -1, -1):
        ones = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        itself = a0 == b0
        steps = [
            (a0, am, b0, bm, gone, am > a0),
            (am, a1, bm, b1, gone, a1 > am),
            (a0, am, bm, b1, gone + 1, gone < distance),
            (am, a1, b0, bm, gone + 1, (gone < distance) & ~itself),
        ]
        kept = []
        for p0, p1, q0, q1, parted, allowed in steps:
            keep = allowed & (p1 > p0) & (q1 > q0) & ~((p0 == q0) & (p1 - p0 == 1))
            kept.append([x[keep] for x in (p0, p1, q0, q1, parted)])
        a0, a1, b0, b1, gone = (np.concatenate(x) for x in zip(*kept, strict=True))
    return a0, b0


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``distance`` bits.

    ``prints`` has one row for each distinct ``fingerprint``. Of a set that is connected
    through links inside one group, only a tree is returned, so the rows stay in proportion
    to the fingerprints however dense a set is.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(mask - (mask >> 63 << 64))).alias("shared")) for i, mask in enumerate(block_masks(distance))])
    spread = prints.select("fingerprint", F.explode(keys).alias("k")).select("k.*", "fingerprint")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part", "shared"]):
            part, shared, prints = (table.column(c).to_numpy() for c in ("part", "shared", "fingerprint"))
            values = prints.view(np.uint64)
            order = np.lexsort((values, shared, part))
            part, shared, values = part[order], shared[order], values[order]
            new = new_runs([part, shared])
            alone = new & np.append(new[1:], True)
            part, shared, values, new = part[~alone], shared[~alone], values[~alone], new[~alone]
            a, b = trie_pairs(values, np.flatnonzero(new), distance)
            root = np.arange(len(values))
            merge_roots(root, a, b)
            tied = np.flatnonzero(root != np.arange(len(values)))
            ids = values.view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids[root[tied]]), pa.array(ids[tied])], names=["a", "b"])

    return spread.repartition("part", "shared").sortWithinPartitions("part", "shared").mapInArrow(join, "a long, b long")


def simhash_components(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """Groups of near-duplicate documents.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ASCII letters are
    lower-cased and fingerprints are taken of shingles of ``words`` words. Documents are linked
    when their fingerprints differ in at most ``distance`` bits, and groups are followed
    transitively. Texts that are NULL or have no words get fingerprint 0 and are linked like
    any other. A repeated ``doc_id`` gives one row for each of its rows; rows without a
    ``doc_id`` are left out.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` (the
    group's smallest ``doc_id``). Copies share a fingerprint and are compared once.
    """
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'simhash')}/fingerprints"
    fingerprints(docs.where(F.col("doc_id").isNotNull()), words).write.parquet(path)
    prints = spark.read.parquet(path)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = pair_components(fingerprint_links(first, distance)).withColumnRenamed("node", "fingerprint")
    named = first.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_print = named.join(least, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(of_print, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def run_simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return simhash_components(spark.read.parquet(table_path(folder, "documents")))
