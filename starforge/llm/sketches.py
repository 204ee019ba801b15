"""Document fingerprints that tell how much of one document another contains, however short either is.

A fingerprint holds the hash of every shingle. Were only some kept, a short text could be left without
one that a longer text around it has too.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.simhash import shingle_hashes
from starforge.session import table_path

#: A text of fewer words is found only in itself.
WORDS = 2
#: Characters of scripts written without spaces, each of which counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Rows handed on at once, since fingerprints are about as long as the texts.
ROWS = 500


def sketch(text: str | None, words: int = WORDS) -> np.ndarray:
    """The text's distinct 32-bit shingle hashes, ascending; none for a text without words."""
    text = text or ""
    if not text.isascii():
        text = UNSPACED.sub(r" \g<0> ", text)
    kept = [np.unique((hashes >> np.uint64(32)).astype(np.uint32)) for hashes in shingle_hashes(text.encode(), words)]
    return np.unique(np.concatenate(kept)) if len(kept) > 1 else kept[0] if kept else np.zeros(0, dtype=np.uint32)


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fingerprint of all shingles of two documents, from theirs."""
    return np.union1d(a, b)


def contained(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the shorter document's shingles that the other has; 1 for two without words."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return len(np.intersect1d(a, b, assume_unique=True)) / min(len(a), len(b))


def digits(found: np.ndarray) -> str:
    """A fingerprint as text: 8 hexadecimal digits for each hash."""
    return found.astype(">u4").tobytes().hex()


def sketch_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row's whole ``text``; NULL is read as an empty text."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([digits(sketch(text.as_py(), words)) for text in texts], pa.string())

    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def with_next(docs: DataFrame) -> DataFrame:
    """Deal documents into partitions so that each meets the next one by ``doc_id``.

    Returns ``part``, ``guest``, ``doc_id`` and ``text``, with each part in one partition, in order. A
    part ends with a guest: the first document of the next part, or of the first part for the last.
    """
    spark = docs.sparkSession
    count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    known = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    cuts = F.percentile_approx("doc_id", [i / count for i in range(1, count)] or [0.5], F.lit(100 * count))
    least, inner = known.agg(F.min("doc_id"), cuts).first()
    starts = sorted({least, *(inner or [])}) if inner else [least]

    @F.arrow_udf("array<int>")
    def parts(ids: pa.Array) -> pa.Array:
        found = []
        for value in ids.to_pylist():
            part = bisect_right(starts, value) - 1
            found.append([part, (part - 1) % len(starts)] if starts[part] == value else [part])
        return pa.array(found, pa.list_(pa.int32()))

    dealt = known.select(F.posexplode(parts("doc_id")).alias("guest", "part"), "doc_id", "text")
    order = ("part", "guest", "doc_id", "text")
    return dealt.select(*order).repartitionById(len(starts), F.col("part")).sortWithinPartitions(*order)


def compare_neighbours(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Fingerprint each document, and the document with its second half taken from the next one.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The edited text keeps all but
    the last half of the code points, rounded down, and goes on with as many from the start of the next document by
    ``doc_id``, or all it has. After the last document comes the first. NULL is read as an
    empty text; rows without a ``doc_id`` are left out; rows that share one follow each other by text.

    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and how
    far the document is contained in the edited text and in the next document (``near_edited``,
    ``near_next``).
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kind = docs.schema["doc_id"].dataType.simpleString()

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for part, guest, doc_id, value in zip(*(batch.column(i) for i in range(4)), strict=True):
                text = value.as_py() or ""
                found = sketch(text, words)
                if before and before[0] == part:
                    _, last_id, last_text, last_found = before
                    half = len(last_text) // 2
                    edited = last_text[: len(last_text) - half] + text[:half]
                    changed = sketch(edited, words)
                    out.append((
                        last_id, len(last_text), hashlib.sha256(edited.encode()).hexdigest(), digits(last_found),
                        digits(changed), contained(last_found, changed), contained(last_found, found),
                    ))
                before = None if guest.as_py() else (part, doc_id.as_py(), text, found)
                if len(out) == ROWS:
                    yield pack(out)
                    out = []
            yield pack(out)

    fields = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    schema = pa.schema([("doc_id", pa.string() if kind == "string" else pa.int64()), *zip(names[1:], fields, strict=True)])
    return with_next(docs).mapInArrow(
        compare,
        f"doc_id {'string' if kind == 'string' else 'long'}, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    )


def run_compare_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the documents table."""
    return compare_neighbours(spark.read.parquet(table_path(folder, "documents")))
