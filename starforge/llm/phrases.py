"""Frequent phrases whose words stand together more often than chance would have them.

The corpus becomes a relation of occurrences: which phrase begins at which place of which piece of
text, in order. Each round joins the relation with itself on the same piece and the next place,
which gives the occurrences of phrases one word longer; counts them; and keeps those of
frequent phrases only, from which the next round starts. A phrase can only be frequent if both
phrases that it is joined from are.

Occurrences are stored in chunks of whole texts, so the phrases of a chunk are joined without looking at another.
A chunk numbers its own phrases, and only these, each once with its count, are exchanged to be
counted over all chunks. They are dealt into parts by their hash; there are more parts the more text there is, so
that a task counts about as many phrases at once however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import scratch_dir, table_path

LONGEST = 5
#: Occurrences that make a phrase frequent, and phrases returned of each language.
FREQUENT, TOP = 100, 2000
#: Bytes of text in a chunk, but for a longer text.
CHUNK = 1 << 22
#: Parts that the phrases of a language are dealt into, besides one for each four chunks of text.
LEAST_PARTS = 32
#: The score of a phrase at each cut. Products may pass 64 bits.
_CUTS = """transform(heads, (l, i) -> struct(
    CAST(1000 AS DECIMAL(20, 0)) * a * n div (CAST(l AS DECIMAL(20, 0)) * element_at(tails, -1 - i)) AS score,
    i, l, element_at(tails, -1 - i) AS r))"""
#: Tabs become spaces, and all that ends a piece becomes a line end.
_MARKS = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" \n\n\n\n\n\n\n\n\n")


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Each value once, and for each row the place in them of its own."""
    coded = values.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def _lists(values, sizes) -> pa.Array:
    """The values, cut into one list for each size."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def pack(codes: np.ndarray) -> bytes:
    """Codes from -1 as bytes: the lowest byte of each, then the next of each, and so on. High bytes are mostly 0, and
    side by side they take next to no room when they are exchanged."""
    return (codes + 1).astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    """The codes that :func:`pack` was given."""
    return np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<i4").ravel() - 1


def deal(chunk: int, lang: str, codes: np.ndarray, counts: np.ndarray, parts: np.ndarray, **keys) -> pa.Table:
    """The running phrases of a chunk in one row, and its distinct phrases in one row for each part of them.

    ``codes`` has the places in ``counts``, ``parts`` and ``keys`` of all running phrases, with -1 between two pieces.
    In the result they are packed and numbered by part; ``start`` is the first number of a part. ``first``, which rises in a part, is given
    by its steps from 0: they are small numbers, which take less room when they are exchanged.
    """
    order = np.argsort(parts, kind="stable")
    numbers = np.full(len(order) + 1, -1, dtype=np.int32)  # the last is for -1
    numbers[order] = np.arange(len(order))
    found, starts = np.unique(parts[order], return_index=True)
    keys = {name: pa.array(values).take(pa.array(order)) for name, values in keys.items()}
    if "first" in keys:
        values = keys["first"].to_numpy()
        steps = np.diff(values, prepend=values[:1])
        steps[starts] = values[starts]
        keys["first"] = steps
    sizes = np.append(0, np.diff(np.append(starts, len(order))))
    return pa.table({
        "chunk": pa.array(np.full(len(sizes), chunk)), "lang": pa.array([lang] * len(sizes), pa.string()),
        "part": pa.array([None, *found.tolist()], pa.int32()), "start": pa.array(np.append(0, starts).astype(np.int32)),
        "codes": pa.array([pack(numbers[codes]), *[None] * len(found)], pa.binary()), "counts": _lists(counts[order].astype(np.int32), sizes),
        **{name: _lists(values, sizes) for name, values in keys.items()},
    })


def chunk_of(number: int, lang: str, texts: list[bytes], parts: int) -> pa.Table:
    """The words of some texts, as :func:`deal` returns them."""
    marked = b"\n".join(texts).lower().translate(_MARKS).replace(b"\n", b" \n ")
    words, codes = distinct(pc.split_pattern(pa.array([marked], pa.large_binary()), b" ").values)
    codes = codes[codes != words.index(b"").as_py()]
    codes = np.where(codes == words.index(b"\n").as_py(), -1, codes)
    counts = np.bincount(codes[codes >= 0], minlength=len(words))
    part = np.array([crc32(word) % parts for word in words.to_pylist()])
    return deal(number, lang, codes, counts, part, word=words.cast(pa.string()))


def read_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """The words of all texts as :func:`deal` returns them, in chunks of one language each."""
    number, held = TaskContext.get().partitionId() << 32, {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            texts = held.setdefault(lang, [[], 0])
            texts[0].append((text.as_py() or "").encode())
            texts[1] += len(texts[0][-1])
            if texts[1] >= CHUNK:
                yield from chunk_of(number, lang, held.pop(lang)[0], parts).to_batches()
                number += 1
    for lang, (texts, _) in held.items():
        yield from chunk_of(number, lang, texts, parts).to_batches()
        number += 1


def count_part(part: int, parts: int, least: int, rows: pa.Table) -> pa.Table:
    """Count the phrases in one part of a language, and number those that occur ``least`` times or more.

    Returns for each chunk the ``code`` and ``id`` of its frequent phrases, and in a last row, without a chunk,
    each frequent phrase once with its occurrences ``a``, and ``n``, those of all phrases.
    """
    sizes, counts = pc.list_value_length(rows["counts"]).to_numpy(), pc.list_flatten(rows["counts"]).to_numpy()
    names = [name for name in ("word", "first", "second") if name in rows.column_names]
    keys = [pc.list_flatten(rows[name]).combine_chunks() for name in names]
    if len(keys) == 1:
        phrases, places = distinct(keys[0])
    else:
        risen = np.append(0, np.cumsum(keys[0].to_numpy(), dtype=np.int64))
        first = risen[1:] - np.repeat(risen[np.cumsum(sizes) - sizes], sizes)
        phrases, places = distinct(pa.array(first << 32 | keys[1].to_numpy()))
    a = np.bincount(places, counts, len(phrases)).astype(np.int64)
    frequent = np.flatnonzero(a >= least)
    ids = np.zeros(len(a), dtype=np.int64)
    ids[frequent] = np.arange(len(frequent)) * parts + part + 1
    row, kept = np.repeat(np.arange(len(sizes)), sizes), ids[places] > 0
    code = np.arange(len(row)) + (rows["start"].to_numpy() - np.cumsum(sizes) + sizes)[row]
    shares, last = np.bincount(row[kept], minlength=len(sizes)), np.append(np.zeros(len(sizes), dtype=np.int64), len(frequent))
    found = phrases.take(pa.array(frequent))
    found = [found] if len(keys) == 1 else [found.to_numpy() >> 32, found.to_numpy() & 0xFFFFFFFF]
    return pa.table({
        "chunk": pa.array([*rows["chunk"].to_pylist(), None], pa.int64()),
        "lang": pa.array([rows["lang"][0].as_py()] * len(last), pa.string()),
        "code": _lists(code[kept].astype(np.int32), np.append(shares, 0)),
        "id": _lists(pa.array(np.append(ids[places[kept]], ids[frequent])).cast(pa.int32()), np.append(shares, len(frequent))),
        "a": _lists(a[frequent], last), "n": pa.array([0] * len(sizes) + [int(a.sum())]),
        **{name: _lists(pa.array(values).cast(key.type), last) for name, key, values in zip(names, keys, found, strict=True)},
    })


def join_next(places: pa.Table, found: pa.Table, parts: int) -> pa.Table:
    """Join each occurrence of a frequent phrase in a chunk with the one at the next place of its piece.

    ``found`` has the ids of the chunk's frequent phrases by their ``code``. The result is that of :func:`deal`, with
    ``first`` and ``second``, the ids of the two phrases.
    """
    codes = unpack(places["codes"][0].as_py())
    frequent = pc.list_flatten(found["code"]).to_numpy()
    ids = np.zeros(max(codes.max(initial=0), frequent.max(initial=0)) + 2, dtype=np.int64)  # the last is for -1
    ids[frequent] = pc.list_flatten(found["id"]).to_numpy()
    running = ids[codes]
    both = (running[:-1] > 0) & (running[1:] > 0)
    pairs, numbers, counts = np.unique(running[:-1][both] << 32 | running[1:][both], return_inverse=True, return_counts=True)
    joined = np.full(len(both), -1)
    joined[both] = numbers
    beside = np.pad(both, 1)
    both &= beside[:-2] | beside[2:]  # one that stands alone has no other to be joined with
    joined[~both] = -1
    joined = joined[both | np.append(True, both[:-1])[: len(both)]]  # one -1 is enough between two pieces
    part = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(parts)
    first, second = (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)
    return deal(places["chunk"][0].as_py(), places["lang"][0].as_py(), joined, counts, part.astype(np.int64), first=first, second=second)


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = FREQUENT) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words per language, and its frequent phrases of 1, 2, ... up to ``longest`` words.

    Phrases have ``lang``, ``id`` (unique in a language and length), ``phrase``, ``last`` (its last word), ``a`` (its
    occurrences, overlaps included), ``heads`` and ``tails`` (those of its first and of its last 1, 2, ... words), and
    from two words on ``first`` and ``second``, the phrases that it is joined from.
    """
    spark = docs.sparkSession
    root = scratch_dir(spark, "phrases")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    parts = LEAST_PARTS + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // (4 * CHUNK)
    dealt = "chunk long, lang string, part int, start int, codes binary, counts array<int>, "
    counted = "chunk long, lang string, code array<int>, id array<int>, a array<long>, n long, "
    keys, columns, phrases = ["word"], "word array<string>", []
    places = texts.mapInArrow(lambda batches: read_words(batches, parts), dealt + columns)
    for length in range(1, longest + 1):
        places = stored(places, f"places-{length}")
        of_parts = places.where("part IS NOT NULL").drop("codes").groupBy("lang", "part")
        found = of_parts.applyInArrow(lambda key, rows: count_part(key[1].as_py(), parts, least, rows), counted + columns)
        found = stored(found, f"found-{length}")
        totals = found.where("chunk IS NULL")
        once = totals.select("lang", F.explode(F.arrays_zip("id", "a", *keys)).alias("of")).select("lang", "of.*")
        if length == 1:
            words = totals.groupBy("lang").agg(F.sum("n").alias("n"))
            none = F.array().cast("array<long>")
            named = once.select("lang", "id", F.col("word").alias("phrase"), F.col("word").alias("last"), "a", none.alias("heads"), none.alias("tails"))
        else:
            head = phrases[-1].select("lang", F.col("id").alias("first"), F.col("phrase").alias("start"), F.array_append("heads", F.col("a")).alias("heads"))
            tail = phrases[-1].select("lang", F.col("id").alias("second"), "last", F.array_append("tails", F.col("a")).alias("tails"))
            named = once.join(head, ["lang", "first"]).join(tail, ["lang", "second"]).select(
                "lang", "id", F.concat_ws(" ", "start", "last").alias("phrase"), "last", "a", "heads", "tails", "first", "second"
            )
        phrases.append(stored(named, f"phrases-{length}"))
        if length < longest:
            keys, columns = ["first", "second"], "first array<int>, second array<int>"
            running = places.where("part IS NULL").select("chunk", "lang", "codes").groupBy("chunk")
            frequent = found.where("size(code) > 0 AND chunk IS NOT NULL").select("chunk", "code", "id").groupBy("chunk")
            places = running.cogroup(frequent).applyInArrow(lambda left, right: join_next(left, right, parts), dealt + columns)
    return words, phrases


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = FREQUENT, top: int = TOP) -> DataFrame:
    """The phrases of each language that most exceed what their parts would give by chance.

    ``docs`` needs ``text`` and ``lang``; other columns are ignored. NULL is read as an empty text and as the
    language ``und``. A-Z are lower-cased. Pieces end at ``. , ; : ! ?`` and line ends; words are
    parted by spaces and tabs.

    A phrase of 2 to ``longest`` words that occurs ``a >= least`` times is cut in two where that gives the
    lowest score, at a tie as early as possible. With ``l`` and ``r`` occurrences of the parts and ``n`` words in all, the score is
    ``1000 * a * n / (l * r)``, rounded down. A phrase is left out if a longer one around it occurs as
    often. Returns the ``top`` phrases of each language with their ``rank``: by score, then ``a``, then
    the phrase in byte order.
    """
    words, phrases = frequent_phrases(docs, longest, least)
    kept = []
    for length, found in enumerate(phrases[1:], 2):
        if length < longest:
            longer = phrases[length]
            around = longer.select("lang", F.explode(F.array("first", "second")).alias("id"), F.col("a").alias("around"))
            found = found.join(around.groupBy("lang", "id").agg(F.max("around").alias("around")), ["lang", "id"], "left").where("around IS NULL OR around < a")
        kept.append(found.select("lang", "phrase", "a", "heads", "tails"))
    scored = reduce(DataFrame.unionByName, kept).join(words, "lang").withColumn("cut", F.array_min(F.expr(_CUTS)))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the documents table."""
    return collocations(spark.read.parquet(table_path(folder, "documents")))
