"""Best-fit packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.arrow import whole_groups
from starforge.llm.byte_bpe import byte_bpe, tokenizer_file
from starforge.session import scratch_dir, table_path

CAPACITY = 2048
#: Id that ends each document.
END = 0
#: Pieces packed together on average. A group wastes about one sequence.
GROUP = 1 << 14


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Each document's token ids, ended by ``END``, in pieces of at most ``capacity`` tokens.

    Only longer documents are cut, from their end, so that the first piece is the shorter one.
    ``tokenizer`` is the path of a byte-level BPE definition in the ``tokenizers`` library's JSON
    format, read where this is called. Returns ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` and, on request, ``ids``.
    """
    with open(tokenizer, "rb") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = END.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_bpe(definition.value).encode
        for batch in batches:
            rows, numbers, starts, lengths, sums, held = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                bounds = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                for number, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    part = ids[4 * a : 4 * b]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(a)
                    lengths.append(b - a)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        held.append(part)
            out = {
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int32())),
                "piece": pa.array(numbers, pa.int32()),
                "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                ends = np.cumsum([0, *lengths]).astype(np.int32)
                out["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), dtype="<i4"))
            yield pa.RecordBatch.from_pydict(out)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def pack(lengths: list[int], capacity: int = CAPACITY) -> tuple[list[int], list[int]]:
    """The bin and the offset of each item, for items given in descending order of length.

    Of the gaps that open bins have left, an item goes to the one for which the sum over all
    gaps of the squared number of open bins becomes smallest, at a tie to the tightest. A bin
    is opened only for an item that fits in none.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, opened = [], [], 0
    for length in lengths:
        here, after = counts[length:], counts[: capacity + 1 - length]
        change = 2 * (after - here)
        change[0] -= 1  # a full bin leaves the counts
        change[here == 0] = np.iinfo(np.int64).max
        left = int(change.argmin())
        if here[left]:
            gap = left + length
            chosen = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            gap, chosen, opened = capacity, opened, opened + 1
            left = capacity - length
        if left:
            open_bins[left].append(chosen)
            counts[left] += 1
        bins.append(chosen)
        offsets.append(capacity - gap)
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Place whole documents into sequences of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A NULL or empty text is a
    document of the end id alone. Rows that repeat an id are packed like any others.

    Pieces are dealt at random into groups of about ``GROUP``, each packed in one task by
    :func:`pack`, so the sequences left partly empty are about one for each group, whatever the
    order of the input.

    Returns the columns of :func:`token_pieces` with ``sequence_id`` and ``offset``: the pieces
    of a sequence lie side by side from offset 0.
    """
    spark = docs.sparkSession
    path = f"{scratch_dir(spark, 'packing')}/pieces"
    token_pieces(docs, tokenizer, capacity, with_ids).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    pieces = spark.read.parquet(path)
    groups = pieces.count() // GROUP + 1
    slim = pieces.drop("ids").withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)))
    columns = [field for field in slim.schema if field.name not in ("_group", "_row")]
    order = ["_group", F.desc("length"), "doc_id", "piece", "_row"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["_group"]):
            group = table.column("_group").to_numpy()
            lengths = table.column("length").to_numpy()
            for part in np.split(np.arange(len(group)), np.flatnonzero(group[1:] != group[:-1]) + 1):
                if len(part):
                    bins, offsets = pack(lengths[part].tolist(), capacity)
                    rows = table.slice(part[0], len(part))
                    rows = rows.append_column("sequence_id", pa.array((int(group[part[0]]) << 32) + np.array(bins)))
                    rows = rows.append_column("offset", pa.array(offsets, pa.int64())).drop_columns(["_group"])
                    yield from rows.combine_chunks().to_batches()

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in columns)
    placed = (
        slim.repartition(groups, "_group").sortWithinPartitions(*order)
        .mapInArrow(place, f"{schema}, _row long, sequence_id long, offset long")
    )
    if with_ids:
        placed = placed.join(pieces.select("_row", "ids"), "_row")
    return placed.drop("_row")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents table with the tokenizer ``byte_bpe_50k.json``."""
    return pack_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer_file("byte_bpe_50k.json"))
