"""Web archives in compressed WARC files, each with its own compression dictionary.

An archive starts with a skippable Zstandard frame that holds a dictionary made from its records.
Every record is compressed by itself with that dictionary, so a reader can start at any record.
A page whose content another page repeats is archived once; the others are stored as revisits.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.session import scratch_dir, table_path

#: First bytes of the frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY = 32 * 1024
LEVEL = 3
#: An archive is closed once its records reach this size before compression.
ARCHIVE = 16 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def page_urn(page_id: int) -> str:
    return f"<urn:x-page:{page_id}>"


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit of the page ``refers_to``."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:x-page:{page_id}")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    revisit = "" if refers_to is None else f"WARC-Profile: {REVISIT}\r\nWARC-Refers-To: {page_urn(refers_to)}\r\n"
    head = (
        f"WARC/1.1\r\nWARC-Type: {'response' if refers_to is None else 'revisit'}\r\n"
        f"WARC-Record-ID: {page_urn(page_id)}\r\nWARC-Date: {date}\r\nWARC-Target-URI: {target}\r\n{revisit}"
        f"WARC-Payload-Digest: sha1:{digest}\r\nContent-Type: application/http;msgtype=response\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def dictionary_of(records: list[bytes], size: int = DICTIONARY) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on records spread evenly over the archive, 100 times its size at most.

    Too few or too uniform records to train on are used as they are, cut to the dictionary's size.
    """
    total = sum(map(len, records))
    step = max(1, total // (100 * size))
    try:
        return zstandard.train_dictionary(size, records[::step])
    except zstandard.ZstdError:
        content = (b"".join(records[:64]) or b"WARC/1.1\r\n")[:size].ljust(8, b"\n")
        return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def write_archive(path: str, records: list[bytes]) -> None:
    store, place = fs.FileSystem.from_uri(path)
    dictionary = dictionary_of(records)
    compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary).compress
    with store.open_output_stream(place) as out:
        content = dictionary.as_bytes()
        out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        for one in records:
            out.write(compress(one))


def read_archive(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an archive, one at a time."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_stream(place) as source:
        magic, size = struct.unpack("<II", source.read(8))
        if magic != DICTIONARY_FRAME:
            raise ValueError(f"{path} does not start with a dictionary")
        dictionary = zstandard.ZstdCompressionDict(source.read(size))
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(source, read_across_frames=True)
        records = io.BufferedReader(reader, 1 << 16)
        while records.readline():
            headers = {}
            while line := records.readline().rstrip(b"\r\n"):
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            yield headers, records.read(int(headers["Content-Length"]))
            records.read(4)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write every page to archives in ``folder`` and return their list: ``path`` and ``records``.

    ``pages`` needs ``page_id`` (a long), ``url`` and ``html``; other columns are ignored and rows without a
    ``page_id`` are left out. A NULL ``html`` is an empty payload. Of pages with equal payloads of at
    least ``least_bytes``, the one with the largest id is stored, and the others as revisits of it.

    ``folder`` must be storage that all executors reach. The list is kept there as a table. A task
    that runs twice leaves an archive that the list does not name.
    """
    spark = pages.sparkSession
    store, place = fs.FileSystem.from_uri(folder)
    store.create_dir(place, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    kept = (
        rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
        .agg(F.max("page_id").alias("kept"), F.min("page_id").alias("first")).where("kept <> first").drop("first")
    )
    refers_to = F.when((F.octet_length("html") >= least_bytes) & (F.col("kept") != F.col("page_id")), F.col("kept"))
    stored = rows.join(kept, "digest", "left").select("page_id", "url", "html", refers_to.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def close() -> pa.RecordBatch:
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            write_archive(path, held)
            return pa.RecordBatch.from_pydict({"path": [path], "records": [len(held)]})

        for batch in batches:
            for page_id, url, text, other in zip(*(batch.column(i) for i in range(4)), strict=True):
                held.append(record(page_id.as_py(), url.as_py(), text.as_py().encode(), other.as_py(), date))
                size += len(held[-1])
                if size >= ARCHIVE:
                    yield close()
                    held, size = [], 0
        if held:
            yield close()

    stored.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/archives")
    return spark.read.parquet(f"{folder}/archives")


def read_archives(archives: DataFrame, with_html: bool = False) -> DataFrame:
    """The records of the archives that ``path`` names, each archive read by one task.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. With
    ``with_html``, also ``html``, which is NULL for revisits.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = re.compile(r"urn:x-page:(-?\d+)")
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows: list[dict] = []
                for headers, block in read_archive(path):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    response = headers["WARC-Type"] == "response"
                    length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    if response and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"{path}: a payload differs from its digest")
                    rows.append({
                        "page_id": int(number.search(headers["WARC-Record-ID"])[1]), "url": headers["WARC-Target-URI"],
                        "payload_bytes": length, "payload_digest": digest, "record_type": headers["WARC-Type"],
                        "refers_to": None if response else int(number.search(headers["WARC-Refers-To"])[1]),
                        **({"html": payload.decode() if response else None} if with_html else {}),
                    })
                    if len(rows) == 2000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    long, text = pa.int64(), pa.string()
    kinds = {"page_id": long, "url": text, "payload_bytes": long, "payload_digest": text, "record_type": text, "refers_to": long}
    schema = pa.schema(kinds | ({"html": text} if with_html else {}))
    count = max(1, archives.count())
    return archives.select("path").repartition(count).mapInArrow(read, FIELDS + ", html string" * with_html)


def run_archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages table and read the archives back."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    found = read_archives(archive_pages(pages, scratch_dir(spark, "warc")))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
