"""Structured Streaming ingest of arrival records.

Three continuous jobs over arrival files landing in a folder:

- ``start_fact_ingest``: validate and conform each record against static lookups and
  append cleaned rows to a table partitioned by filing period; rejected rows go, with
  their reasons, to a side table. Both sinks are file sinks whose commit log makes every
  micro-batch exactly-once, so a stopped query resumes from its checkpoint without losing
  or repeating rows.
- ``start_daily_port_counts``: valid arrivals per port and arrival day, in one-day
  event-time windows with no watermark, so no record is ever dropped for lateness. The
  state is bounded by ports x days; every micro-batch rewrites the complete result.
- ``start_dedup``: emits each distinct record once. The checkpointed state store keeps a
  SHA-256 digest of each record seen, on disk (RocksDB) rather than on the heap.

A micro-batch takes files up to a number of bytes, so a backlog of many small files
needs no micro-batch, with its commits of every state partition, for each of them.

``run_*`` functions drive one of them over the arrivals table of a folder to completion
(``availableNow``), then run it again from its checkpoint to show that a resumed query
adds nothing, and return the sink's final contents.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starforge.functions import epoch_days_to_date, to_bigint, to_int
from starforge.operators.cleaning import filter_valid, rejected_rows
from starforge.plans.fact import conform_countries, conform_port
from starforge.plans.inputs import (
    ARRIVAL_COLUMNS,
    ARRIVALS_DDL,
    COUNTRY_LIST_SQL,
    PORT_LIST_SQL,
    VALID_ARRIVALS_SQL,
    arrival_rules,
    read_inputs,
    with_sql,
)
from starforge.plans.star import build_dimensions
from starforge.session import scratch_dir

STREAM_FACT_COLUMNS = [
    "cicid", "i94yr", "i94mon", "arrival_date", "departure_date", "i94cit_cleaned",
    "i94res_cleaned", "i94port_cleaned", "i94addr", "gender",
]

#: Input of one micro-batch, where no number of files is asked for.
BATCH_BYTES = 1 << 30
#: State on disk, in which all stores of an executor share one bounded piece of memory.
DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the rows would look each one up again as it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def arrivals_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrival files under ``path`` (a folder or glob) as a stream, with the declared schema.

    A micro-batch takes ``max_files_per_trigger`` files, by default as many as make ``BATCH_BYTES``.
    """
    reader = spark.readStream.schema(ARRIVALS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(path)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for a query started inside, which keeps them; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def cleaned_stream(stream: DataFrame, countries: DataFrame, ports: DataFrame) -> DataFrame:
    """Valid records conformed against static lookups (stream-static broadcast joins).

    ``countries`` and ``ports`` must be checked dimensions (see ``build_dimensions``): they
    are broadcast as they are, once per micro-batch.
    """
    valid = filter_valid(stream, arrival_rules())
    conformed = conform_port(conform_countries(valid, countries, bounded=True), ports, bounded=True)
    return conformed.select(
        to_bigint("cicid").alias("cicid"),
        to_int("i94yr").alias("i94yr"),
        to_int("i94mon").alias("i94mon"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
        epoch_days_to_date("depdate").alias("departure_date"),
        "i94cit_cleaned", "i94res_cleaned", "i94port_cleaned", "i94addr", "gender",
    )


def start_fact_ingest(
    stream: DataFrame,
    countries: DataFrame,
    ports: DataFrame,
    output: str,
    rejected_output: str,
    checkpoint: str,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the cleaned-rows sink and the rejected-rows side sink (two exactly-once queries)."""
    def trig(w):
        return w.trigger(availableNow=True) if available_now else w

    clean = cleaned_stream(stream, countries, ports)
    q1 = trig(
        clean.writeStream.format("parquet").partitionBy("i94yr", "i94mon")
        .option("checkpointLocation", f"{checkpoint}/clean").outputMode("append")
    ).start(output)
    rejected = rejected_rows(stream.select(*ARRIVAL_COLUMNS), arrival_rules())
    q2 = trig(
        rejected.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/rejected").outputMode("append")
    ).start(rejected_output)
    return [q1, q2]


def daily_port_counts(stream: DataFrame, ports: DataFrame) -> DataFrame:
    """Valid arrivals per (port_code, arrival day), the same dates in every session time zone."""
    valid = filter_valid(stream, arrival_rules())
    coded = conform_port(valid, ports, bounded=True).select(
        F.col("i94port_cleaned").alias("port_code"),
        epoch_days_to_date("arrdate").alias("arrival_date"),
    )
    return coded.groupBy("port_code", "arrival_date").agg(F.count(F.lit(1)).alias("visitor_count"))


def start_daily_port_counts(
    stream: DataFrame, ports: DataFrame, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``output`` equal to the complete, current counts (rewritten each micro-batch)."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    w = (
        daily_port_counts(stream, ports).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint).foreachBatch(publish)
    )
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def record_digest(records: DataFrame) -> Column:
    """SHA-256 over all columns, the same for two records only if every column is equal."""
    # Adding zero turns -0.0 into 0.0, which it equals. Each value follows its length, so none runs into the next.
    texts = [(F.col(name) + 0.0 if kind == "double" else F.col(name)).cast("string") for name, kind in records.dtypes]
    parts = [F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def start_dedup(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each distinct record once (all columns compared; NULL equals NULL, NaN equals NaN)."""
    records = stream.select(*ARRIVAL_COLUMNS)
    distinct = records.withColumn("_digest", record_digest(records)).dropDuplicates(["_digest"]).drop("_digest")
    w = distinct.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if available_now:
        w = w.trigger(availableNow=True)
    with _settings(stream.sparkSession, DISK_STATE):
        return w.start(output)


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()


def _source(source_dir: str) -> str:
    # The arrivals table of a folder, matched as a file glob so it can be read as a stream.
    return f"{source_dir.rstrip('/')}/arrivals.parquet*"


def run_stream_arrivals_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-fact")
    dims = build_dimensions(spark, read_inputs(spark, source_dir))
    countries, ports = dims.country, dims.port
    for _ in range(2):
        _await(start_fact_ingest(arrivals_stream(spark, _source(source_dir)), countries, ports,
                                 f"{work}/clean", f"{work}/rejected", f"{work}/checkpoints"))
    return spark.read.parquet(f"{work}/clean").select(*STREAM_FACT_COLUMNS)


def run_stream_daily_port_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-ports")
    ports = build_dimensions(spark, read_inputs(spark, source_dir)).port
    for _ in range(2):
        _await([start_daily_port_counts(arrivals_stream(spark, _source(source_dir)), ports,
                                        f"{work}/counts", f"{work}/checkpoint")])
    return spark.read.parquet(f"{work}/counts")


def run_stream_dedup_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    work = scratch_dir(spark, "stream-dedup")
    for _ in range(2):
        _await([start_dedup(arrivals_stream(spark, _source(source_dir)), f"{work}/distinct",
                            f"{work}/checkpoint")])
    return spark.read.parquet(f"{work}/distinct").select(*ARRIVAL_COLUMNS)


# ---- reference SQL (DuckDB) over the raw tables ------------------------------------------

STREAM_ARRIVALS_TO_FACT_SQL = with_sql(VALID_ARRIVALS_SQL, COUNTRY_LIST_SQL, PORT_LIST_SQL) + """SELECT
  TRY_CAST(trunc(cicid) AS BIGINT) AS cicid, CAST(trunc(i94yr) AS INTEGER) AS i94yr,
  CAST(trunc(i94mon) AS INTEGER) AS i94mon,
  DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
  DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date,
  CASE WHEN TRY_CAST(trunc(i94cit) AS INTEGER) IN (SELECT country_code FROM countries)
       THEN TRY_CAST(trunc(i94cit) AS INTEGER) ELSE 9999 END AS i94cit_cleaned,
  CASE WHEN TRY_CAST(trunc(i94res) AS INTEGER) IN (SELECT country_code FROM countries)
       THEN TRY_CAST(trunc(i94res) AS INTEGER) ELSE 9999 END AS i94res_cleaned,
  CASE WHEN i94port IN (SELECT code FROM ports) THEN i94port ELSE 'xxx' END AS i94port_cleaned,
  i94addr, gender
FROM valid"""

STREAM_DAILY_PORT_COUNTS_SQL = with_sql(VALID_ARRIVALS_SQL, PORT_LIST_SQL) + """SELECT
  CASE WHEN i94port IN (SELECT code FROM ports) THEN i94port ELSE 'xxx' END AS port_code,
  DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date, count(*) AS visitor_count
FROM valid GROUP BY 1, 2"""

STREAM_DEDUP_ARRIVALS_SQL = "SELECT DISTINCT * FROM arrivals"
