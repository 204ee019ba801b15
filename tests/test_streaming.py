"""Streaming jobs: a resumed query adds nothing, and results equal the batch definitions."""

from starforge.plans.inputs import country_list, port_list, read_raw, valid_arrivals
from starforge.session import scratch_dir
from starforge.streaming import arrivals as streaming


def test_ingest_resumes_without_repeating_rows(spark, sf001):
    work = scratch_dir(spark, "test-stream")
    countries = country_list(read_raw(spark, sf001, "country_codes"))
    ports = port_list(read_raw(spark, sf001, "port_codes"))
    source = f"{sf001}/arrivals.parquet*"
    counts = []
    for _ in range(2):
        for q in streaming.start_fact_ingest(
            streaming.arrivals_stream(spark, source, 1), countries, ports,
            f"{work}/clean", f"{work}/rejected", f"{work}/ck",
        ):
            q.awaitTermination()
        counts.append(spark.read.parquet(f"{work}/clean").count())
    raw = read_raw(spark, sf001, "arrivals")
    assert counts == [valid_arrivals(raw).count()] * 2
    rejected = spark.read.parquet(f"{work}/rejected")
    assert rejected.count() == raw.count() - counts[0]
    assert rejected.where("reasons = ''").count() == 0


def test_dedup_and_daily_counts(spark, sf001):
    distinct = streaming.run_stream_dedup_arrivals(spark, sf001)
    assert distinct.count() == read_raw(spark, sf001, "arrivals").distinct().count()
    counts = streaming.run_stream_daily_port_counts(spark, sf001)
    total = sum(r.visitor_count for r in counts.collect())
    assert total == valid_arrivals(read_raw(spark, sf001, "arrivals")).count()


def test_small_files_share_a_micro_batch(spark, sf001):
    work = scratch_dir(spark, "test-files")
    raw = read_raw(spark, sf001, "arrivals")
    for _ in range(2):  # the second delivery repeats the first, and lands after a stop
        raw.repartition(4).write.mode("append").parquet(f"{work}/source")
        query = streaming.start_dedup(streaming.arrivals_stream(spark, f"{work}/source"), f"{work}/distinct", f"{work}/ck")
        query.awaitTermination()
        assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert spark.read.parquet(f"{work}/distinct").count() == raw.distinct().count()


def test_digests_differ_where_records_do(spark):
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), ("", "ab", 0.0), (None, "ab", 0.0), ("a", "b", None), ("a", "b", float("nan"))]
    digests = [r[0] for r in spark.createDataFrame(rows, "x string, y string, z double").transform(
        lambda df: df.select(streaming.record_digest(df))).collect()]
    assert digests[0] == digests[1] and len(set(digests)) == 6
