"""Loading batches exactly once, and joins with frequent keys, over small made-up input."""

import uuid

import pytest
from pyspark.sql import functions as F

from helpers import norm
from starforge.operators.lookup import fits_broadcast, spread_join, star_join
from starforge.plans import loads
from starforge.plans.warehouse import Warehouse
from starforge.session import scratch_dir
from starforge.sources.versions import VersionConflict


@pytest.fixture
def store(spark):
    return Warehouse(scratch_dir(spark, "test-loads"), f"t_{uuid.uuid4().hex[:8]}")


def test_a_batch_is_loaded_once_and_ids_never_repeat(spark, store):
    stage = f"{store.root}/stage"
    # Two builds of one month, whose own ids are the same.
    spark.range(0, 1000, 1, 7).select("id", (F.col("id") % 3).alias("v")).write.parquet(stage)
    assert loads.load_batch(spark, store, "fact", "march", stage) == 1000
    assert loads.load_batch(spark, store, "fact", "march", stage) == 0
    assert loads.load_batch(spark, store, "fact", "march again", stage) == 1000
    assert loads.load_batch(spark, store, "other", "march", stage) == 1000
    got = loads.loaded_rows(spark, store, "fact").agg(F.count("id"), F.countDistinct("id"), F.min("id"), F.max("id"), F.sum("v")).first()
    assert tuple(got) == (2000, 2000, 1, 2000, 1998)
    assert loads.loaded_rows(spark, store, "other").agg(F.max("id")).first()[0] == 1000


def test_a_stage_without_a_column_adds_nothing(spark, store):
    spark.createDataFrame([("a", 1)], "v string, k long").write.parquet(f"{store.root}/whole")
    spark.createDataFrame([(2,)], "k long").write.parquet(f"{store.root}/short")
    spark.createDataFrame([(3, "b")], "k long, v string").write.parquet(f"{store.root}/turned")
    spark.createDataFrame([], "k long, v string").write.parquet(f"{store.root}/empty")
    loads.load_batch(spark, store, "t", "whole", f"{store.root}/whole")
    with pytest.raises(ValueError, match="missing"):
        loads.load_batch(spark, store, "t", "short", f"{store.root}/short")
    assert loads.load_batch(spark, store, "t", "empty", f"{store.root}/empty") == 0
    loads.load_batch(spark, store, "t", "turned", f"{store.root}/turned")
    assert norm(loads.loaded_rows(spark, store, "t").select("id", "k", "v").collect()) == [(1, 1, "a"), (2, 3, "b")]


def test_of_two_overlapping_loads_one_is_refused(spark, store, monkeypatch):
    spark.range(5).write.parquet(f"{store.root}/stage")
    write = loads.write_parquet

    def overtaken(rows, path):
        monkeypatch.setattr(loads, "write_parquet", write)
        loads.load_batch(spark, store, "t", "second", f"{store.root}/stage")
        return write(rows, path)

    monkeypatch.setattr(loads, "write_parquet", overtaken)
    with pytest.raises(VersionConflict):
        loads.load_batch(spark, store, "t", "first", f"{store.root}/stage")
    loads.load_batch(spark, store, "t", "first", f"{store.root}/stage")
    assert sorted(r.id for r in loads.loaded_rows(spark, store, "t").collect()) == list(range(1, 11))


def test_rows_of_a_frequent_key_are_spread_over_tasks(spark):
    # 90 % of the rows have one code; some have none, or one that the dimension lacks.
    code = F.when(F.col("n") % 10 > 0, 7).when(F.col("n") % 100 == 0, None).when(F.col("n") % 100 == 10, -1).otherwise(F.col("n") % 1000)
    fact = spark.range(20000).withColumnRenamed("id", "n").withColumn("code", code.cast("long"))
    dim = spark.range(1000).select("id", F.concat(F.lit("name "), "id").alias("name"))
    plain = fact.join(dim, fact.code == dim.id).select("n", "code", "name")
    joined = star_join(fact, [(dim, "code", {"name": "name"})], max_rows=100)
    assert norm(joined.collect()) == norm(plain.collect())
    kept = spread_join(fact, dim.withColumnRenamed("id", "code"), ["code"], "left")
    assert kept.count() == 20000 and kept.where("name IS NOT NULL").count() == plain.count()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        shares = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] / plain.count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert shares < 0.25  # of 8 tasks


def test_wide_lookups_are_not_broadcast(spark):
    wide = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_broadcast(wide) and not fits_broadcast(wide, max_bytes=50_000) and not fits_broadcast(wide, max_rows=99)
