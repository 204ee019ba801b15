"""Each stage of the corpus pipeline on documents of the corpus with odd rows among them, and on no documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.session import table_path


@pytest.fixture(scope="module")
def docs(spark, sf001):
    stored = spark.read.parquet(table_path(sf001, "documents"))
    whole = stored.where(F.length("text") > 500).orderBy("doc_id").first()
    # Made-up rows: no text, an empty one, a repeated row, a very long text, and one of digits only.
    odd = [(900_001, None), (900_002, ""), (900_003, whole.text), (900_003, whole.text), (900_004, whole.text * 500), (900_005, "12 34 " * 50)]
    rows = spark.createDataFrame(odd, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    return stored.unionByName(rows, allowMissingColumns=True).withColumn("score", F.lit("clash"))


def test_filters_keep_clean_documents_and_all_columns(spark, sf001, docs):
    good = corpus_pipeline.keep_good_quality(spark, docs, sf001)
    labels = spark.read.parquet(table_path(sf001, "labels"))
    judged = good.select("doc_id").distinct().withColumn("stays", F.lit(1)).join(labels, "doc_id", "right").groupBy("quality").agg(F.count("stays") / F.count("*"))
    shares = {r[0]: r[1] for r in judged.collect()}
    assert good.columns == docs.columns and shares[1] > 0.95 and shares[0] < 0.3
    known = corpus_pipeline.keep_known_languages(spark, docs, sf001)
    ids = [r.doc_id for r in known.where("doc_id > 900000").collect()]
    assert known.columns == docs.columns and sorted(ids) == [900_003, 900_003, 900_004]
    assert known.count() > 0.9 * docs.count()


def test_one_document_of_each_group_of_copies_stays(spark, sf001, docs):
    kept = corpus_pipeline.drop_near_copies(spark, docs, sf001)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns and 900_003 not in ids  # an earlier document has its text
    assert kept.where("text IS NULL OR text = ''").count() == 1
    left = docs.select("doc_id", "text").distinct().groupBy("text").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    assert not {r.doc_id for r in docs.join(left, "text").where("doc_id <> first").select("doc_id").collect()} & ids


def test_packing_places_every_document(spark, sf001, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048


def test_stages_take_an_empty_table(spark, sf001, docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), sf001).collect() == [], name
