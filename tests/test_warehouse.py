"""Warehouse lifecycle: publish after checks, failed checks publish nothing, reruns replace,
refreshes touch only their months, merges are idempotent, sources and sinks round-trip."""

import os
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import norm
from starforge.operators.quality import check_row_ids
from starforge.plans import reports, warehouse
from starforge.plans.dimensions import dim_port
from starforge.plans.inputs import ARRIVAL_COLUMNS, Inputs, read_inputs, read_lookup_text, read_raw, valid_arrivals
from starforge.plans.star import build_star, star_from
from starforge.session import scratch_dir
from starforge.sources.readers import scan_csv, scan_parquet_merged
from starforge.sources.versions import VersionConflict, latest_version, publish_version


def _warehouse(spark):
    return warehouse.Warehouse(root=scratch_dir(spark, "test-wh"), database=f"t_{uuid.uuid4().hex[:8]}")


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_rerun_replaces_and_ids_stay_consistent(spark, sf001):
    wh = _warehouse(spark)
    inputs = read_inputs(spark, sf001)
    warehouse.build_warehouse(spark, inputs, wh)
    dims_before = {r.country_code: r.id for r in spark.table(wh.table("dim_country")).collect()}
    warehouse.build_warehouse(spark, inputs, wh)
    counts = {r.table_name: r.row_count for r in warehouse.published_counts(spark, wh).collect()}
    assert counts["fact_arrivals"] == valid_arrivals(inputs.arrivals).count()
    assert {r.country_code: r.id for r in spark.table(wh.table("dim_country")).collect()} == dims_before
    fact = spark.table(wh.table("fact_arrivals"))
    ids = spark.table(wh.table("dim_country")).select(F.col("id").alias("dim_id"))
    orphans = fact.join(ids, F.col("country_of_residence_id") == F.col("dim_id"), "left_anti")
    assert orphans.where(F.col("country_of_residence_id").isNotNull()).count() == 0


def test_refresh_drops_emptied_months_and_updates_attributes(spark, sf001):
    wh = _warehouse(spark)
    inputs = read_inputs(spark, sf001)
    warehouse.build_warehouse(spark, inputs, wh)
    ids = {r.code: r.id for r in spark.table(wh.table("dim_port")).collect()}
    # A made-up delivery: March has no valid record left, and every port moved.
    delivery = Inputs(
        inputs.arrivals.withColumn("gender", F.when(F.col("i94mon") != 3, F.col("gender"))), inputs.country_codes,
        inputs.port_codes.withColumn("location", F.lit("Moved")), inputs.city_demographics,
    )
    april = spark.table(wh.table("fact_arrivals")).where("i94mon = 4").count()
    warehouse.refresh_periods(spark, wh, delivery, inputs.arrivals.where("i94mon = 3"))
    fact = spark.table(wh.table("fact_arrivals"))
    assert fact.where("i94mon = 3").count() == 0 and fact.where("i94mon = 4").count() == april
    ports = spark.table(wh.table("dim_port")).collect()
    assert {r.location for r in ports} == {"Moved"} and {r.code: r.id for r in ports} == ids
    doubled = Inputs(delivery.arrivals, delivery.country_codes,
                     inputs.port_codes.unionByName(inputs.port_codes), delivery.city_demographics)
    with pytest.raises(ValueError, match="occurs 2 times"):
        warehouse.refresh_periods(spark, wh, doubled, inputs.arrivals.where("i94mon = 4"))
    assert spark.table(wh.table("fact_arrivals")).where("i94mon = 4").count() == april


def test_merge_is_idempotent(spark, sf001):
    wh = _warehouse(spark)
    base = read_raw(spark, sf001, "arrivals").select(
        *ARRIVAL_COLUMNS, F.lit(None).cast("double").alias("validres"), F.lit(None).cast("double").alias("delete_dup")
    )
    records = warehouse.store_records(spark, wh, base)
    resent = read_raw(spark, sf001, "arrivals_resent")
    warehouse.merge_into(spark, wh, resent)
    once = norm(spark.table(records).collect())
    warehouse.merge_into(spark, wh, resent)
    assert norm(spark.table(records).collect()) == once
    assert spark.table(records).groupBy("cicid").count().where("count > 1").count() == 0


def test_merge_moves_records_between_months(spark, sf001):
    wh = _warehouse(spark)
    # Made-up records: number 1 is the only one of January and is then filed under February.
    row = read_raw(spark, sf001, "arrivals").limit(1)

    def record(number, month, sent):
        return row.withColumns({"cicid": F.lit(float(number)), "i94mon": F.lit(float(month)), "dtadfile": F.lit(sent)})

    records = warehouse.store_records(spark, wh, record(1, 1, "20160101").unionByName(record(2, 2, "20160101")))
    warehouse.merge_into(spark, wh, record(1, 2, "20160301"))
    warehouse.merge_into(spark, wh, record(3, 2, "20160301"))
    got = spark.table(records).select("cicid", "i94mon", "from_resent").collect()
    assert norm(got) == norm([(1.0, 2, True), (2.0, 2, False), (3.0, 2, True)])


def test_merge_compares_only_records_with_several_versions(spark, sf001, monkeypatch):
    wh, compared, merge = _warehouse(spark), [], warehouse.merge_updates

    def counted(current, updates):
        compared.append(current.count())
        return merge(current, updates)

    monkeypatch.setattr(warehouse, "merge_updates", counted)
    # Made-up records: 2,000 numbers in two months, number 7 sent twice; then 8 is updated and 5000 is new.
    row = F.broadcast(read_raw(spark, sf001, "arrivals").limit(1).drop("cicid", "i94mon", "dtadfile"))

    def records(numbers, sent):
        month = (F.col("cicid") % 2 + 1).alias("i94mon")
        return numbers.select(F.col("id").cast("double").alias("cicid")).select("cicid", month, F.lit(sent).alias("dtadfile")).crossJoin(row)

    first = records(spark.range(2000), "20160101").unionByName(records(spark.range(7, 8), "20160201"))
    table = warehouse.store_records(spark, wh, first)
    warehouse.merge_into(spark, wh, records(spark.range(8, 5001, 4992), "20160301"))
    assert 2 <= compared[0] < 10 and 1 <= compared[1] < 10
    got = {r.cicid: (r.i94mon, r.dtadfile, r.from_resent) for r in spark.table(table).collect()}
    assert spark.table(table).count() == len(got) == 2001
    changed = {7: (2, "20160201", False), 8: (1, "20160301", True), 5000: (1, "20160301", True)}
    assert got == {n: (n % 2 + 1, "20160101", False) for n in range(2000)} | changed


def test_sink_parquet_overwrites(spark, sf001):
    got = warehouse.run_sink_parquet(spark, sf001).count()
    assert got == valid_arrivals(read_raw(spark, sf001, "arrivals")).count()


def test_scan_csv_keeps_ragged_rows(spark, tmp_path):
    # A made-up lookup file with a padded value, a short row and a row with an extra field.
    path = tmp_path / "codes.csv"
    path.write_text("region,country_code,country_name\nNorth,101,  ALPHA\nSouth,103,  GAMMA, REP. OF\nWest,104\n")
    rows = scan_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("North", 101, "  ALPHA"), ("South", 103, "  GAMMA"), ("West", 104, None)]


def test_scan_parquet_merged_fails_on_conflicting_types(spark):
    folder = scratch_dir(spark, "test-merged")
    spark.createDataFrame([(1.0,)], "x double").write.parquet(f"{folder}/a=1")
    spark.createDataFrame([("s",)], "x string").write.parquet(f"{folder}/a=2")
    with pytest.raises(Exception):
        scan_parquet_merged(spark, folder).collect()
    ok = scratch_dir(spark, "test-merged-ok")
    spark.createDataFrame([(1.0,)], "x double").write.parquet(ok)
    spark.createDataFrame([(2.0, 5.0)], "x double, y double").write.mode("append").parquet(ok)
    assert norm(scan_parquet_merged(spark, ok).collect()) == norm([(1.0, None), (2.0, 5.0)])


def test_sql_over_views(spark, sf001):
    expected = duck(sf001).sql(warehouse.AD_HOC_REFERENCE_SQL).fetchall()
    assert norm(warehouse.run_sql_over_views(spark, sf001).collect()) == norm(expected)


def test_lookups_over_the_broadcast_bound_are_joined_by_shuffle(spark, sf001, monkeypatch):
    expected = norm(reports.visitors_by_port(star_from(spark, sf001)).collect())
    monkeypatch.setattr("starforge.plans.fact.BROADCAST_MAX_ROWS", 100)
    assert norm(reports.visitors_by_port(star_from(spark, sf001)).collect()) == expected


def test_reports_ignore_lookups_they_do_not_use(spark, sf001):
    inputs = read_inputs(spark, sf001)
    expected = norm(reports.visitors_by_country(build_star(spark, inputs)).collect())
    # A made-up delivery in which every port code repeats.
    doubled = replace(inputs, port_codes=inputs.port_codes.unionByName(inputs.port_codes))
    assert norm(reports.visitors_by_country(build_star(spark, doubled)).collect()) == expected
    with pytest.raises(ValueError, match="occurs 2 times"):
        reports.visitors_by_port(build_star(spark, doubled))


def test_lookups_are_read_from_delimited_text(spark, tmp_path):
    # A made-up lookup file with padded headers, a surplus field, an empty one and a short row.
    countries = tmp_path / "countries.txt"
    countries.write_text("Region, Country_Code,Country_Name \nNorth,101,\"A\nSouth,102, B,surplus\n,103,C\nWest,104\n")
    rows = read_lookup_text(spark, str(countries), "country_codes").collect()
    assert [tuple(r) for r in rows] == [
        (1, "North", 101, '"A'), (2, "South", 102, " B"), (3, None, 103, "C"), (4, "West", 104, None)
    ]


def test_an_overtaken_refresh_is_refused(spark, sf001, monkeypatch):
    wh = _warehouse(spark)
    inputs = read_inputs(spark, sf001)
    warehouse.build_warehouse(spark, inputs, wh)
    real, march = warehouse.publish_version, inputs.arrivals.where("i94mon = 3")

    def overtaken(*args):
        monkeypatch.setattr(warehouse, "publish_version", real)
        warehouse.refresh_periods(spark, wh, inputs, inputs.arrivals.where("i94mon = 4"))
        return real(*args)

    monkeypatch.setattr(warehouse, "publish_version", overtaken)
    with pytest.raises(VersionConflict):
        warehouse.refresh_periods(spark, wh, inputs, march)
    assert latest_version(spark, wh.database) == 2
    warehouse.refresh_periods(spark, wh, inputs, march)
    assert latest_version(spark, wh.database) == 3


def test_port_corrections_keep_refreshed_arrivals(spark, sf001):
    wh = _warehouse(spark)
    inputs = read_inputs(spark, sf001)
    # Made up: the busiest port is missing from the first lookup.
    code = valid_arrivals(inputs.arrivals).groupBy("i94port").count().orderBy(F.desc("count")).first()[0]
    warehouse.build_warehouse(spark, replace(inputs, port_codes=inputs.port_codes.where(F.trim("code") != code)), wh)
    resent = read_raw(spark, sf001, "arrivals_resent")
    delivery = replace(inputs, arrivals=inputs.arrivals.unionByName(resent.select(*ARRIVAL_COLUMNS)), port_codes=inputs.port_codes.where(F.trim("code") != code))
    warehouse.refresh_periods(spark, wh, delivery, resent)
    before = {r.id: r.cicid for r in warehouse.published_star(spark, wh).fact.collect()}
    got = {r.code: r for r in warehouse.correct_ports(spark, wh, inputs.port_codes).collect()}
    fact = warehouse.published_star(spark, wh).fact
    assert {r.id: r.cicid for r in fact.collect()} == before
    assert got[code].visitor_count == valid_arrivals(delivery.arrivals).where(F.col("i94port") == code).count()


def test_odd_dates_and_months_stop_nothing(spark, sf001):
    wh = _warehouse(spark)
    inputs = read_inputs(spark, sf001)
    # Made-up records: one arrives in the far future, one is filed under a year of two digits, one under no month.
    odd = inputs.arrivals.where("gender IS NOT NULL AND depdate > 0 AND arrdate > 0").limit(1)
    odd = odd.withColumn("arrdate", F.lit(1e8)).unionByName(odd.withColumn("i94yr", F.lit(16.0))).unionByName(odd.withColumn("i94mon", F.lit(float("nan"))))
    more = replace(inputs, arrivals=inputs.arrivals.unionByName(odd))
    warehouse.build_warehouse(spark, more, wh)
    counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(spark, more, wh).collect()}
    assert counts["fact_arrivals"] == valid_arrivals(inputs.arrivals).count() + 3 == spark.table(wh.table("fact_arrivals")).count()
    star = warehouse.published_star(spark, wh)
    assert star.fact.join(star.dims.time, F.col("arrival_date_id") == star.dims.time.id).count() == counts["fact_arrivals"]
    assert reports.visitors_by_region_quarter(star).count() > 0


def test_a_repeated_row_id_fails_its_check(spark):
    ids = spark.range(40_000).withColumn("id", F.col("id") + (7 << 51))
    assert check_row_ids(ids, "t").first().passed and check_row_ids(ids.limit(0), "t").first().passed
    assert not check_row_ids(ids.unionByName(ids.limit(1)), "t").first().passed
    assert not check_row_ids(ids.unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) AS id")), "t").first().passed
