"""Generic operators: naming, cleaning, keys, lookups, ranking, checks, graph, sketches."""

import math
import random

import pytest
from pyspark.sql import functions as F

from helpers import norm
from starforge.functions import to_int, to_whole_decimal, whole_days
from starforge.operators.aggregate import rollup_counts, top_k_per_group, top_n, with_positions
from starforge.operators.cleaning import Rule, drop_incomplete, filter_valid, keep_first, rejected_rows
from starforge.operators.columns import normalize_columns
from starforge.operators.graph import connected_components
from starforge.operators.keys import extend_keys, period_row_ids, sequential_keys
from starforge.operators.lookup import check_lookups, conform, held, key_filter, lookup, not_held
from starforge.operators.quality import (
    CheckFailed,
    check_non_empty,
    column_profile,
    find_duplicates,
    key_check,
    raise_on_failure,
    schema_drift,
)
from starforge.plans import analytics
from starforge.plans.inputs import arrival_rules, read_raw, valid_arrivals


def test_normalize_columns_renames_and_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["  Median Age", "Foreign-born", "Count "])
    assert normalize_columns(df).columns == ["Median_Age", "Foreign_born", "Count"]
    clash = spark.createDataFrame([(1, 2)], ["State Code", "State-Code"])
    with pytest.raises(ValueError):
        normalize_columns(clash)


def test_drop_incomplete_drops_nan_and_null_but_keeps_empty_strings(spark):
    df = spark.createDataFrame(
        [(1, "a", 1.0), (2, None, 1.0), (3, "c", float("nan")), (4, "", 2.0)], "k int, s string, d double"
    )
    assert sorted(r.k for r in drop_incomplete(df).collect()) == [1, 4]


def test_whole_days_and_casts(spark):
    df = spark.createDataFrame(
        [(20500.5,), (-0.5,), (float("nan"),), (None,), (1e12,), (731.9,), (2.5,), (-2.5,)], "x double"
    )
    got = df.select(whole_days("x").alias("d"), to_int("x").alias("i"), to_whole_decimal("x").alias("r")).collect()
    assert [r.d for r in got] == [20500, 0, None, None, None, 731, 2, -2]
    assert [None if r.r is None else int(r.r) for r in got] == [20501, -1, None, None, 1000000000000, 732, 3, -3]


def test_valid_and_rejected_partition_the_input(spark, sf001):
    raw = read_raw(spark, sf001, "arrivals")
    rules = arrival_rules()
    assert filter_valid(raw, rules).count() + rejected_rows(raw, rules).count() == raw.count()


def test_rejected_reasons_count_null_as_failure(spark):
    df = spark.createDataFrame([(1, None), (2, 5), (3, -1)], "k int, v int")
    rules = [Rule("present", F.col("v") >= 0)]
    got = {r.k: r.reasons for r in rejected_rows(df, rules).collect()}
    assert got == {1: "present", 3: "present"}


def test_keep_first_takes_lowest_order(spark):
    df = spark.createDataFrame([(3, "x", "b"), (1, "x", "a"), (2, "y", "c")], "line int, name string, v string")
    assert norm(keep_first(df, ["name"], "line").collect()) == norm([(1, "x", "a"), (2, "y", "c")])


def test_sequential_keys_repeat_under_repartitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("code"))
    a = {r.code: r.id for r in sequential_keys(df, ["code"]).collect()}
    b = {r.code: r.id for r in sequential_keys(df.repartition(13), ["code"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_extend_keys_keeps_existing_ids(spark):
    existing = spark.createDataFrame([(1, "a"), (2, "c")], "id long, code string")
    candidates = spark.createDataFrame([("a",), ("b",), ("d",)], "code string")
    got = {r.code: r.id for r in extend_keys(existing, candidates, ["code"], ["code"]).collect()}
    assert got == {"a": 1, "c": 2, "b": 3, "d": 4}


def test_period_row_ids_unique_positive(spark, sf001):
    raw = read_raw(spark, sf001, "arrivals").repartition(5)
    ids = raw.select(period_row_ids("i94yr", "i94mon").alias("id"))
    stats = ids.agg(F.count("*").alias("n"), F.countDistinct("id").alias("d"), F.min("id").alias("m")).first()
    assert stats.n == stats.d and stats.m > 0


def test_conform_and_lookup(spark):
    rows = spark.createDataFrame([(1, "A"), (2, "Z"), (3, None)], "k int, code string")
    known = spark.createDataFrame([("A", 10)], "code string, id long")
    out = conform(rows, F.col("code"), known, "code", "xxx", "clean")
    assert {r.k: r.clean for r in out.collect()} == {1: "A", 2: "xxx", 3: "xxx"}
    keyed = lookup(rows, F.col("code"), known, "code", {"id": "code_id"})
    assert {r.k: r.code_id for r in keyed.collect()} == {1: 10, 2: None, 3: None}


def test_repeated_lookup_code_fails_instead_of_multiplying(spark):
    rows = spark.createDataFrame([(1, "A")], "k int, code string")
    dim = spark.createDataFrame([("A", 10), ("A", 11)], "code string, id long")
    with pytest.raises(Exception, match="repeats"):
        lookup(rows, F.col("code"), dim, "code", {"id": "code_id"}).collect()
    with pytest.raises(ValueError):
        check_lookups({"dim": (dim, "code")})


def test_top_n_and_positions(spark):
    df = spark.createDataFrame([("a", 5), ("b", 7), ("c", 5), ("d", 1)], "k string, visitor_count long")
    assert [(r.rank, r.k) for r in top_n(df, 3, ties=["k"]).orderBy("rank").collect()] == [(1, "b"), (2, "a"), (3, "c")]
    assert [(r.position, r.k) for r in with_positions(df, ties=["k"]).orderBy("position").collect()] == [
        (1, "b"), (2, "a"), (3, "c"), (4, "d")
    ]


def test_top_k_per_group_matches_brute_force(spark):
    rnd = random.Random(3)
    data = [(rnd.choice("pqr"), f"x{rnd.randrange(9)}", rnd.randrange(5)) for _ in range(200)]
    df = spark.createDataFrame(data, "g string, item string, visitor_count long").dropDuplicates(["g", "item"])
    got = top_k_per_group(df, ["g"], 2, [F.col("visitor_count").desc(), F.col("item").asc()]).collect()
    rows = df.collect()
    expected = []
    for g in {r.g for r in rows}:
        ranked = sorted([r for r in rows if r.g == g], key=lambda r: (-r.visitor_count, r.item))[:2]
        expected += [(g, r.item, r.visitor_count, i + 1) for i, r in enumerate(ranked)]
    assert norm([(r.g, r.item, r.visitor_count, r.rank) for r in got]) == norm(expected)


def test_rollup_levels(spark):
    df = spark.createDataFrame([("N", "a"), ("N", "a"), ("N", "b"), ("S", "c")], "region string, country string")
    got = rollup_counts(df, ["region", "country"], ["country", "region", "all"]).collect()
    assert norm(got) == norm([
        ("country", "N", "a", 2), ("country", "N", "b", 1), ("country", "S", "c", 1),
        ("region", "N", None, 3), ("region", "S", None, 1), ("all", None, None, 4),
    ])


def test_checks_pass_and_fail(spark):
    good = spark.createDataFrame([(1,), (2,)], "id long")
    bad = spark.createDataFrame([(1,), (1,), (None,)], "id long")
    assert key_check(good, "t", "id").first().passed
    r = key_check(bad, "t", "id").first()
    assert (r.row_count, r.null_keys, r.distinct_keys, r.passed) == (3, 1, 1, False)
    result = check_non_empty({"one": good, "none": good.limit(0), "other": good.limit(0)})
    with pytest.raises(CheckFailed, match="none, other"):
        raise_on_failure(result, "check_name")
    dups = find_duplicates(bad, ["id"]).collect()
    assert [(r.id, r.copies) for r in dups] == [(1, 2)]


def test_column_profile_counts_nan_once(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (float("nan"), "a"), (None, "b")], "x double, s string")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in column_profile(df).collect()}
    assert got == {"x": (4, 1, 2), "s": (4, 1, 2)}


def test_schema_drift(spark):
    a = spark.createDataFrame([(1, "x")], "k int, s string")
    b = spark.createDataFrame([(1.0, "x", 2.0)], "k double, s string, extra double")
    got = {r.column_name: tuple(r)[1:] for r in schema_drift(spark, a, b).collect()}
    assert got == {"k": ("int", "double", False), "s": ("string", "string", True), "extra": (None, "double", False)}


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for node, link in pairs:
        find(node)
        if link is not None:
            a, b = find(node), find(("link", link))
            if a != b:
                parent[a] = b
    comps = {}
    for node, _ in pairs:
        comps.setdefault(find(node), set()).add(node)
    out = {}
    for members in comps.values():
        for m in members:
            out[m] = (min(members), len(members))
    return out


def test_connected_components_match_union_find(spark):
    # A long chain plus a hub link shared by many nodes; all made up for the test.
    pairs = [(i, f"c{i // 2}") for i in range(40)] + [(i + 1, f"c{i // 2}") for i in range(0, 40, 2)]
    pairs += [(100 + i, "hub") for i in range(30)] + [(200, None), (201, None), (201, "solo")]
    df = spark.createDataFrame(pairs, "node long, link string")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == _union_find(pairs)


def test_link_visitor_records_matches_union_find(spark, sf001):
    valid = valid_arrivals(read_raw(spark, sf001, "arrivals"))
    got = {r.cicid: (r.component_id, r.component_size) for r in analytics.link_visitor_records(valid).collect()}
    pairs = [
        (int(r.cicid), None if r.admnum is None or math.isnan(r.admnum) else r.admnum)
        for r in valid.select("cicid", "admnum").collect()
    ]
    assert got == _union_find(pairs)


def test_approximate_distinct_within_five_percent(spark, sf01):
    from starforge.plans.inputs import country_list

    ins_arr = valid_arrivals(read_raw(spark, sf01, "arrivals"))
    resident = analytics.resident_arrivals(ins_arr, country_list(read_raw(spark, sf01, "country_codes")))
    approx = {r.country_name: r.distinct_estimate for r in analytics.approx_distinct_visitors(resident).collect()}
    exact = {
        r.country_name: r.n
        for r in resident.groupBy("country_name").agg(
            F.count_distinct(F.when(~F.isnan("admnum"), F.col("admnum"))).alias("n")
        ).collect()
    }
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def test_approximate_quantiles_meet_rank_bounds(spark, sf01):
    valid = valid_arrivals(read_raw(spark, sf01, "arrivals"))
    got = analytics.approx_stay_quantiles(valid).collect()
    stays = {}
    for r in valid.select(to_int("i94visa").alias("v"), (whole_days("depdate") - whole_days("arrdate")).alias("s")).collect():
        if r.s is not None and r.s >= 0:
            stays.setdefault(r.v, []).append(r.s)
    for r in got:
        values = stays[r.i94visa]
        assert r.stays == len(values)
        for q, v in ((0.5, r.median_stay), (0.9, r.p90_stay)):
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)
            assert sum(x >= v for x in values) >= (1 - q - 0.01) * len(values)


def test_key_filter_parts_rows_without_losing_any(spark):
    rows, key = spark.range(20000).select(F.when(F.col("id") > 0, F.col("id") - 10000).alias("k")), F.col("k")
    known = key_filter(rows.where("k % 10 = 0 OR k IS NULL"), key)
    maybe, never = ([r.k for r in part(rows, key, known).collect()] for part in (held, not_held))
    wanted = {None, *range(-9990, 10000, 10)}
    assert wanted <= set(maybe) and len(maybe) < len(wanted) + 20
    assert len(maybe) + len(never) == 20000 and not set(maybe) & set(never)
    assert not held(rows, key, key_filter(rows.limit(0), key)).count()


def test_range_keys_match_single_pass(spark):
    from starforge.operators.keys import range_keys

    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3000).alias("code"), (F.col("id") % 3).alias("g"))
    single = {r.code: r.id for r in sequential_keys(df, ["code"]).collect()}
    ranged = {r.code: r.id for r in range_keys(df.repartition(7), ["code"], partitions=5).collect()}
    assert ranged == single
    desc = {r.code: r.id for r in range_keys(df, [F.col("code").desc()], start=10).collect()}
    assert desc[2999] == 10 and desc[0] == 3009


def test_percentage_is_null_for_zero_population(spark):
    from starforge.functions import percentage

    df = spark.createDataFrame([(10, 40), (5, 0), (None, 3)], "part long, whole long")
    assert [r.p for r in df.select(percentage("part", "whole").alias("p")).collect()] == [25.0, None, None]


def test_fill_unknown_keeps_empty_strings(spark):
    from starforge.functions import fill_unknown

    df = spark.createDataFrame([(None,), ("",), ("EXEC",)], "visapost string")
    assert [r.v for r in df.select(fill_unknown("visapost").alias("v")).collect()] == ["Unknown", "", "EXEC"]


def test_project_rename_orders_and_renames(spark):
    from starforge.operators.columns import project_rename

    df = spark.createDataFrame([(1, "a", 2.0)], "x int, y string, z double")
    out = project_rename(df, {"z": "score", "x": "id"})
    assert out.columns == ["score", "id"] and tuple(out.first()) == (2.0, 1)


def test_star_join_keeps_only_matched_rows(spark):
    from starforge.operators.lookup import star_join

    fact = spark.createDataFrame([(1, 10, 7), (2, 11, 7), (3, None, 8)], "k int, country_id long, day_id long")
    country = spark.createDataFrame([(10, "ALPHA")], "id long, name string")
    day = spark.createDataFrame([(7, 1), (8, 2)], "id long, quarter int")
    out = star_join(fact, [(country, "country_id", {"name": "country"}), (day, "day_id", {"quarter": "quarter"})])
    assert [(r.k, r.country, r.quarter) for r in out.collect()] == [(1, "ALPHA", 1)]


def test_long_chains_of_links_form_one_component(spark):
    chain = [(n, n // 2) for n in range(601)] + [(n, (n + 1) // 2) for n in range(601)]
    df = spark.createDataFrame(chain + [(1000, None)], "node long, link long")
    got = {r.node: (r.component, r.size) for r in connected_components(df).collect()}
    assert got == {n: (0, 601) for n in range(601)} | {1000: (1000, 1)}


def test_row_ids_fit_petabytes_of_input(spark):
    from starforge.operators.keys import pack_row_id

    places = [((2**19 + 5) << 33) + 2**24 + 7, ((2**23 - 1) << 33) + 2**28 - 1, 0]
    df = spark.createDataFrame([(2016, m, p) for m in (1, 12) for p in places], "y int, m int, p long")
    ids = [r[0] for r in df.select(pack_row_id(df.y, df.m, df.p)).collect()]
    assert len(set(ids)) == 6 and min(ids) > 0
