"""A hand-written delivery with known results for validation, dimensions and reports.

All rows below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from helpers import norm
from starforge.plans import reports
from starforge.plans.dimensions import dim_country, dim_port, dim_state, dim_time
from starforge.plans.fact import clean_arrivals
from starforge.plans.inputs import (
    ARRIVAL_COLUMNS,
    ARRIVALS_DDL,
    CITY_DEMOGRAPHICS_DDL,
    COUNTRY_CODES_DDL,
    PORT_CODES_DDL,
    Inputs,
    arrival_rules,
    valid_arrivals,
)
from starforge.operators.cleaning import rejected_rows
from starforge.plans.star import build_star

COUNTRIES = [
    (1, "North", 101, "  ALPHA"),
    (2, "North ", 102, "  BETA"),
    (3, "South", 103, "  GAMMA"),
    (4, "N/A", 105, "  Misc"),
    (5, "South", 104, "  Misc"),
]
PORTS = [
    (1, "AAA", "Springfield", " AA"),
    (2, "BBB", "Springfield", " BB"),
    (3, "CCC", "Harbor", " Pier 2"),
    (4, "DDD", "Shortrow", None),
]
CITIES = [
    ("One", "Alder", 1000, 100, "AA", "x"),
    ("One", " Alder", 1000, 100, "AA", "y"),
    ("Two", "Alder", 3000, 900, "AA", "x"),
    ("Three", "Birch", 300, 100, "BB", "x"),
    ("Four", "Birch", 700, 50, "BB", None),
]
# cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate, gender
ARRIVALS = [
    (1, 2016, 1, 101, 102, "AAA", 20454, 1, "AA", 20460, "M"),
    (2, 2016, 2, 101, 101, "BBB", 20513, 2, "AA", 20545, "F"),
    (3, 2016, 4, 103, 102, "AAA", 20545, 3, "BB", 20550, "F"),
    (4, 2016, 4, 104, 103, "DDD", 20545, 9, "ZZ", 20550, "M"),
    (5, 2016, 12, 105, 777, "CCC", 20819, None, None, 20825, "M"),
    (6, 2016, 1, 101, 101, "AAA", None, 1, "AA", 20460, "M"),
    (7, 2016, 1, 101, 101, "AAA", 20454, 1, "AA", None, "M"),
    (8, 2016, 1, 101, 101, "AAA", 20454, 1, "AA", -1, None),
    (9, 2016, 1, 101, 101, "AAA", -5, 1, "AA", 20460, "F"),
    (10, 1960, 1, 102, 102, "AAA", 0, 1, "AA", 0, "F"),
]
GIVEN = ["cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
         "depdate", "gender"]


@pytest.fixture(scope="module")
def inputs(spark):
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_CODES_DDL)
    ports = spark.createDataFrame(PORTS, PORT_CODES_DDL)
    cities = spark.createDataFrame(
        [(c, s, 30.0, 1, 1, tp, 1, fb, 2.5, code, race, 1) for c, s, tp, fb, code, race in CITIES],
        CITY_DEMOGRAPHICS_DDL,
    )
    given = spark.createDataFrame(
        [tuple(None if v is None else (float(v) if isinstance(v, int) else v) for v in row) for row in ARRIVALS],
        "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
        "arrdate double, i94mode double, i94addr string, depdate double, gender string",
    )
    empty = spark.createDataFrame([], ARRIVALS_DDL)
    arrivals = given.unionByName(empty, allowMissingColumns=True).select(*ARRIVAL_COLUMNS)
    return Inputs(arrivals, countries, ports, cities)


@pytest.fixture(scope="module")
def star(spark, inputs):
    return build_star(spark, inputs)


def test_validation_splits_input(inputs):
    valid = [r.cicid for r in valid_arrivals(inputs.arrivals).collect()]
    assert sorted(valid) == [1, 2, 3, 4, 5, 10]
    rejected = rejected_rows(inputs.arrivals, arrival_rules()).select("cicid", "reasons").collect()
    assert sorted((int(r.cicid), r.reasons) for r in rejected) == [
        (6, "arrival"), (7, "departure"), (8, "departure,gender"), (9, "arrival"),
    ]


def test_dimensions(spark, inputs):
    assert norm(dim_port(inputs.port_codes).collect()) == norm(
        [(1, "AAA", "Springfield", "AA"), (2, "BBB", "Springfield", "BB"), (3, "CCC", "Harbor", "Pier 2")]
    )
    assert norm(dim_country(inputs.country_codes).collect()) == norm(
        [(1, "North", 101, "ALPHA"), (2, "North", 102, "BETA"), (3, "South", 103, "GAMMA"), (4, "N/A", 105, "Misc")]
    )
    states = dim_state(inputs.city_demographics).select(
        "state", "state_population", "foreign_population", "percentage_foreign_population"
    )
    assert norm(states.collect()) == norm([("Alder", 4000, 1000, 25.0), ("Birch", 300, 100, 100 / 3)])
    ids = [r.id for r in dim_time(valid_arrivals(inputs.arrivals)).collect()]
    assert sorted(ids) == [19600101, 20160101, 20160107, 20160229, 20160401, 20160406, 20161231, 20170106]


def test_sentinels(inputs):
    clean = clean_arrivals(inputs.arrivals, inputs.country_codes, inputs.port_codes)
    rows = clean.where(
        (F.col("i94cit_cleaned") == 9999) | (F.col("i94res_cleaned") == 9999) | (F.col("i94port_cleaned") == "xxx")
    ).select("cicid", "i94cit_cleaned", "i94res_cleaned", "i94port_cleaned")
    assert norm(rows.collect()) == norm([(4, 9999, 103, "xxx"), (5, 105, 9999, "CCC")])


def test_fact_ids_unique_and_keys_resolve(star):
    fact = star.fact.collect()
    assert len(fact) == 6
    assert len({r.id for r in fact}) == 6 and all(r.id > 0 for r in fact)
    one = [r for r in fact if r.cicid == 1][0]
    assert one.arrival_date_id == 20160101 and one.departure_date_id == 20160107


@pytest.mark.parametrize(
    "report,role,expected",
    [
        (reports.visitors_by_country, "residence",
         [("BETA", "North", 3), ("ALPHA", "North", 1), ("GAMMA", "South", 1)]),
        (reports.visitors_by_country, "citizenship",
         [("ALPHA", "North", 2), ("BETA", "North", 1), ("GAMMA", "South", 1), ("Misc", "N/A", 1)]),
        (reports.visitors_by_region, "residence", [("North", 4), ("South", 1)]),
        (reports.visitors_by_region_quarter, "residence", [("North", 1, 3), ("North", 2, 1), ("South", 2, 1)]),
        (reports.visitors_by_country_quarter, "residence",
         [("ALPHA", 1, 1), ("BETA", 1, 2), ("BETA", 2, 1), ("GAMMA", 2, 1)]),
        (reports.visitors_by_region_month, "residence",
         [("North", 1, 2), ("North", 2, 1), ("North", 4, 1), ("South", 4, 1)]),
    ],
)
def test_country_reports(star, report, role, expected):
    assert norm(report(star, role=role).collect()) == norm(expected)


def test_state_and_port_reports(star):
    assert norm(reports.visitors_by_state(star).collect()) == norm([("Alder", 1000, 3), ("Birch", 100, 1)])
    assert norm(reports.visitors_by_port(star).collect()) == norm(
        [("Springfield", 1, 3), ("Harbor", 4, 1), ("Springfield", 2, 1)]
    )
    assert norm(reports.state_visitor_share(star).collect()) == norm(
        [("Alder", 3, 75.0, 25.0), ("Birch", 1, 25.0, 100 / 3)]
    )


def test_reports_are_sorted_largest_first(star):
    counts = [r.visitor_count for r in reports.visitors_by_country(star).collect()]
    assert counts == sorted(counts, reverse=True)
    ranked = reports.ranked_countries(star).collect()
    assert [r.position for r in ranked] == [1, 2, 3]
    assert [r.country_name for r in ranked] == ["BETA", "ALPHA", "GAMMA"]


def test_sentinel_row_in_lookup_matches_nothing(spark, inputs):
    from starforge.plans.fact import fact_arrivals
    from starforge.plans.star import build_dimensions

    # A made-up lookup row for the unknown-country sentinel.
    extra = spark.createDataFrame([(6, "None", 9999, "UNKNOWN")], COUNTRY_CODES_DDL)
    with_sentinel = Inputs(inputs.arrivals, inputs.country_codes.unionByName(extra), inputs.port_codes,
                           inputs.city_demographics)
    dims = build_dimensions(spark, with_sentinel)
    cols = ["cicid", "country_of_citizenship_id", "country_of_residence_id", "port_of_entry_id"]
    checked = fact_arrivals(with_sentinel.arrivals, with_sentinel.country_codes, with_sentinel.port_codes, dims, cols)
    unchecked = fact_arrivals(with_sentinel.arrivals, with_sentinel.country_codes, with_sentinel.port_codes,
                              build_dimensions(spark, with_sentinel, check=False), cols)
    assert norm(checked.collect()) == norm(unchecked.collect())
    rows = {r.cicid: r for r in checked.collect()}
    assert rows[5].country_of_residence_id is None
    assert rows[4].country_of_citizenship_id is None
    assert rows[4].port_of_entry_id is None
