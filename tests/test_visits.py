"""Visits over time and compared deliveries, against results worked out by hand on made-up rows."""

import datetime

from pyspark.sql import functions as F

from helpers import norm
from starforge.plans.deliveries import compare_deliveries
from starforge.plans.inputs import ARRIVALS_DDL
from starforge.plans.visits import repeat_visit_intervals, visitors_present_by_day

DAY = datetime.date(1960, 1, 1)


def test_intervals_count_days_once(spark):
    rows = [(7.0, 10.0, 1.0), (7.0, 10.0, 1.0), (7.0, 13.0, 1.0), (7.0, 13.0, 2.0), (7.0, 20.0, 1.0), (8.0, 5.0, 1.0), (None, 6.0, 1.0)]
    valid = spark.createDataFrame(rows, "admnum double, arrdate double, i94res double")
    countries = spark.createDataFrame([(1, "A"), (2, "B")], "country_code int, country_name string")
    got = repeat_visit_intervals(valid, countries).collect()
    assert norm(got) == norm([("A", 3, 1, 0.5), ("A", 7, 1, 1.0), ("B", 3, 1, 1.0)])


def test_visitors_are_present_from_arrival_to_departure(spark):
    rows = [("NY", 1.0, 3.0), ("NY", 3.0, 3.0), ("NY", 5.0, 4.0), ("ZZ", 2.0, 2.0), (None, 1.0, 9.0)]
    valid = spark.createDataFrame(rows, "i94addr string, arrdate double, depdate double")
    states = spark.createDataFrame([("NY",), ("CA",)], "state_code string")
    got = visitors_present_by_day(valid, states).collect()
    expected = [("NY", DAY + datetime.timedelta(days=d), n) for d, n in [(1, 1), (2, 1), (3, 2)]]
    assert norm(got) == norm(expected)


def test_resent_records_are_new_changed_or_repeated(spark):
    def records(*rows):
        frame = spark.createDataFrame(rows, "cicid double, gender string, depdate double")
        names = [f.split("`")[1] for f in ARRIVALS_DDL.split(", ")]
        kinds = {f.split("`")[1]: f.split("` ")[1] for f in ARRIVALS_DDL.split(", ")}
        return frame.select(*[F.col(c) if c in frame.columns else F.lit(None).cast(kinds[c]).alias(c) for c in names])

    nan = float("nan")
    held = records((1.0, "M", nan), (1.0, "F", 5.0), (2.0, None, -0.0))
    resent = records((1.0, "M", nan), (1.0, "M", nan), (1.0, "M", 5.0), (1.0, "X", None), (2.0, "", 0.0), (3.0, "M", 1.0))
    got = compare_deliveries(held, resent).select("cicid", "change", "changed_columns").collect()
    assert norm(got) == norm([
        (1.0, "repeated", None), (1.0, "repeated", None), (1.0, "changed", ""), (1.0, "changed", "depdate,gender"),
        (2.0, "changed", "gender"), (3.0, "new", None),
    ])
