"""The per-item rules on single values: the acceptance cases for lead time,
on time, in full, OTIF and delivery status."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fulfilment.functions import rules

D = dt.date


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


DATES = T.StructType([T.StructField("planned", T.DateType()), T.StructField("actual", T.DateType())])
TIMES = T.StructType([T.StructField("planned", T.TimestampNTZType()), T.StructField("actual", T.TimestampNTZType())])


@pytest.mark.parametrize(
    "planned, actual, expected",
    [
        (D(2025, 1, 6), D(2025, 1, 6), True),
        (D(2025, 1, 6), D(2025, 1, 1), True),
        (D(2025, 1, 6), D(2025, 1, 7), True),
        (D(2025, 1, 6), D(2025, 1, 8), False),
        (None, D(2025, 1, 8), None),
        (D(2025, 1, 6), None, None),
    ],
)
def test_on_time_on_dates(spark, planned, actual, expected):
    assert one(spark, rules.is_on_time("planned", "actual"), DATES, (planned, actual)) is expected


@pytest.mark.parametrize(
    "hours_late, expected",
    [(22, True), (24, True), (25, False), (48, False)],
)
def test_on_time_with_times_of_day(spark, hours_late, expected):
    planned = dt.datetime(2025, 3, 1, 8, 0)
    actual = planned + dt.timedelta(hours=hours_late)
    assert one(spark, rules.is_on_time("planned", "actual"), TIMES, (planned, actual)) is expected


def test_on_time_ignores_daylight_saving(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        # the 25-hour day at the end of summer time
        assert one(spark, rules.is_on_time("planned", "actual"), DATES, (D(2025, 10, 26), D(2025, 10, 27))) is True
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


QTY = T.StructType([T.StructField("ordered", T.IntegerType()), T.StructField("delivered", T.IntegerType())])


@pytest.mark.parametrize(
    "ordered, delivered, expected",
    [(100, 100, True), (100, 60, False), (100, 110, True), (100, None, None), (None, 5, None), (0, 0, True)],
)
def test_in_full(spark, ordered, delivered, expected):
    assert one(spark, rules.is_in_full("ordered", "delivered"), QTY, (ordered, delivered)) is expected


FLAGS = T.StructType([T.StructField("a", T.BooleanType()), T.StructField("b", T.BooleanType())])


@pytest.mark.parametrize(
    "a, b, expected",
    [(True, True, True), (True, False, False), (False, None, False), (None, True, None), (None, None, None)],
)
def test_otif_is_three_valued_and(spark, a, b, expected):
    assert one(spark, rules.is_otif("a", "b"), FLAGS, (a, b)) is expected


ORDERED = T.StructType([T.StructField("ordered", T.DateType()), T.StructField("actual", T.DateType())])


@pytest.mark.parametrize(
    "ordered, actual, expected",
    [(D(2025, 1, 1), D(2025, 1, 6), 5), (D(2025, 1, 6), D(2025, 1, 1), -5), (D(2025, 1, 1), None, None)],
)
def test_lead_time_days(spark, ordered, actual, expected):
    assert one(spark, rules.lead_time_days("ordered", "actual"), ORDERED, (ordered, actual)) == expected


STATUS = T.StructType([T.StructField("h", T.BooleanType()), T.StructField("actual", T.DateType())])


@pytest.mark.parametrize(
    "has_header, actual, expected",
    [(True, D(2025, 1, 1), "delivered"), (True, None, "in_transit"), (False, None, "unknown"), (None, None, "unknown")],
)
def test_delivery_status(spark, has_header, actual, expected):
    assert one(spark, rules.delivery_status("h", "actual"), STATUS, (has_header, actual)) == expected


def test_rates_are_null_without_denominator(spark):
    row = spark.range(1).select(
        rules.pct(F.lit(3), F.lit(4)).alias("p"), rules.pct(F.lit(0), F.lit(0)).alias("z"),
        rules.ratio(F.lit(1), F.lit(8)).alias("r"),
    ).first()
    assert (row.p, row.z, row.r) == (75.0, None, 0.125)
