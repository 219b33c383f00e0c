import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from salesmart.functions.amounts import discount_amount, gross_amount
from salesmart.functions.calendar import calendar_attributes
from salesmart.functions.labels import PRODUCT_LINE_NAMES, decode, full_name
from salesmart.functions.parsing import parse_flag, parse_int, parse_money, parse_timestamp
from salesmart.sources.records import PERSON_FIELDS, split_record


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_timestamps(spark):
    got = _one_col(spark, ["2024-01-02 03:04:05.123", "2024-01-02 03:04:05", "2024-01-02", "2024-02-30",
                           "02/01/2024", None, "2024-01-02T03:04:05"], parse_timestamp)
    assert got[0] == dt.datetime(2024, 1, 2, 3, 4, 5, 123000)
    assert got[1] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got[2] == dt.datetime(2024, 1, 2)
    assert got[3:] == [None, None, None, None]


def test_integers(spark):
    assert _one_col(spark, [" 7 ", "", "1.5", None, "-3", "+4", "x"], parse_int) == [7, None, None, None, -3, 4, None]


def test_money(spark):
    got = _one_col(spark, [".00", "1.00005", "abc", "n/a", "12,50", "", "4.1831", "-2.5"], parse_money)
    assert got == [Decimal("0.0000"), Decimal("1.0001"), None, None, None, None, Decimal("4.1831"), Decimal("-2.5000")]


def test_flags(spark):
    got = _one_col(spark, ["1", "FALSE", "True", "yes", "true", "0", "false", "TRUE", None, "no"], parse_flag)
    assert got == [True, False, None, None, True, False, False, True, None, None]


def test_decode_is_exact(spark):
    got = _one_col(spark, ["R", "R ", "r", "M", None], lambda c: decode(c, PRODUCT_LINE_NAMES))
    assert got == ["Road", None, None, "Mountain", None]


def test_full_name(spark):
    df = spark.createDataFrame([("Ann", None, "Lee"), ("Ann", "", "Lee"), (None, None, None)], "a string, b string, c string")
    got = [r[0] for r in df.select(full_name(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["Ann Lee", "Ann  Lee", ""]


def test_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 29),), (dt.date(2024, 12, 30),), (dt.date(2024, 2, 29),)], "d date")
    rows = df.select(*calendar_attributes(F.col("d"))).collect()
    assert rows[0]["day_of_week_number"] == 1 and rows[0]["is_weekend"] and rows[0]["day_of_week_name"] == "Sunday"
    assert rows[1]["week_of_year"] == 1 and rows[1]["year_number"] == 2024
    assert rows[2]["is_month_end"] and rows[2]["date_key"] == 20240229 and rows[2]["month_name"] == "February"


def test_discount_rounds_twice(spark):
    df = spark.createDataFrame([(1, Decimal("0.4995"), Decimal("0.0001"))], "q int, p decimal(19,4), r decimal(19,4)")
    gross = gross_amount(F.col("q"), F.col("p"))
    row = df.select(gross.alias("g"), discount_amount(gross, F.col("r")).alias("d")).collect()[0]
    assert row["g"] == Decimal("0.4995") and row["d"] == Decimal("0.0001")


def test_split_record(spark):
    names = ("a", "b", "c")
    df = spark.createDataFrame([("1+|+|x&|",), ("1+|a&|",), ("1+|a+|b+|c&|",), ("1+|a+|b",)], "value string")
    rows = [tuple(r) for r in df.select(*split_record(F.col("value"), names)).collect()]
    assert rows == [("1", "", "x"), ("1", "a", None), ("1", "a", "b"), ("1", "a", "b")]
    assert len(PERSON_FIELDS) == 13
