"""Scalar functions: formats, parsers, calendar helpers."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from comanda.functions import (
    attainment_band, day_block, fmt_brl, fmt_count_dash, fmt_int_br, fmt_money_us, fmt_pct,
    fmt_pct_whole, month_name, parse_date, parse_money, parse_pct, weekday_name,
)
from comanda.functions.calendar import calendar_date

NBSP = "\u00a0"
VECTORS = [
    (0.0, "0", "-", f"R${NBSP}0,00", "R$ 0.00", "0.00%", "0%", "red"),
    (0.125, "0", "0", f"R${NBSP}0,12", "R$ 0.12", "0.12%", "0%", "red"),
    (94.5, "94", "94", f"R${NBSP}94,50", "R$ 94.50", "94.50%", "94%", "red"),
    (94.6, "95", "94", f"R${NBSP}94,60", "R$ 94.60", "94.60%", "95%", "orange"),
    (99.5, "100", "99", f"R${NBSP}99,50", "R$ 99.50", "99.50%", "100%", "green"),
    (1234567.891, "1.234.568", "1.234.567", f"R${NBSP}1.234.567,89", "R$ 1,234,567.89", "1234567.89%",
     "1234568%", "green"),
    (-1234.9, "-1.235", "-1.234", f"-R${NBSP}1.234,90", "R$ -1,234.90", "-1234.90%", "-1235%", "red"),
]


@pytest.fixture(scope="module")
def formatted(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS] + [(None,)], "x double")
    out = df.select("x", fmt_int_br("x").alias("int_br"), fmt_count_dash("x").alias("count"),
                    fmt_brl("x").alias("brl"), fmt_money_us("x").alias("us"), fmt_pct("x").alias("pct"),
                    fmt_pct_whole("x").alias("whole"), attainment_band("x").alias("band"),
                    fmt_brl("x", dash=True).alias("brl_dash"))
    return {r["x"]: r for r in out.collect()}


@pytest.mark.parametrize("vector", VECTORS, ids=[str(v[0]) for v in VECTORS])
def test_format_vectors(formatted, vector):
    r = formatted[vector[0]]
    assert (r["int_br"], r["count"], r["brl"], r["us"], r["pct"], r["whole"], r["band"]) == vector[1:]


def test_nulls(formatted):
    r = formatted[None]
    assert (r["int_br"], r["count"], r["brl"], r["us"], r["pct"], r["whole"], r["band"]) == \
        ("0", "-", None, None, None, "-", None)
    assert r["brl_dash"] == "-" and formatted[0.0]["brl_dash"] == "-"


def test_parse_money_inverts_us_format(spark):
    df = spark.createDataFrame([("R$ 1,234.50",), ("R$ -12.00",), ("R$ 1.234,50",), ("junk",)], "t string")
    got = [r[0] for r in df.select(parse_money("t")).collect()]
    # The Brazilian form is not understood: its thousands point reads as a decimal point.
    assert [None if g is None else float(g) for g in got] == [1234.5, -12.0, 1.23, None]


def test_parse_pct(spark):
    df = spark.createDataFrame([("95%",), ("95,5%",), ("95",), ("abc%",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_pct("t")).collect()] == [95.0, 95.5, None, None, None]


def test_calendar(spark):
    df = spark.createDataFrame(
        [(1, "2024-03-04"), (12, "2024-03-05 19:42:11"), (13, "05/03/2024"), (None, "2024-02-30"),
         (0, "Tue, 05 Mar 2024 00:00:00 GMT"), (3, None)], "m int, t string")
    got = df.select(month_name("m"), parse_date("t"), weekday_name(parse_date("t"))).collect()
    assert [r[0] for r in got] == ["Janeiro", "Dezembro", None, None, None, "Março"]
    assert [r[1] for r in got] == [dt.date(2024, 3, 4), dt.date(2024, 3, 5), None, None, None, None]
    assert [r[2] for r in got] == ["Segunda-feira", "Terça-feira", None, None, None, None]


def test_three_numbers_form_a_date_or_null(spark):
    def expected(*numbers):
        try:
            return dt.date(*numbers)
        except (TypeError, ValueError, OverflowError):
            return None

    ends = (None, -2 ** 31, -1, 0, 2 ** 31 - 1)
    cases = list(itertools.product((*ends, 1, 1582, 1900, 2000, 2023, 2024, 9999, 10000), (*ends, 1, 2, 4, 10, 12, 13), (*ends, 1, 10, 28, 29, 30, 31, 32)))
    found = spark.createDataFrame(cases, "year int, month int, day int").select("*", calendar_date().alias("date"))
    assert [tuple(r) for r in found.collect()] == [(*case, expected(*case)) for case in cases]
    assert "format_string" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_day_blocks(spark):
    df = spark.createDataFrame([(d,) for d in (1, 8, 9, 15, 16, 23, 24, 31, 0, 32, None)], "d int")
    assert [r[0] for r in df.select(day_block("d")).collect()] == [
        "1 a 8", "1 a 8", "9 a 15", "9 a 15", "16 a 23", "16 a 23", "24 a 31", "24 a 31",
        "Outro", "Outro", "Outro"]


def test_rounding_is_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.4,)], "x double")
    assert [r[0] for r in df.select(fmt_int_br("x")).collect()] == ["0", "2", "2", "0"]
    assert [r[0] for r in df.select(fmt_pct_whole(F.col("x"))).collect()] == ["0%", "2%", "2%", "0%"]
