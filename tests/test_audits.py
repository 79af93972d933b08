"""Audits and trends on small made-up rows that the tables don't hold."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comanda.functions.calendar import parse_date_as

HTTP = "EEE, dd MMM yyyy HH:mm:ss GMT"


def line(check="1", company="U", day=dt.date(2025, 3, 3), text=None, category="Tche", qty=1.0, net=10.0, service=None):
    return check, company, day and day.year, day and day.month, day and day.day, text, category, qty, net, service


def test_the_first_format_that_fits_wins(spark):
    rows = spark.createDataFrame([("03/04/2024",)], "t string")
    for formats, month in ((["MM/dd/yyyy", "dd/MM/yyyy"], 3), (["dd/MM/yyyy", "MM/dd/yyyy"], 4), (["dd.MM.yyyy", "dd/MM/yyyy"], 4)):
        assert rows.select(F.month(parse_date_as("t", formats)["date"])).first()[0] == month


    with pytest.raises(ValueError, match="yyyy-MM"):
        parse_date_as("t", ["yyyy-MM"])
