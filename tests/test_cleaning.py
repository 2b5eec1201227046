"""Typing of landed text: dates and numbers must match exactly, after trimming spaces only."""

import datetime as dt

from pyspark.sql import functions as F

from dimstore.functions.cleaning import parse_mdy_date, parse_number, parse_whole_number


def test_dates(spark):
    cases = [("1/3/2022", dt.date(2022, 1, 3)), ("01/03/2022", dt.date(2022, 1, 3)), (" 2/29/2024 ", dt.date(2024, 2, 29)),
             ("2/30/2024", None), ("13/1/2023", None), ("2024-01-02", None), ("1/3/22", None),
             ("1/3/2022\t", None), ("1/3/2022\r", None), ("1/3/2022\n", None), ("", None), (None, None)]
    df = spark.createDataFrame(cases, "s string, want date")
    got = df.select(parse_mdy_date("s").alias("d"), "want").collect()
    assert all(r["d"] == r["want"] for r in got), got


def test_numbers(spark):
    cases = [("12.50", 12.5, 13), ("-2.5", -2.5, -3), ("2.5", 2.5, 3), ("3.0", 3.0, 3), (" 7 ", 7.0, 7),
             ("1,204.50", None, None), ("abc", None, None), ("N/A", None, None), ("-", None, None), ("", None, None),
             ("3.", None, None), (".5", None, None), ("4\r", None, None), ("4\n", None, None), (None, None, None)]
    df = spark.createDataFrame(cases, "s string, num double, whole long")
    got = df.select(parse_number("s").alias("n"), parse_whole_number("s").alias("w"), "num", "whole").collect()
    assert all(r["n"] == r["num"] and r["w"] == r["whole"] for r in got), got
