"""A warehouse that starts empty: first night, a reload of it, and the numbers that the load reports."""

from dimstore.functions.cleaning import parse_whole_number


def test_whole_numbers_are_rounded_once(spark):
    cases = {"2.4999999": 2, "0.49999999": 0, "2.5": 3, "-2.5": -3, "-0.4": 0, ".5": None, "7": 7, "abc": None, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", parse_whole_number("t").alias("n")).collect()
    assert {r.t: r.n for r in rows} == cases
