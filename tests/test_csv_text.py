"""Parsing incoming CSV lines into records, with every malformed shape."""

import random

import pytest
from pyspark.sql import functions as F

from csv_reference import parse_records
from dimstore.schema import LANDED_TEXT_COLUMNS
from dimstore.sources.csv_text import accepted_records, csv_bad_records, csv_ingest, parse_lines

HEADER = ",".join(["h%d" % i for i in range(21)])


def rec(*vals):
    return ",".join(vals)


def twenty_one(first="1", last="9"):
    return [first] + ["x"] * 19 + [last]


def parse(lines):
    return list(parse_records(list(enumerate(lines, start=1))))


def test_plain_records_and_nulls():
    out = parse([HEADER, rec(*twenty_one()), rec("", '""', *["y"] * 19)])
    assert out[0] == (2, None, None, twenty_one())
    assert out[1][3][0] is None and out[1][3][1] == ""


def test_quoted_commas_doubled_quotes_and_line_breaks():
    vals = twenty_one()
    line = rec(*vals[:16]) + ',"Chair, 14"" seat' + "\n"
    lines = [HEADER, line.rstrip("\n"), 'more"' + "," + rec(*vals[17:])]
    out = parse(lines)
    assert len(out) == 1
    line_no, problem, _, values = out[0]
    assert line_no == 2 and problem is None
    assert values[16] == 'Chair, 14" seat\nmore'


def test_bom_carriage_returns_and_blank_lines():
    out = parse(["﻿" + HEADER + "\r", rec(*twenty_one()) + "\r", "", rec(*twenty_one(last="5")) + "\r"])
    assert [o[0] for o in out] == [2, 4]
    assert out[0][3][20] == "9"
    assert out[1][3][20] == "5"


def test_quote_inside_unquoted_field_is_literal():
    vals = twenty_one()
    vals[3] = 'ab"c'
    out = parse([HEADER, rec(*vals)])
    assert out[0][1] is None and out[0][3][3] == 'ab"c'


def test_field_count_bad_quote_and_open_quote():
    short = rec(*["a"] * 20)
    long = rec(*["a"] * 22)
    bad = '"abc"x,' + rec(*["a"] * 20)
    opened = '"never closed,' + rec(*["a"] * 20)
    out = parse([HEADER, short, long, bad, rec(*twenty_one()), opened, "tail"])
    assert out[0] == (2, "field_count", 20, None)
    assert out[1] == (3, "field_count", 22, None)
    assert out[2] == (4, "bad_quote", None, None)
    assert out[3][1] is None
    assert out[4] == (6, "open_quote", None, None)


def test_record_with_a_bad_quote_ends_at_the_next_unquoted_line_break():
    # deliberately corrupted: text after the first closing quote, then a quoted line break
    out = parse([HEADER, '"abc"x,"first', 'second",' + rec(*["a"] * 19), rec(*twenty_one())])
    assert [o[:3] for o in out] == [(2, "bad_quote", None), (4, None, None)]


def test_header_only_and_repeated_header():
    assert parse([HEADER]) == []
    out = parse([HEADER, HEADER, rec(*twenty_one())])
    assert out[0][0] == 2 and out[0][3][0] == "h0"


def test_rejected_file_lands_nothing(spark):
    good = [(f"good.csv", i, t) for i, t in enumerate([HEADER, rec(*twenty_one())], start=1)]
    bad = [(f"bad.csv", i, t) for i, t in enumerate([HEADER, rec(*twenty_one()), rec("a", "b")], start=1)]
    lines = spark.createDataFrame(good + bad, "file_name string, line_no long, line string")
    acc = accepted_records(parse_lines(lines)).collect()
    assert [(r["file_name"], r["line_no"]) for r in acc] == [("good.csv", 2)]


# Made up: pieces of lines with quotes in every position, most of them corrupted on purpose.
PIECES = ['"', '""', ",", "a", "b c", ',"', '",', '","', 'x"y', "é", ",,", " "]


def _random_file(draw):
    lines = [HEADER]
    for _ in range(draw.randint(0, 14)):
        kind = draw.random()
        if kind < 0.5:  # a good record, now and then over several lines
            values = [draw.choice(["", '""', "v", '"q,""r"', '"two\nlines"', '"\n\n"']) if draw.random() < 0.2 else "x" for _ in range(21)]
            lines += ",".join(values).split("\n")
        elif kind < 0.6:
            lines.append("")
        else:
            lines.append("".join(draw.choice(PIECES) for _ in range(draw.randint(1, 8))))
    return [line + draw.choice(["", "", "\r"]) for line in lines]


@pytest.mark.parametrize("block_lines", [1, 3, 100_000])
def test_blocks_of_a_file_parse_like_the_whole(spark, block_lines):
    draw = random.Random(block_lines)
    files = {f"f{i}": _random_file(draw) for i in range(400)}
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(lines, start=1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(5)
    found = {}
    for r in parse_lines(lines, block_lines).collect():
        values = [r[c] for c in LANDED_TEXT_COLUMNS]
        found.setdefault(r.file_name, []).append((r.line_no, r.problem, r.fields, None if r.problem else values))
    for name, own in files.items():
        assert sorted(found.get(name, []), key=lambda r: r[0]) == list(parse_records(list(enumerate(own, start=1)))), own


def test_incoming_files_are_landed_and_rejected_ones_reported(spark, data_root, tmp_path):
    small_dir = f"{data_root}/sf0.01"
    landed = csv_ingest(spark, small_dir, str(tmp_path / "incoming"))
    files = {}
    for r in spark.read.parquet(f"{small_dir}/extract_lines.parquet").collect():
        files.setdefault(r.file_name, []).append((r.line_no, r.line))
    good, first_bad, bad = set(), {}, set()
    for name, lines in files.items():
        records = list(parse_records(lines))
        problems = [(name, *r[:3]) for r in records if r[1]]
        bad.update(problems)
        if problems:
            first_bad[name] = problems[0][1:3]
        else:
            good.update((name, r[0], *r[3]) for r in records)
    assert bad and set(map(tuple, landed.collect())) == good
    assert set(map(tuple, csv_bad_records(spark, small_dir).collect())) == bad
    rejected = spark.read.parquet(str(tmp_path / "incoming" / "rejected_files"))
    assert {r.file_name: (r.first_bad_line, r.problem) for r in rejected.collect()} == first_bad
    assert landed.where(F.col("profit").endswith("\r")).count() == 0


def test_records_are_not_dealt_out_by_file(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        columns = [f"'x' AS {c}" for c in LANDED_TEXT_COLUMNS]
        parsed = spark.range(8).selectExpr("IF(id < 6, 'a', 'b') AS file_name", "id AS line_no", "IF(id = 7, 'bad_quote', NULL) AS problem", *columns)
        accepted = accepted_records(parsed)
        assert "SortMergeJoin" not in accepted._jdf.queryExecution().executedPlan().toString()
        assert {r["line_no"] for r in accepted.collect()} == set(range(6))
    finally:
        spark.conf.set(threshold, before)
