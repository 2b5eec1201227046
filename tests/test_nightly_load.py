"""The incremental nightly load equals a literal night-by-night load, and a repeated night changes nothing."""

import datetime as dt
import os
import tempfile

import pytest

import brute_force
from helpers import  rows_of
from dimstore.plans.replay import replay
from dimstore.sources.tables import read_sales_rows

NIGHTS = ["2025-01-05", "2025-01-06", "2025-01-07"]


def test_incoming_files_load_like_landed_nights(spark, data_root):
    from dimstore.plans.nightly_jobs import incoming_landing, incoming_nightly_load
    data_dir = os.path.join(data_root, "sf0.001")
    got = {(r["extract_date"], r["table_name"]): (r["inserted"], r["expired"], r["updated"])
           for r in incoming_nightly_load(spark, data_dir, store_root=tempfile.mkdtemp(prefix="inc-", dir="/tmp"))
           .collect()}
    landed = rows_of(read_sales_rows(spark, data_dir))
    incoming = rows_of(incoming_landing(spark.read.parquet(os.path.join(data_dir, "extract_lines.parquet"))))
    wh = brute_force.replay(landed + incoming)
    first = min(r["extract_date"] for r in incoming)
    theirs = {(n, t): (i, e, u) for n, t, i, e, u in wh.log if n >= first}
    assert {k: v for k, v in got.items() if k[0] in {n for n, _ in theirs}} == theirs
    assert all(v == (0, 0, 0) for k, v in got.items() if k not in theirs)


def test_one_night_onto_all_earlier_ones(spark, data_root, tmp_path):
    from dimstore.plans.nightly_jobs import reload_unchanged_night, warehouse_load
    data_dir = os.path.join(data_root, "sf0.001")
    rows = rows_of(read_sales_rows(spark, data_dir))
    wh = brute_force.replay(rows)
    got = {r.table_name: (r.row_count, r.current_count) for r in warehouse_load(spark, data_dir, store_root=str(tmp_path / "a")).collect()}
    expected = {t: (len(own), sum(r["is_current"] for r in own)) for t, own in wh.dims.items()}
    assert got == expected | {"date": (1826, None), "fact_sales": (len(wh.fact), None)}
    landed = {(r["source_file"], r["line_no"]) for r in rows if r["extract_date"] == dt.date(2025, 3, 31)}
    assert set(map(tuple, spark.read.parquet(str(tmp_path / "a" / "landing")).select("source_file", "line_no").collect())) == landed
    again = {r.table_name: r[1:] for r in reload_unchanged_night(spark, data_dir, store_root=str(tmp_path / "b")).collect()}
    assert again == {t: (n, n, 0) for t, (n, _) in got.items()}
