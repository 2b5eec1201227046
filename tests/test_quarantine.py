"""Rejected lines wait by night, and load once the member they lacked exists."""

import os

import pytest
from pyspark.sql import functions as F

import brute_force
from helpers import rows_of
from dimstore.plans.quarantine import fact_rejection_quarantine, read_quarantine, rejected_sales_retry, replace_nights
from dimstore.schema import LANDED_TEXT_COLUMNS
from dimstore.sources.tables import read_sales_rows

LACKS = ("no_customer", "no_product", "no_city", "no_ship_mode")


@pytest.fixture(scope="module")
def landed(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    return data_dir, rows_of(read_sales_rows(spark, data_dir))


def _retried(wh):
    """What a literal second try of every rejected line gives."""
    loaded = {}
    for night, row_id, _ in wh.fact_history:
        loaded[row_id] = max(night, loaded.get(row_id, night))
    best = {}
    for line, reason in wh.rejected_lines:
        t = brute_force.typed(line)
        city = wh.current("city", "postal_code", t["postal_code"]) if t["postal_code"] else None
        found = reason in LACKS and city and t["city"] is not None and city["city_name"] == t["city"] and all(
            t[c] and wh.current(table, c, t[c])
            for table, c in (("customer", "customer_id"), ("product", "product_id"), ("ship_mode", "ship_mode")))
        if found and all(brute_force.CAL_START <= t[d] <= brute_force.CAL_END for d in ("order_date", "ship_date")):
            own = (line["extract_date"], line["source_file"], line["line_no"], reason, t["sales"])
            best[t["row_id"]] = max(best.get(t["row_id"], own), own)
    return {(row_id, *b[:4], "replaced" if row_id in loaded else "added", b[4])
            for row_id, b in best.items() if row_id not in loaded or loaded[row_id] < b[0]}


def test_a_night_loaded_again_replaces_its_own_lines_only(spark, landed, tmp_path):
    data_dir, rows = landed
    path = str(tmp_path / "quarantine")
    kept = fact_rejection_quarantine(spark, data_dir, path)
    everything = kept.collect()
    text = {}
    for r in rows:
        text.setdefault((r["extract_date"], r["source_file"], r["line_no"]), []).append(tuple(r[c] for c in LANDED_TEXT_COLUMNS))
    assert all(tuple(r[c] for c in LANDED_TEXT_COLUMNS) in text[r.extract_date, r.source_file, r.line_no] for r in everything)
    assert len(everything) == len(brute_force.replay(rows).rejected)
    first, second = sorted({r.extract_date for r in everything})[:2]
    again = spark.createDataFrame([r for r in everything if r.extract_date == first][:1], kept.schema)
    replace_nights(again, [first, second], path)
    left = read_quarantine(spark, path)
    assert left.where(F.col("extract_date") == F.lit(first)).count() == 1
    assert left.count() == 1 + sum(r.extract_date not in (first, second) for r in everything)
