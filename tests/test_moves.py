"""How much of a landed line travels between tasks, and what comes of lines that repeat or lack their keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dimstore.operators.lookup import with_place_keys
from dimstore.operators.staging import stage_sales, with_text_hash
from dimstore.plans.nightly_jobs import _differences
from dimstore.plans.quarantine import possibly_among
from dimstore.plans.replay import NIGHT, STAGED_COLUMNS, fact_log, resolved_lines
from dimstore.plans.warehouse_jobs import build
from dimstore.reports import sales
from dimstore.schema import LANDED_TEXT_COLUMNS
from helpers import moved_columns

FIRST, SECOND = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def landed(spark, *lines):
    """Landed lines from (night, line_no, changed text columns)."""
    text = dict.fromkeys(LANDED_TEXT_COLUMNS, "x") | {
        "row_id": "1", "order_date": "1/1/2025", "ship_date": "1/2/2025", "customer_id": "C", "product_id": "P", "postal_code": "1",
        "city": "Town", "ship_mode": "Air", "sales": "10.0", "quantity": "2", "discount": "0.5", "profit": "1.0"}
    rows = [(*(text | changes).values(), night, "a.csv", line_no) for night, line_no, changes in lines]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LANDED_TEXT_COLUMNS) + f", {NIGHT} date, source_file string, line_no long")


def resolved(spark, *lines):
    nights = lambda key, *more: spark.createDataFrame([(*key, n, 7, *more) for n in (FIRST, SECOND)], None)
    by_night = {"customer": nights("C").toDF("customer_id", NIGHT, "customer_key"), "product": nights("P").toDF("product_id", NIGHT, "product_key"),
                "city": nights("1", "Town").toDF("postal_code", NIGHT, "city_key", "city_name"),
                "ship_mode": nights(["Air"]).toDF("ship_mode", NIGHT, "ship_mode_key")}
    return resolved_lines(stage_sales(with_text_hash(landed(spark, *lines))).select(*STAGED_COLUMNS), by_night)


def test_a_line_moves_whole_only_once_until_it_is_in_the_fact(spark, no_broadcast):
    whole = [c for c in moved_columns(fact_log(resolved(spark, (FIRST, 2, {})))) if c & {"order_id", "_rest"}]
    assert len(whole) == 1


def test_lines_enter_once_and_each_keeps_its_own_reason(spark):
    lines = resolved(spark, (FIRST, 2, {}), (FIRST, 3, {}), (FIRST, 3, {}), (FIRST, 4, {"product_id": None}), (SECOND, 2, {"customer_id": "D"}),
                     (SECOND, 1, {"sales": "12.0"}), (SECOND, 3, {"row_id": None}), (SECOND, 4, {"row_id": None})).collect()
    assert sorted((str(r[NIGHT]), r["line_no"], r["reason"]) for r in lines if r["reason"]) == [
        ("2025-01-01", 4, "no_product"), ("2025-01-02", 2, "no_customer"), ("2025-01-02", 3, "null_row_id"), ("2025-01-02", 4, "null_row_id")]
    entered = sorted((r[NIGHT], r["line_no"], r["is_new"], r["replaced_on"], r["revenue"], r["discount_amount"]) for r in lines if r["entered"])
    assert entered == [(FIRST, 3, True, SECOND, 10.0, 5.0), (SECOND, 1, False, None, 12.0, 6.0)]


def test_keys_travel_in_place_of_the_text_they_were_found_by(spark):
    lines = [(FIRST, 2, {}), (FIRST, 3, {"row_id": "2", "city": "Village"}), (FIRST, 4, {"row_id": "3", "ship_mode": None, "postal_code": "9"})]
    city = spark.createDataFrame([("1", FIRST, 7, "Town")], f"postal_code string, {NIGHT} date, city_key long, city_name string")
    ship_mode = spark.createDataFrame([("Air", FIRST, 8)], f"ship_mode string, {NIGHT} date, ship_mode_key long")
    place = ["line_no", "postal_code", "city", "city_key", "ship_mode", "ship_mode_key"]
    travelling = with_place_keys(stage_sales(landed(spark, *lines)), city, ship_mode).select(*place)
    assert sorted(map(tuple, travelling.collect())) == [(2, None, None, 7, None, 8), (3, "1", "Village", None, None, 8), (4, "9", "Town", None, None, None)]
    arrived = resolved(spark, *lines).select("line_no", "postal_code", "city", "ship_mode")
    assert sorted(map(tuple, arrived.collect())) == [(2, "1", "Town", "Air"), (3, "1", "Village", "Air"), (4, "9", "Town", None)]


def test_lines_are_told_from_wanted_ones_where_they_are(spark, no_broadcast):
    lines = spark.range(-5000, 5000).select(F.col("id").alias("hash"), F.lit("whole text").alias("text"))
    wanted = lines.where("hash % 50 = 0 OR hash IN (-1, 1, 4095)").select("hash")
    left = possibly_among(lines, wanted, "hash", bits=1 << 16)
    assert sorted(left.collect()) == sorted(lines.join(wanted, "hash").select("hash", "text").collect())
    assert not any("text" in columns for columns in moved_columns(left))


def test_differences_count_repeated_and_missing_rows_moving_only_digests(spark):
    before = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("", 2)], "name string, n int")
    after = spark.createDataFrame([("a", 1), ("b", None), (None, 2)], "name string, n int")
    found = _differences(before, after)
    assert tuple(found.first()) == (4, 3, 3)
    assert not any("name" in columns for columns in moved_columns(found))


def test_facts_are_summed_before_they_move_to_their_products(spark, no_broadcast, small_dir):
    moved = moved_columns(sales.sales_by_category_quarter(spark, small_dir))
    assert any("product_key" in columns for columns in moved) and not any("order_date_key" in columns for columns in moved)


def test_facts_move_to_customers_and_products_without_other_names(spark, no_broadcast, small_dir, monkeypatch):
    growing = {"customer_id", "product_id"}
    monkeypatch.setattr(sales, "broadcast_if_small", lambda df, **_: df if growing & set(df.columns) else F.broadcast(df))
    moved = [columns for columns in moved_columns(sales.flat_facts(build(spark, small_dir))) if "order_id" in columns]
    assert len(moved) == 2
    assert not any({"city_name", "country_name", "segment_name", "category_name", "revenue"} & columns for columns in moved)
