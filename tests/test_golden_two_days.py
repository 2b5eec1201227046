"""A hand-worked two-night load, from CSV text to the fact (the rows are made up for the test)."""

import datetime as dt

from pyspark.sql import functions as F

from csv_reference import parse_records
from dimstore.plans.replay import replay
from dimstore.schema import LANDED_TEXT_COLUMNS

HEADER = ",".join(LANDED_TEXT_COLUMNS)
DAY1 = [
    HEADER,
    '1,O-1,1/3/2022,1/7/2022,Standard,C-1, Ada Park ,Consumer,Freedonia,Alton,Oakshire,01001,East,P-1,Furniture,Chairs,"Chair, 14"" seat",200.00,2,0.25,30.00',
    '2,O-1,01/03/2022,01/07/2022,Standard,C-1,Ada Park,Consumer,Freedonia,Alton,Oakshire,01001,East,P-2,Technology,Phones,Desk phone,80.00,1,0,-5.50',
    '3,O-2,2/29/2024,3/1/2024,Express,C-2,Bo Reyes,Corporate,Freedonia,Brill,Elmshire,02002,West,P-2,Technology,Phones,Desk phone,160.00,2,0.5,12.00',
    '4,O-3,12/30/2021,1/2/2022,Express,C-2,Bo Reyes,Corporate,Freedonia,Brill,Elmshire,02002,West,P-1,Furniture,Chairs,"Chair, 14"" seat",100.00,1,0,10.00',
]
DAY2 = [
    HEADER,
    '2,O-1,1/3/2022,1/7/2022,Standard,C-1,Ada Park,Corporate,Freedonia,Alton,Oakshire,01001,West,P-2,Technology,Phones,Desk phone II,90.00,1,0,4.50',
    '5,O-4,3/1/2024,3/2/2024,Standard,C-3,Cy Okoro,Home Office,Freedonia,Alton,Oakshire,01001,West,P-1,Furniture,Chairs,"Chair, 14"" seat",400.00,4,0.125,55.00',
]
D1, D2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
OPEN = dt.date(9999, 12, 31)


def _landing(spark):
    rows = []
    for night, lines, name in ((D1, DAY1, "day1.csv"), (D2, DAY2, "day2.csv")):
        for line_no, problem, _, values in parse_records(list(enumerate(lines, start=1))):
            assert problem is None
            rows.append((*values, night, name, line_no))
    schema = ", ".join(f"{c} string" for c in LANDED_TEXT_COLUMNS) + ", extract_date date, source_file string, line_no long"
    return spark.createDataFrame(rows, schema)


def test_golden_two_day_load(spark):
    rp = replay(_landing(spark))
    dims = {t: [r.asDict() for r in d.collect()] for t, d in rp.dims.items()}
    ident = {t: {r[f"{t}_key"]: r for r in rows} for t, rows in dims.items()}

    def versions(table, bk):
        return sorted((r[bk], r["eff_start_date"], r["eff_end_date"], r["is_current"]) for r in dims[table])

    assert versions("country", "country_name") == [("Freedonia", D1, OPEN, True)]
    assert versions("state", "state_name") == [
        ("Elmshire", D1, OPEN, True), ("Oakshire", D1, D2, False), ("Oakshire", D2, OPEN, True)]
    assert versions("city", "postal_code") == [
        ("01001", D1, D2, False), ("01001", D2, OPEN, True), ("02002", D1, OPEN, True)]
    assert versions("product", "product_id") == [
        ("P-1", D1, OPEN, True), ("P-2", D1, D2, False), ("P-2", D2, OPEN, True)]
    assert versions("customer", "customer_id") == [
        ("C-1", D1, D2, False), ("C-1", D2, OPEN, True), ("C-2", D1, OPEN, True), ("C-3", D2, OPEN, True)]
    assert sorted(r["segment_name"] for r in dims["segment"]) == ["Consumer", "Corporate", "Home Office"]
    oak = {r["eff_start_date"]: ident["region"][r["region_key"]]["region_name"]
           for r in dims["state"] if r["state_name"] == "Oakshire"}
    assert oak == {D1: "East", D2: "West"}
    p1 = [r for r in dims["product"] if r["product_id"] == "P-1"][0]
    assert p1["product_name"] == 'Chair, 14" seat'

    fact = {r["row_id"]: r.asDict() for r in rp.fact.collect()}
    assert sorted(fact) == ["1", "2", "3", "5"]

    def at(table, key, bk):
        row = ident[table][key]
        return row[bk], row["eff_start_date"]

    expect = {
        "1": ("O-1", 20220103, 20220107, ("C-1", D1), ("P-1", D1), ("01001", D1), 2, 200.0, 0.25, 50.0, 200.0, 30.0),
        "2": ("O-1", 20220103, 20220107, ("C-1", D2), ("P-2", D2), ("01001", D2), 1, 90.0, 0.0, 0.0, 90.0, 4.5),
        "3": ("O-2", 20240229, 20240301, ("C-2", D1), ("P-2", D1), ("02002", D1), 2, 160.0, 0.5, 80.0, 160.0, 12.0),
        "5": ("O-4", 20240301, 20240302, ("C-3", D2), ("P-1", D1), ("01001", D2), 4, 400.0, 0.125, 50.0, 400.0, 55.0),
    }
    for rid, want in expect.items():
        f = fact[rid]
        got = (f["order_id"], f["order_date_key"], f["ship_date_key"],
               at("customer", f["customer_key"], "customer_id"), at("product", f["product_key"], "product_id"),
               at("city", f["city_key"], "postal_code"), f["quantity"], f["sales"], f["discount"],
               f["discount_amount"], f["revenue"], f["profit"])
        assert got == want, rid
    reasons = {r["row_id"]: r["reason"] for r in rp.rejected().collect()}
    assert reasons == {"4": "date_out_of_range"}
    cal = rp.calendar
    assert cal.count() == 1826 and cal.where("is_weekend").count() == 522
    spot = {r["date_key"]: (r["quarter"], r["month_name"], r["week"], r["day_of_week"], r["day_name"], r["is_weekend"])
            for r in cal.where(F.col("date_key").isin(20220101, 20240229, 20261231)).collect()}
    assert spot == {20220101: (1, "Jan", 52, 6, "Sat", True), 20240229: (1, "Feb", 9, 4, "Thu", False),
                    20261231: (4, "Dec", 53, 4, "Thu", False)}
