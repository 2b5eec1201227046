"""Warehouse reports agree with the same questions answered over the brute-force warehouse."""

import datetime as dt
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import brute_force
from helpers import rows_of
from dimstore.plans import warehouse_jobs
from dimstore.reports import baskets, history, sales
from dimstore.reports import closings as closings_report
from dimstore.sources.tables import read_sales_rows

OPEN_END = dt.date(9999, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    wh = brute_force.replay(rows_of(read_sales_rows(spark, data_dir)))
    return spark, data_dir, wh


def _by_key(rows, key):
    return {r[key]: r for r in rows}


def _seg_name(wh):
    return {r["segment_key"]: r["segment_name"] for r in wh.dims["segment"]}


def test_customer_segment_changes(case):
    spark, data_dir, wh = case
    names = _seg_name(wh)
    versions = defaultdict(list)
    for r in wh.dims["customer"]:
        versions[r["customer_id"]].append(r)
    expected = set()
    for cid, vs in versions.items():
        vs.sort(key=lambda r: r["eff_start_date"])
        for a, b in zip(vs, vs[1:]):
            if names[a["segment_key"]] != names[b["segment_key"]]:
                expected.add((cid, b["eff_start_date"], names[a["segment_key"]], names[b["segment_key"]]))
    got = {tuple(r) for r in history.customer_segment_changes(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("day", ["2025-01-01", "2025-02-15", "2025-03-31"])
def test_customer_as_of(case, day):
    spark, data_dir, wh = case
    d = dt.date.fromisoformat(day)
    names = _seg_name(wh)
    expected = {(r["customer_id"], r["customer_name"], names[r["segment_key"]], r["eff_start_date"])
                for r in wh.dims["customer"] if r["eff_start_date"] <= d < r["eff_end_date"]}
    got = {tuple(r) for r in history.customer_as_of(spark, data_dir, day=day).collect()}
    assert got == expected


def test_geo_hierarchy_current(case):
    spark, data_dir, wh = case
    st = _by_key(wh.dims["state"], "state_key")
    rg = _by_key(wh.dims["region"], "region_key")
    co = _by_key(wh.dims["country"], "country_key")
    expected = set()
    for c in wh.dims["city"]:
        if not c["is_current"]:
            continue
        s = st[c["state_key"]]
        r = rg[s["region_key"]]
        k = co[r["country_key"]]
        expected.add((c["postal_code"], c["city_name"], s["state_name"], r["region_name"], k["country_name"],
                      s["is_current"] and r["is_current"] and k["is_current"]))
    got = {tuple(r) for r in history.geo_hierarchy_current(spark, data_dir).collect()}
    assert got == expected


def test_history_is_intact_and_keys_hold(case):
    spark, data_dir, _ = case
    assert history.history_integrity(spark, data_dir).count() == 0
    assert all(r["violations"] == 0 for r in history.key_violations(spark, data_dir).collect())


def test_orphan_current_children(case):
    spark, data_dir, wh = case
    expected = set()
    pairs = [("region", "country", "region_name", "country_name"), ("state", "region", "state_name", "region_name"),
             ("city", "state", "postal_code", "state_name"), ("subcategory", "category", "subcategory_name", "category_name"),
             ("product", "subcategory", "product_id", "subcategory_name"), ("customer", "segment", "customer_id", "segment_name")]
    for child, parent, cbk, pbk in pairs:
        parents = _by_key(wh.dims[parent], f"{parent}_key")
        for r in wh.dims[child]:
            p = parents[r[f"{parent}_key"]]
            if r["is_current"] and not p["is_current"]:
                expected.add((child, r[cbk], p[pbk], p["eff_end_date"]))
    got = {tuple(r) for r in history.orphan_current_children(spark, data_dir).collect()}
    assert got == expected


def test_load_counts_for_every_night(case):
    spark, data_dir, wh = case
    nights = sorted({n for n, *_ in wh.log})
    rejected = Counter(n for n, *_ in wh.rejected)
    for night in (nights[1], nights[len(nights) // 2]):
        expected = {}
        for n, t, i, e, u in wh.log:
            if n == night:
                skipped = rejected[n] if t == "fact_sales" else wh.skipped[(n, t)]
                expected[t] = (i, e, u, skipped)
        got = {r["table_name"]: (r["inserted"], r["expired"], r["updated"], r["skipped"])
               for r in history.load_counts(spark, data_dir, night=str(night)).collect()}
        assert got == expected


def test_order_totals_and_discount_bands(case):
    spark, data_dir, wh = case
    orders = defaultdict(lambda: [0, 0, 0.0, 0.0, 0.0, None, None])
    bands = defaultdict(lambda: [0, 0.0, 0.0, 0.0, 0])
    for f in wh.fact.values():
        o = orders[f["order_id"]]
        o[0] += 1
        o[1] += f["quantity"]
        o[2] += f["sales"]
        o[3] += f["discount_amount"]
        o[4] += f["profit"]
        o[5] = f["order_date_key"] if o[5] is None else min(o[5], f["order_date_key"])
        o[6] = f["ship_date_key"] if o[6] is None else max(o[6], f["ship_date_key"])
        b = bands[f["discount"]]
        b[0] += 1
        b[1] += f["sales"]
        b[2] += f["discount_amount"]
        b[3] += f["profit"]
        b[4] += f["profit"] < 0
    got = {r["order_id"]: r for r in sales.order_totals(spark, data_dir).collect()}
    assert set(got) == set(orders)
    for k, o in orders.items():
        r = got[k]
        assert (r["lines"], r["units"], r["first_order_date_key"], r["last_ship_date_key"]) == (o[0], o[1], o[5], o[6])
        assert math.isclose(r["sales"], o[2], abs_tol=1e-6) and math.isclose(r["profit"], o[4], abs_tol=1e-6)
    got_b = {r["discount"]: r for r in sales.discount_profit_bands(spark, data_dir).collect()}
    assert set(got_b) == set(bands)
    for k, b in bands.items():
        r = got_b[k]
        assert (r["lines"], r["loss_lines"]) == (b[0], b[4])
        expected_margin = b[3] / b[1] if b[1] else None
        assert (r["margin"] is None) == (expected_margin is None)


def test_top_customers_by_revenue(case):
    spark, data_dir, wh = case
    cust = _by_key(wh.dims["customer"], "customer_key")
    rev = defaultdict(float)
    for f in wh.fact.values():
        rev[cust[f["customer_key"]]["customer_id"]] += f["revenue"]
    ranked = sorted(rev.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    got = sales.top_customers_by_revenue(spark, data_dir).orderBy("rank").collect()
    assert [r["customer_id"] for r in got] == [k for k, _ in ranked]
    assert [r["rank"] for r in got] == list(range(1, len(ranked) + 1))


def test_fact_rebinding(case):
    spark, data_dir, wh = case
    cust = _by_key(wh.dims["customer"], "customer_key")
    prod = _by_key(wh.dims["product"], "product_key")
    last = {}
    expected = set()
    for night, rid, f in sorted(wh.fact_history, key=lambda t: t[0]):
        if rid in last:
            old = last[rid]
            c = old["customer_key"] != f["customer_key"]
            p = old["product_key"] != f["product_key"]
            if c or p:
                dim = "both" if c and p else ("customer" if c else "product")
                table, key = (prod, "product_key") if dim == "product" else (cust, "customer_key")
                expected.add((rid, night, dim, table[old[key]]["eff_start_date"], table[f[key]]["eff_start_date"]))
        last[rid] = f
    got = {tuple(r) for r in history.fact_rebinding(spark, data_dir).collect()}
    assert got == expected


def test_new_and_closed_customer_versions(case):
    spark, data_dir, wh = case
    names = _seg_name(wh)
    nights = Counter(r["eff_start_date"] for r in wh.dims["customer"] if r["eff_start_date"] != dt.date(2025, 1, 1))
    night = max(nights, key=lambda n: (nights[n], n))
    closed = {(r["customer_id"], r["customer_name"], names[r["segment_key"]], r["eff_start_date"], r["eff_end_date"])
              for r in wh.dims["customer"] if r["eff_end_date"] == night and not r["is_current"]}
    got = {tuple(r) for r in warehouse_jobs.scd2_expire(spark, data_dir, night=str(night)).collect()}
    assert got == closed
    seen_before = {r["customer_id"] for r in wh.dims["customer"] if r["eff_start_date"] < night}
    opened = {(r["customer_id"], r["customer_name"], names[r["segment_key"]], r["eff_start_date"],
               "changed" if r["customer_id"] in seen_before else "new")
              for r in wh.dims["customer"] if r["eff_start_date"] == night}
    got = {tuple(r) for r in warehouse_jobs.scd2_new_versions(spark, data_dir, night=str(night)).collect()}
    assert got == opened


def test_sales_flat(case):
    spark, data_dir, wh = case
    by_key = {t: {r[f"{t}_key"]: r for r in wh.dims[t]} for t in wh.dims}
    facts = {r["row_id"]: r for r in wh.fact.values()}
    got = sales.sales_flat(spark, data_dir).collect()
    assert len(got) == len(facts) and {r.row_id for r in got} == set(facts)
    for r in got:
        f = facts[r.row_id]
        customer, city, product = (by_key[t][f[f"{t}_key"]] for t in ("customer", "city", "product"))
        state = by_key["state"][city["state_key"]]
        region = by_key["region"][state["region_key"]]
        sub = by_key["subcategory"][product["subcategory_key"]]
        assert (r.customer_id, r.customer_name, r.segment_name) == (
            customer["customer_id"], customer["customer_name"], by_key["segment"][customer["segment_key"]]["segment_name"])
        assert (r.postal_code, r.city_name, r.state_name, r.region_name, r.country_name) == (
            city["postal_code"], city["city_name"], state["state_name"], region["region_name"], by_key["country"][region["country_key"]]["country_name"])
        assert (r.product_id, r.product_name, r.subcategory_name, r.category_name) == (
            product["product_id"], product["product_name"], sub["subcategory_name"], by_key["category"][sub["category_key"]]["category_name"])
        assert r.ship_mode == by_key["ship_mode"][f["ship_mode_key"]]["ship_mode"] and r.quantity == f["quantity"]
        assert int(r.order_date.strftime("%Y%m%d")) == f["order_date_key"]


def test_customer_cohorts(case):
    spark, data_dir, wh = case
    ids = {r["customer_key"]: r["customer_id"] for r in wh.dims["customer"]}
    months, revenue = defaultdict(set), defaultdict(float)
    for f in wh.fact.values():
        month = f["order_date_key"] // 10000 * 12 + f["order_date_key"] // 100 % 100 - 1
        months[ids[f["customer_key"]]].add(month)
        revenue[ids[f["customer_key"]], month] += f["revenue"] or 0
    active, sums, size = Counter(), defaultdict(float), Counter(min(m) for m in months.values())
    for customer, own in months.items():
        for m in own:
            active[min(own), m - min(own)] += 1
            sums[min(own), m - min(own)] += revenue[customer, m]
    got = {(r.cohort_month.year * 12 + r.cohort_month.month - 1, r.months_after): r for r in sales.customer_cohorts(spark, data_dir).collect()}
    assert set(got) == set(active)
    for (cohort, after), r in got.items():
        assert (r.cohort_size, r.active_customers) == (size[cohort], active[cohort, after])
        assert math.isclose(r.revenue or 0, sums[cohort, after], rel_tol=1e-9, abs_tol=1e-6)


def _months(f):
    return dt.date(f["order_date_key"] // 10000, f["order_date_key"] // 100 % 100, 1)


def test_revenue_restatement(case):
    spark, data_dir, wh = case
    nights = sorted({night for night, *_ in wh.log})
    closings = sorted({max(n for n in nights if (n.year, n.month) == (m.year, m.month)) for m in nights})
    expected, before = {}, {}
    for closing in closings:
        state = {row_id: f for night, row_id, f in wh.fact_history if night <= closing}
        for month in {_months(f) for f in state.values()}:
            own = {i: f for i, f in state.items() if _months(f) == month}
            changed = [i for i, f in own.items() if i in before and (f["revenue"], month) != (before[i]["revenue"], _months(before[i]))]
            expected[closing, month] = (len(own), round(sum(f["revenue"] for f in own.values()), 4), len(own.keys() - before.keys()), len(changed))
        before = state
    got = {(r.closing_date, r.order_month): (r.line_count, round(r.revenue, 4), r.added_lines, r.changed_lines)
           for r in closings_report.revenue_restatement(spark, data_dir).collect()}
    assert got == expected


def test_every_landed_line_has_one_fate(case):
    spark, data_dir, wh = case
    expected, left = defaultdict(lambda: [0, 0.0]), defaultdict(lambda: [0, 0.0])

    def add(to, key, sales, n=1):
        to[key][0] += n
        to[key][1] += n * (sales or 0)

    for r in rows_of(read_sales_rows(spark, data_dir)):
        add(left, r["extract_date"], brute_force.parse_num(r["sales"]))
    last = {row_id: night for night, row_id, _ in wh.fact_history}
    for line, _ in wh.rejected_lines:
        add(expected, (line["extract_date"], "rejected"), brute_force.parse_num(line["sales"]))
    for night, row_id, f in wh.fact_history:
        add(expected, (night, "current" if last[row_id] == night else "replaced"), f["sales"])
    for (night, _), (n, amount) in list(expected.items()):
        left[night][0] -= n
        left[night][1] -= amount
    expected |= {(night, "outranked"): v for night, v in left.items() if v[0]}
    got = {(r.extract_date, r.fate): (r.row_count, r.sales) for r in closings_report.landed_line_audit(spark, data_dir).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k][0] == n and math.isclose(got[k][1], amount, abs_tol=1e-4) for k, (n, amount) in expected.items())


def test_products_bought_together(case):
    spark, data_dir, wh = case
    ids = {r["product_key"]: r["product_id"] for r in wh.dims["product"]}
    orders = defaultdict(set)
    for f in wh.fact.values():
        if f["order_id"] is not None:
            orders[f["order_id"]].add(ids[f["product_key"]])
    single = Counter(p for own in orders.values() for p in own)
    pairs = Counter((a, b) for own in orders.values() for a in own for b in own if a.encode() < b.encode())
    got = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(spark, data_dir).collect()}
    assert {k: (r.orders_together, r.orders_a, r.orders_b) for k, r in got.items()} == {(a, b): (n, single[a], single[b]) for (a, b), n in pairs.items()}
    assert all(math.isclose(r.lift, pairs[k] * len(orders) / (single[k[0]] * single[k[1]])) for k, r in got.items())


def test_pairs_of_a_very_large_order(spark):
    # made up: one order with 700 products beside small ones that share some of them
    orders = {"huge": range(700), "a": [1, 2, 3], "b": [2, 3], "c": [5]}
    items = spark.createDataFrame([(o, f"p{i:03d}") for o, own in orders.items() for i in own], "o string, p string")
    got = {(r.a, r.b): r.together for r in baskets.pairs_within(items, "o", "p", block=64).collect()}
    expected = Counter((f"p{a:03d}", f"p{b:03d}") for own in orders.values() for a in own for b in own if a < b)
    assert got == expected


def test_sales_year_over_year(case):
    spark, data_dir, wh = case
    name = {r["category_key"]: r["category_name"] for r in wh.dims["category"]}
    name = {r["subcategory_key"]: name[r["category_key"]] for r in wh.dims["subcategory"]}
    name = {r["product_key"]: name[r["subcategory_key"]] for r in wh.dims["product"]}
    sold = defaultdict(float)
    for f in wh.fact.values():
        sold[name[f["product_key"]], _months(f)] += f["revenue"]
    first, last = min(m for _, m in sold), max(m for _, m in sold)
    months = [dt.date(y, m, 1) for y in range(first.year, last.year + 1) for m in range(1, 13) if first <= dt.date(y, m, 1) <= last]
    got = {(r.category_name, r.month): r for r in sales.sales_year_over_year(spark, data_dir).collect()}
    assert got.keys() == {(c, m) for c, _ in sold for m in months}
    for (category, month), r in got.items():
        to_date = sum(sold.get((category, m), 0) for m in months if m.year == month.year and m <= month)
        before = month.replace(year=month.year - 1)
        earlier = sold.get((category, before), 0) if before >= first else None
        assert math.isclose(r.revenue, sold.get((category, month), 0), abs_tol=1e-6) and math.isclose(r.year_to_date, to_date, abs_tol=1e-6)
        assert (r.revenue_year_before is None) == (earlier is None) and math.isclose(r.revenue_year_before or 0, earlier or 0, abs_tol=1e-6)
        assert (r.ratio is None) == (not earlier)


def test_customer_reports_sum_by_version_first(case):
    spark, data_dir, wh = case
    ids = {r["customer_key"]: r["customer_id"] for r in wh.dims["customer"]}
    own = defaultdict(list)
    for f in wh.fact.values():
        own[ids[f["customer_key"]]].append(f)
    got = {r.customer_id: r for r in sales.customer_tenure(spark, data_dir).collect()}
    assert got.keys() == own.keys()
    day = lambda key: dt.date(key // 10000, key // 100 % 100, key % 100)
    for customer, facts in own.items():
        r, keys = got[customer], [f["order_date_key"] for f in facts]
        assert (r.first_order, r.last_order, r.orders, r.lines) == (
            day(min(keys)), day(max(keys)), len({f["order_id"] for f in facts} - {None}), len(facts))
        assert math.isclose(r.revenue, sum(f["revenue"] for f in facts), abs_tol=1e-6)
    names, now = _seg_name(wh), {r["customer_id"]: r["segment_key"] for r in wh.dims["customer"] if r["is_current"]}
    at_load = {r["customer_key"]: r["segment_key"] for r in wh.dims["customer"]}
    expected = Counter((f["order_date_key"] // 10000, names[at_load[f["customer_key"]]], names[now[ids[f["customer_key"]]]]) for f in wh.fact.values())
    assert {(r.year, r.segment_at_load, r.segment_now): r.facts for r in sales.sales_by_segment_at_load(spark, data_dir).collect()} == expected


def test_night_resolved_to_keys_and_cascades(case):
    spark, data_dir, wh = case
    night = dt.date(2025, 3, 2)
    got = {r.row_id for r in warehouse_jobs.fact_resolve_keys(spark, data_dir, str(night)).collect()}
    assert got == {row_id for n, row_id, _ in wh.fact_history if n == night}
    expected = set()
    for table, key, _, attributes, parent, _ in brute_force.DIMS:
        names = {r[f"{parent}_key"]: r[next(d[1] for d in brute_force.DIMS if d[0] == parent)] for r in wh.dims[parent]} if parent else {}
        for new in (r for r in wh.dims[table] if parent and r["eff_start_date"] == night):
            for old in (r for r in wh.dims[table] if r[key] == new[key] and r["eff_end_date"] == night):
                if all(old[a] == new[a] for a, _ in attributes) and names[old[f"{parent}_key"]] == names[new[f"{parent}_key"]]:
                    expected.add((table, new[key], names[new[f"{parent}_key"]]))
    assert set(map(tuple, warehouse_jobs.scd2_cascade(spark, data_dir, str(night)).collect())) == expected


def test_key_checks_find_broken_tables(spark, small_dir):
    rp = warehouse_jobs.build(spark, small_dir)
    dims, fact = dict(rp.dims), rp.fact
    # deliberately broken: a segment lost, a state and a sale doubled, two current versions of a customer
    lost = dims["customer"].agg(F.min("segment_key")).first()[0]
    dims["segment"] = dims["segment"].where(F.col("segment_key") != lost)
    dims["state"] = dims["state"].unionByName(dims["state"].orderBy("state_key").limit(1))
    twice = dims["customer"].where("is_current").orderBy("customer_key").limit(1).withColumn("customer_key", F.lit(-1).cast("long"))
    dims["customer"] = dims["customer"].unionByName(twice)
    fact = fact.unionByName(fact.orderBy("row_id").limit(1).withColumn("ship_mode_key", F.lit(-1).cast("long")))
    found = {(r.table_name, r.check_name): r.violations for r in history.key_checks(dims, rp.calendar, fact).collect() if r.violations}
    orphans = dims["customer"].where(F.col("segment_key") == lost).count()
    assert found.pop(("state", "one_current"), 1) == 1
    assert found == {("customer", "foreign_key"): orphans, ("state", "primary_key"): 2, ("fact_sales", "primary_key"): 2,
                     ("fact_sales", "foreign_key"): 1, ("customer", "one_current"): 1}


def _close(got, expected):
    return got.keys() == expected.keys() and all(
        (a is None) == (b is None) and math.isclose(a or 0, b or 0, rel_tol=1e-9, abs_tol=1e-6) for k in got for a, b in zip(got[k], expected[k], strict=True))


def _chain(wh, table):
    """For each version of ``table``, its names upwards: its own, its parent's and so on."""
    _, name, _, _, parent, _ = next(d for d in brute_force.DIMS if d[0] == table)
    above = _chain(wh, parent) if parent else {}
    return {r[f"{table}_key"]: (r[name], *above.get(r.get(f"{parent}_key"), ())) for r in wh.dims[table]}


def test_top_products_by_category(case):
    spark, data_dir, wh = case
    ids = {r["product_key"]: r["product_id"] for r in wh.dims["product"]}
    chain = _chain(wh, "product")
    category = {r["product_id"]: chain[r["product_key"]][2] for r in wh.dims["product"] if r["is_current"]}
    units, amount = Counter(), defaultdict(float)
    for f in wh.fact.values():
        units[ids[f["product_key"]]] += f["quantity"]
        amount[ids[f["product_key"]]] += f["sales"]
    expected = {}
    for c in set(category.values()):
        best = sorted((-units[p], -round(amount[p], 6), p) for p in units if category[p] == c)[:10]
        expected |= {(c, i): (-n, -a) for i, (n, a, _) in enumerate(best, start=1)}
    assert _close({(r.category_name, r.rank): (r.units, r.sales) for r in sales.top_products_by_category(spark, data_dir).collect()}, expected)


def test_customer_scores_and_concentration(case):
    spark, data_dir, wh = case
    ids = {r["customer_key"]: r["customer_id"] for r in wh.dims["customer"]}
    own = defaultdict(list)
    for f in wh.fact.values():
        own[ids[f["customer_key"]]].append(f)
    day = lambda key: dt.date(key // 10000, key // 100 % 100, key % 100)
    last = max(day(f["order_date_key"]) for f in wh.fact.values())
    recency = {c: (last - max(day(f["order_date_key"]) for f in fs)).days for c, fs in own.items()}
    orders = {c: len({f["order_id"] for f in fs} - {None}) for c, fs in own.items()}
    revenue = {c: sum(f["revenue"] for f in fs) for c, fs in own.items()}
    q, more = divmod(len(own), 5)
    score = [5 - g for g in range(5) for _ in range(q + (g < more))]
    ranks = [dict(zip(sorted(own, key=key), score)) for key in
             (lambda c: (recency[c], c), lambda c: (-orders[c], c), lambda c: (-round(revenue[c], 6), c))]
    got = {r.customer_id: r[1:] for r in sales.customer_rfm(spark, data_dir).collect()}
    assert _close(got, {c: (recency[c], orders[c], revenue[c], *(r[c] for r in ranks)) for c in own})
    top = sorted(revenue.values(), reverse=True)
    sizes = {"top_1": 1, "top_1pct": math.ceil(len(top) / 100), "top_10pct": math.ceil(len(top) / 10), "all": len(top)}
    got = {r.tier: r[1:] for r in sales.customer_concentration(spark, data_dir).collect()}
    assert _close(got, {tier: (n, sum(top[:n]), sum(top[:n]) / sum(top)) for tier, n in sizes.items()})


def test_sales_by_place_and_category(case):
    spark, data_dir, wh = case
    city, product = _chain(wh, "city"), _chain(wh, "product")
    months, rollup, quarters = defaultdict(lambda: [0] * 4), defaultdict(lambda: [0] * 2), defaultdict(lambda: [0] * 2)
    for f in wh.fact.values():
        _, state, region, country = city[f["city_key"]]
        _, subcategory, category = product[f["product_key"]]
        month = _months(f)
        keys = [(rollup, key) for key in (("state", country, region, state), ("region", country, region, None), ("country", country, None, None), ("total", None, None, None))]
        for to, key in [*keys, (quarters, (month.year, (month.month + 2) // 3, category, subcategory))]:
            to[key] = [to[key][0] + f["sales"], to[key][1] + f["profit"]]
        months[month, country, region] = [a + b for a, b in zip(months[month, country, region], (1, f["quantity"], f["sales"], f["profit"]))]
    assert _close({r[:3]: r[3:] for r in map(tuple, sales.sales_by_geo_month(spark, data_dir).collect())}, months)
    assert _close({r[:4]: r[4:] for r in map(tuple, sales.sales_geo_rollup(spark, data_dir).collect())}, rollup)
    expected = {k: (s, p, p / s if s else None) for k, (s, p) in quarters.items()}
    assert _close({r[:4]: r[4:] for r in map(tuple, sales.sales_by_category_quarter(spark, data_dir).collect())}, expected)


def test_load_report_and_odd_ship_dates(case):
    spark, data_dir, wh = case
    got = {(r.extract_date, r.table_name): r.skipped for r in warehouse_jobs.dimension_load_report(spark, data_dir).collect() if r.skipped}
    assert got == {k: n for k, n in wh.skipped.items() if n}
    day = lambda key: dt.date(key // 10000, key // 100 % 100, key % 100)
    lag = {i: (day(f["ship_date_key"]) - day(f["order_date_key"])).days for i, f in wh.fact.items()}
    assert {r.row_id for r in sales.ship_before_order(spark, data_dir).collect()} == {i for i, n in lag.items() if n < 0 or n > 30}
