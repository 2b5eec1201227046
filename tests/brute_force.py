"""A literal, row-by-row simulation of the nightly warehouse load, for checking the Spark jobs.

It walks the nights in order and applies the load rules to Python dicts, with
its own parsing of dates and numbers.  It is slow and only meant for the
small test tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

OPEN_END = dt.date(9999, 12, 31)
CAL_START, CAL_END = dt.date(2022, 1, 1), dt.date(2026, 12, 31)

# (table, business key column, source column, [(attribute, source)], parent table, parent source column)
DIMS = [
    ("country", "country_name", "country", [], None, None),
    ("category", "category_name", "category", [], None, None),
    ("segment", "segment_name", "segment", [], None, None),
    ("ship_mode", "ship_mode", "ship_mode", [], None, None),
    ("region", "region_name", "region", [], "country", "country"),
    ("subcategory", "subcategory_name", "sub_category", [], "category", "category"),
    ("customer", "customer_id", "customer_id", [("customer_name", "customer_name")], "segment", "segment"),
    ("state", "state_name", "state", [], "region", "region"),
    ("product", "product_id", "product_id", [("product_name", "product_name")], "subcategory", "sub_category"),
    ("city", "postal_code", "postal_code", [("city_name", "city")], "state", "state"),
]


def trim(v):
    if v is None:
        return None
    return v.strip(" ")


def parse_date(v):
    v = trim(v)
    if v is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", v):
        return None
    m, d, y = (int(x) for x in v.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def parse_num(v):
    v = trim(v)
    if v is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return None
    return float(v)


def parse_qty(v):
    v = trim(v)
    if v is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v):
        return None
    try:
        return int(Decimal(v).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    except InvalidOperation:
        return None


def null_first(t):
    return tuple((x is not None, x if x is not None else "") for x in t)


def typed(r):
    sales, disc = parse_num(r["sales"]), parse_num(r["discount"])
    out = {
        "row_id": trim(r["row_id"]), "order_id": trim(r["order_id"]),
        "order_date": parse_date(r["order_date"]), "ship_date": parse_date(r["ship_date"]),
        "customer_id": trim(r["customer_id"]), "product_id": trim(r["product_id"]),
        "postal_code": trim(r["postal_code"]), "city": trim(r["city"]), "ship_mode": trim(r["ship_mode"]),
        "quantity": parse_qty(r["quantity"]), "sales": sales, "discount": disc,
        "discount_amount": None if sales is None or disc is None else sales * disc,
        "revenue": sales, "profit": parse_num(r["profit"]),
        "source_file": r["source_file"], "line_no": r["line_no"],
    }
    return out


class Warehouse:
    def __init__(self):
        self.dims = {d[0]: [] for d in DIMS}
        self.open = {}  # the current row of each (table, business key)
        self.next_key = {d[0]: 1 for d in DIMS}
        self.fact = {}
        self.log = []  # (night, table, inserted, expired, updated)
        self.rejected = []
        self.rejected_lines = []  # (landed line, reason)
        self.fact_history = []  # (night, row_id, fact row)
        self.skipped = Counter()  # (night, table) -> members skipped for a missing parent

    def current(self, table, bk_col, bk):
        return self.open.get((table, bk))

    def load_night(self, night, rows):
        for table, bk_col, src, attrs, parent, psrc in DIMS:
            counts = Counter()
            for r in rows:
                bk = trim(r[src])
                if bk is None:
                    continue
                variant = tuple(trim(r[s]) for _, s in attrs) + ((trim(r[psrc]),) if parent else ())
                counts[(bk, variant)] += 1
            chosen = {}
            for (bk, variant), n in counts.items():
                best = chosen.get(bk)
                if best is None or n > best[1] or (n == best[1] and null_first(variant) < null_first(best[0])):
                    chosen[bk] = (variant, n)
            inserted = expired = 0
            for bk in sorted(chosen):
                variant, _ = chosen[bk]
                attr_vals = variant[:len(attrs)]
                pkey = None
                if parent:
                    pbk_col = [d for d in DIMS if d[0] == parent][0][1]
                    prow = self.current(parent, pbk_col, variant[-1]) if variant[-1] is not None else None
                    if prow is None:
                        self.skipped[(night, table)] += 1
                        continue
                    pkey = prow[f"{parent}_key"]
                cur = self.current(table, bk_col, bk)
                tracked_new = attr_vals + ((pkey,) if parent else ())
                if cur is not None:
                    tracked_old = tuple(cur[a] for a, _ in attrs) + ((cur[f"{parent}_key"],) if parent else ())
                    if tracked_old == tracked_new:
                        continue
                    cur["eff_end_date"], cur["is_current"] = night, False
                    expired += 1
                row = {f"{table}_key": self.next_key[table], bk_col: bk}
                self.next_key[table] += 1
                for (a, _), v in zip(attrs, attr_vals):
                    row[a] = v
                if parent:
                    row[f"{parent}_key"] = pkey
                row.update(eff_start_date=night, eff_end_date=OPEN_END, is_current=True)
                self.dims[table].append(row)
                self.open[table, bk] = row
                inserted += 1
            self.log.append((night, table, inserted, expired, 0))
        survivors = {}
        for r in rows:
            t = typed(r)
            reason = None
            if t["row_id"] is None:
                reason = "null_row_id"
            elif t["order_date"] is None:
                reason = "bad_order_date"
            elif t["ship_date"] is None:
                reason = "bad_ship_date"
            elif None in (t["sales"], t["quantity"], t["discount"], t["profit"]):
                reason = "bad_number"
            cust = self.current("customer", "customer_id", t["customer_id"]) if t["customer_id"] else None
            prod = self.current("product", "product_id", t["product_id"]) if t["product_id"] else None
            city = self.current("city", "postal_code", t["postal_code"]) if t["postal_code"] else None
            if city is not None and (t["city"] is None or city["city_name"] != t["city"]):
                city = None
            ship = self.current("ship_mode", "ship_mode", t["ship_mode"]) if t["ship_mode"] else None
            if reason is None:
                if cust is None:
                    reason = "no_customer"
                elif prod is None:
                    reason = "no_product"
                elif city is None:
                    reason = "no_city"
                elif ship is None:
                    reason = "no_ship_mode"
                elif not (CAL_START <= t["order_date"] <= CAL_END and CAL_START <= t["ship_date"] <= CAL_END):
                    reason = "date_out_of_range"
            if reason is not None:
                self.rejected_lines.append((r, reason))
                self.rejected.append((night, r["source_file"], r["line_no"], t["row_id"], reason))
                continue
            key = lambda d: int(d.strftime("%Y%m%d"))
            f = {
                "row_id": t["row_id"], "order_id": t["order_id"],
                "order_date_key": key(t["order_date"]), "ship_date_key": key(t["ship_date"]),
                "customer_key": cust["customer_key"], "product_key": prod["product_key"],
                "city_key": city["city_key"], "ship_mode_key": ship["ship_mode_key"],
                "quantity": t["quantity"], "sales": t["sales"], "discount": t["discount"],
                "discount_amount": t["discount_amount"], "revenue": t["revenue"], "profit": t["profit"],
            }
            pos = (t["source_file"], t["line_no"])
            if t["row_id"] not in survivors or pos > survivors[t["row_id"]][0]:
                survivors[t["row_id"]] = (pos, f)
        inserted = updated = 0
        for rid, (_, f) in survivors.items():
            if rid in self.fact:
                updated += 1
            else:
                inserted += 1
            self.fact[rid] = f
            self.fact_history.append((night, rid, f))
        self.log.append((night, "fact_sales", inserted, 0, updated))


def replay(rows: list[dict], until=None) -> Warehouse:
    """Load all nights of ``rows`` (dicts of sales_rows) in order."""
    by_night = defaultdict(list)
    for r in rows:
        by_night[r["extract_date"]].append(r)
    wh = Warehouse()
    for night in sorted(by_night):
        if until is not None and night > until:
            break
        wh.load_night(night, by_night[night])
    return wh
