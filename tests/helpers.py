"""Comparing warehouse tables whose surrogate key values are free to differ."""

from __future__ import annotations

import math
import re

from dimstore.plans.specs import BY_NAME, DIMENSIONS


def natural_dims(dim_rows: dict[str, list[dict]]) -> dict[str, set]:
    """Replace every surrogate key by (business key, eff_start_date) of the row it names."""
    ident: dict[str, dict] = {}
    out: dict[str, set] = {}
    for spec in DIMENSIONS:
        rows = dim_rows[spec.table]
        ident[spec.table] = {r[spec.key]: (r[spec.business_key], r["eff_start_date"]) for r in rows}
        keys = [r[spec.key] for r in rows]
        assert len(keys) == len(set(keys)), f"{spec.table}: duplicate surrogate keys"
        tuples = set()
        for r in rows:
            parent = ident[spec.parent].get(r[spec.parent_key]) if spec.parent else None
            tuples.add((r[spec.business_key], *[r[a] for a in spec.attribute_names], parent,
                        r["eff_start_date"], r["eff_end_date"], r["is_current"]))
        assert len(tuples) == len(rows)
        out[spec.table] = tuples
    return out


def natural_fact(fact_rows: list[dict], dim_rows: dict[str, list[dict]]) -> dict:
    ident = {s.table: {r[s.key]: (r[s.business_key], r["eff_start_date"]) for r in dim_rows[s.table]}
             for s in DIMENSIONS}
    out = {}
    for r in fact_rows:
        out[r["row_id"]] = (
            r["order_id"], r["order_date_key"], r["ship_date_key"],
            ident["customer"][r["customer_key"]], ident["product"][r["product_key"]],
            ident["city"][r["city_key"]], ident["ship_mode"][r["ship_mode_key"]],
            r["quantity"], _r(r["sales"]), _r(r["discount"]), _r(r["discount_amount"]),
            _r(r["revenue"]), _r(r["profit"]),
        )
    return out


def _r(x):
    if x is None:
        return None
    return round(x, 6) if math.isfinite(x) else x


def rows_of(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def spec_of(table):
    return BY_NAME[table]


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def plan_steps(df) -> list[str]:
    """The operators of ``df``'s plan, each after those it reads from."""
    return re.findall(r"^\(\d+\) (\w+)", _plan(df), re.MULTILINE)


def moved_columns(df) -> list[set[str]]:
    """The columns that each exchange of ``df``'s plan moves."""
    moved = re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: \[(.*)\]", _plan(df), re.MULTILINE)
    return [{column.split("#")[0].strip() for column in columns.split(",")} for columns in moved]
