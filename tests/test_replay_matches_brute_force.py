"""The set-based replay equals a literal night-by-night load of the same extracts."""

import os

import pytest

import brute_force
from helpers import natural_dims, natural_fact, rows_of
from dimstore.plans.replay import nightly_changes, replay
from dimstore.plans.specs import DIMENSIONS
from dimstore.sources.tables import read_sales_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def both(request, spark, data_root):
    path = os.path.join(data_root, request.param)
    landing = read_sales_rows(spark, path)
    rp = replay(landing)
    wh = brute_force.replay(rows_of(landing))
    return rp, wh


def test_dimensions_match(both):
    rp, wh = both
    ours = natural_dims({s.table: rows_of(rp.dims[s.table]) for s in DIMENSIONS})
    theirs = natural_dims(wh.dims)
    for spec in DIMENSIONS:
        assert ours[spec.table] == theirs[spec.table], spec.table


def test_fact_matches(both):
    rp, wh = both
    dims = {s.table: rows_of(rp.dims[s.table]) for s in DIMENSIONS}
    ours = natural_fact(rows_of(rp.fact), dims)
    theirs = natural_fact(list(wh.fact.values()), wh.dims)
    assert ours == theirs


def test_nightly_counts_match(both):
    rp, wh = both
    ours = {(r["extract_date"], r["table_name"]): (r["inserted"], r["expired"], r["updated"])
            for r in rows_of(nightly_changes(rp))}
    theirs = {(n, t): (i, e, u) for n, t, i, e, u in wh.log}
    assert ours == theirs


def test_rejections_match(both):
    rp, wh = both
    ours = sorted((r["extract_date"], r["source_file"], r["line_no"], r["row_id"] or "", r["reason"])
                  for r in rows_of(rp.rejected()))
    theirs = sorted((n, f, l, rid or "", reason) for n, f, l, rid, reason in wh.rejected)
    assert ours == theirs


def test_state_after_a_past_night(spark, data_root):
    import datetime as dt
    from dimstore.plans.replay import dimension_state_after, fact_state_after
    landing = read_sales_rows(spark, os.path.join(data_root, "odd"))
    rp = replay(landing)
    night = dt.date(2025, 2, 10)
    wh = brute_force.replay(rows_of(landing), until=night)
    dims = {s.table: rows_of(dimension_state_after(rp.dims[s.table], night)) for s in DIMENSIONS}
    assert natural_dims(dims) == natural_dims(wh.dims)
    fact = rows_of(fact_state_after(rp.fact_log, night))
    assert natural_fact(fact, dims) == natural_fact(list(wh.fact.values()), wh.dims)
