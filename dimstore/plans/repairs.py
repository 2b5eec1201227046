"""Mending a stored warehouse: back to an earlier night, and members moved to their parent's current version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.operators.scd2 import apply_night
from dimstore.plans.nightly import FACT_BUCKETS, FACT_PART, TABLES, commit_tables, fact_partition, replay_tables
from dimstore.plans.replay import NIGHT, dimension_state_after, fact_state_after
from dimstore.plans.specs import BY_NAME, DIMENSIONS, VERSIONED
from dimstore.plans.store import WarehouseStore
from dimstore.plans.warehouse_jobs import build
from dimstore.schema import OPEN_END
from dimstore.session import reliable_checkpoint, scratch_path


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def roll_back(store: WarehouseStore, fact_log: DataFrame, last_night: dt.date | str, buckets: int = FACT_BUCKETS) -> DataFrame:
    """Take the warehouse in ``store`` back to the end of ``last_night``, as one new state; per table, what that undid.

    The dimensions hold their own history.  Facts come from ``fact_log``, and only partitions with a
    fact loaded since are written.  Later nights can then be loaded again.
    """
    night = F.lit(str(last_night)).cast("date")
    stored = store.read(TABLES)
    count = lambda condition, name: F.count(F.when(condition, 1)).alias(name)
    starts, ends = F.col("eff_start_date"), F.col("eff_end_date")
    reports = [stored[s.table].agg(
        count(F.lit(True), "rows_before"), count(starts <= night, "rows_after"), count(starts > night, "removed"),
        count((starts <= night) & (ends > night) & (ends != F.lit(OPEN_END).cast("date")), "restored"),
    ).select(F.lit(s.table).alias("table_name"), "*") for s in DIMENSIONS]
    loaded, replaced = F.col(NIGHT), F.col("replaced_on")
    held = (loaded <= night) & (replaced.isNull() | (replaced > night))
    reports.append(fact_log.agg(count(replaced.isNull(), "rows_before"), count(held, "rows_after"), count(F.col("is_new") & (loaded > night), "removed"),
                                count((loaded <= night) & (replaced > night), "restored")).select(F.lit("fact_sales").alias("table_name"), "*"))
    report = reliable_checkpoint(_stack(reports))

    undone = fact_log.where((loaded > night) | (held & replaced.isNotNull()))
    touched = {r[0] for r in undone.select(fact_partition(buckets)).distinct().collect()}
    fact = fact_state_after(fact_log, last_night).withColumn(FACT_PART, fact_partition(buckets)).where(F.col(FACT_PART).isin(*touched))
    tables = {s.table: dimension_state_after(stored[s.table], last_night) for s in DIMENSIONS} | {"date": stored["date"]}
    store.commit(tables, last_night, partitioned={"fact_sales": (fact.repartition(FACT_PART), FACT_PART, touched)})
    return report


def warehouse_rollback(spark: SparkSession, data_dir: str, last_night: str = "2025-02-28", store_root: str | None = None) -> DataFrame:
    """Store the warehouse of all landed nights, then take it back to ``last_night``; per table, what that undid."""
    rp = build(spark, data_dir)
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    commit_tables(store, replay_tables(rp), None)
    return roll_back(store, rp.fact_log, last_night)


def repair_hierarchy(store: WarehouseStore, load_date: dt.date | str) -> DataFrame:
    """Move current members whose parent version is closed to the parent's current one, as one new state; one row for each.

    A member that was absent when its parent changed still points to the old version.  Parents are
    mended first, so that their children follow them.  Facts keep their keys.
    """
    tables = store.read(TABLES)
    moves = []
    for spec in (s for s in VERSIONED if s.parent):
        name = BY_NAME[spec.parent].business_key
        parent, key = tables[spec.parent], spec.parent_key
        closed = parent.where(~F.col("is_current")).select(key, F.col(name).alias("parent_name"), F.col("eff_start_date").alias("old_parent_start"))
        current = parent.where("is_current").select(F.col(key).alias("_new"), F.col(name).alias("parent_name"), F.col("eff_start_date").alias("new_parent_start"))
        stale = tables[spec.table].where("is_current").select(spec.business_key, *spec.attribute_names, key).join(closed, key).join(current, "parent_name")
        stale = reliable_checkpoint(stale.drop(key).withColumnRenamed("_new", key))
        moved, _, _ = apply_night(tables[spec.table], stale, spec.business_key, spec.key, spec.tracked, load_date, spec.columns)
        tables[spec.table] = reliable_checkpoint(moved)
        moves.append(stale.select(F.lit(spec.table).alias("table_name"), F.col(spec.business_key).alias("business_key"), "parent_name", "old_parent_start", "new_parent_start"))
    no_facts = tables.pop("fact_sales").limit(0).withColumn(FACT_PART, F.lit(""))
    store.commit(tables, load_date, partitioned={"fact_sales": (no_facts, FACT_PART, set())})
    return _stack(moves)


def hierarchy_repair(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Store the warehouse of all landed nights and repair its hierarchies on the day after the last one."""
    rp = build(spark, data_dir)
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    last = rp.nights.agg(F.max(NIGHT)).first()[0]
    commit_tables(store, replay_tables(rp), last)
    return repair_hierarchy(store, last + dt.timedelta(days=1))
