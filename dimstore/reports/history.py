"""Questions about dimension history: changes, as-of views, snapshots and integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstore.plans.replay import Replay, fact_state_after
from dimstore.plans.specs import BY_NAME, DIMENSIONS, VERSIONED
from dimstore.plans.warehouse_jobs import build, customer_versions_named
from dimstore.schema import OPEN_END

NIGHT = "extract_date"


def _date(d) -> F.Column:
    return F.lit(str(d)).cast("date")


def valid_on(dim: DataFrame, day) -> DataFrame:
    """Versions valid on ``day``: eff_start_date <= day < eff_end_date."""
    d = _date(day)
    return dim.where((F.col("eff_start_date") <= d) & (d < F.col("eff_end_date")))


def customer_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers changed segment and when: consecutive versions whose segment names differ."""
    rp = build(spark, data_dir, ["customer"], with_fact=False)
    v = customer_versions_named(rp)
    w = Window.partitionBy("customer_id").orderBy("eff_start_date")
    prev = F.lag("segment_name").over(w)
    first = F.lag("eff_start_date").over(w).isNull()
    return (v.select("customer_id", F.col("eff_start_date").alias("changed_on"),
                     prev.alias("from_segment"), F.col("segment_name").alias("to_segment"),
                     first.alias("_first"))
            .where(~F.col("_first") & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
            .drop("_first"))


def customer_as_of(spark: SparkSession, data_dir: str, day: str = "2025-02-15") -> DataFrame:
    """Every customer as the warehouse knew it on ``day``."""
    rp = build(spark, data_dir, ["customer"], with_fact=False)
    return valid_on(customer_versions_named(rp), day).select(
        "customer_id", "customer_name", "segment_name", "eff_start_date")


def _geo_chain(rp: Replay) -> DataFrame:
    """Each city version with the state, region and country rows its keys lead to."""
    st = rp.dims["state"].select("state_key", "state_name", "region_key",
                                 F.col("is_current").alias("_s_cur"))
    rg = rp.dims["region"].select("region_key", "region_name", "country_key",
                                  F.col("is_current").alias("_r_cur"))
    co = rp.dims["country"].select("country_key", "country_name", F.col("is_current").alias("_c_cur"))
    return (rp.dims["city"].join(st, "state_key", "left").join(rg, "region_key", "left")
            .join(co, "country_key", "left"))


def geo_hierarchy_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current city with its state, region and country reached through the parent keys."""
    rp = build(spark, data_dir, ["city"], with_fact=False)
    chain = _geo_chain(rp).where("is_current")
    all_cur = (F.coalesce(F.col("_s_cur"), F.lit(False)) & F.coalesce(F.col("_r_cur"), F.lit(False))
               & F.coalesce(F.col("_c_cur"), F.lit(False)))
    return chain.select("postal_code", "city_name", "state_name", "region_name", "country_name",
                        all_cur.alias("parent_current"))


def geo_hierarchy_as_of(spark: SparkSession, data_dir: str, day: str = "2025-02-01") -> DataFrame:
    """The geography chain as valid on ``day``, taking each level's version valid then."""
    rp = build(spark, data_dir, ["city"], with_fact=False)
    city = valid_on(rp.dims["city"], day)
    state_by_key = rp.dims["state"].select("state_key", "state_name")
    st_on = valid_on(rp.dims["state"], day).select("state_name", F.col("region_key").alias("_rk"))
    region_by_key = rp.dims["region"].select(F.col("region_key").alias("_rk"), "region_name")
    rg_on = valid_on(rp.dims["region"], day).select("region_name", F.col("country_key").alias("_ck"))
    country_by_key = rp.dims["country"].select(F.col("country_key").alias("_ck"), "country_name")
    out = (city.join(state_by_key, "state_key", "left")
           .join(st_on, "state_name", "left")
           .join(region_by_key, "_rk", "left")
           .join(rg_on, "region_name", "left")
           .join(country_by_key, "_ck", "left"))
    return out.select("postal_code", "city_name", "state_name",
                      F.when(F.col("_rk").isNotNull(), F.col("region_name")).alias("region_name"),
                      "country_name")


def dimension_snapshot_diff(spark: SparkSession, data_dir: str, before: str = "2025-02-01",
                            after: str = "2025-03-01") -> DataFrame:
    """Products valid at ``after`` compared with ``before``: added, changed or same."""
    rp = build(spark, data_dir, ["product"], with_fact=False)
    p = rp.dims["product"]
    a = valid_on(p, before).select("product_id", F.col("product_key").alias("_ka"),
                                   F.col("product_name").alias("name_before"))
    b = valid_on(p, after).select("product_id", F.col("product_key").alias("_kb"),
                                  F.col("product_name").alias("name_after"))
    j = b.join(a, "product_id", "left")
    status = (F.when(F.col("_ka").isNull(), F.lit("added"))
              .when(F.col("_ka") != F.col("_kb"), F.lit("changed")).otherwise(F.lit("same")))
    return j.select("product_id", status.alias("status"), "name_before", "name_after")


def product_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: versions, renames, moves between subcategories, parent-only cascades, last change."""
    rp = build(spark, data_dir, ["product"], with_fact=False)
    sub = rp.dims["subcategory"].select("subcategory_key", "subcategory_name")
    v = rp.dims["product"].join(sub, "subcategory_key", "left")
    w = Window.partitionBy("product_id").orderBy("eff_start_date")
    pn, ps = F.lag("product_name").over(w), F.lag("subcategory_name").over(w)
    has_prev = F.lag("eff_start_date").over(w).isNotNull()
    pairs = v.select(
        "product_id", "eff_start_date", has_prev.alias("_pair"),
        (has_prev & ~F.col("product_name").eqNullSafe(pn)).alias("_rename"),
        (has_prev & ~F.col("subcategory_name").eqNullSafe(ps)).alias("_move"),
        (has_prev & F.col("product_name").eqNullSafe(pn) & F.col("subcategory_name").eqNullSafe(ps)).alias("_cascade"),
    )
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum(F.col("_rename").cast("bigint")).alias("renames"),
        F.sum(F.col("_move").cast("bigint")).alias("moves"),
        F.sum(F.col("_cascade").cast("bigint")).alias("cascades"),
        F.max(F.when(F.col("_pair"), F.col("eff_start_date"))).alias("last_change"),
    )


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken version-history rules per dimension and business key; a correct build returns no rows."""
    rp = build(spark, data_dir, with_fact=False)
    return history_violations(rp.dims)


def history_violations(dims: dict[str, DataFrame]) -> DataFrame:
    """Rules: one current row, it is the last, it is open-ended, versions abut, no negative length."""
    out = None
    open_end = F.lit(OPEN_END).cast("date")
    for spec in DIMENSIONS:
        d = dims[spec.table]
        bk = F.col(spec.business_key).cast("string")
        w = Window.partitionBy(spec.business_key).orderBy("eff_start_date", spec.key)
        nxt_start = F.lead("eff_start_date").over(w)
        is_last = nxt_start.isNull() & F.lead(spec.key).over(w).isNull()
        v = d.select(
            bk.alias("business_key"), "is_current", "eff_start_date", "eff_end_date",
            is_last.alias("_last"), nxt_start.alias("_next"))
        per_key = v.groupBy("business_key").agg(
            F.sum(F.col("is_current").cast("int")).alias("_cur"),
            F.max((F.col("is_current") & ~F.col("_last")).cast("int")).alias("_cur_not_last"),
            F.max(((F.col("is_current") & (F.col("eff_end_date") != open_end))
                   | (~F.col("is_current") & (F.col("eff_end_date") == open_end))).cast("int")).alias("_open"),
            F.max((~F.col("_last") & ~F.col("is_current")
                   & (F.col("eff_end_date") != F.col("_next"))).cast("int")).alias("_gap"),
            F.max((F.col("eff_start_date") > F.col("eff_end_date")).cast("int")).alias("_neg"),
        )
        rules = F.array(
            F.when(F.col("_cur") != 1, F.lit("current_count")),
            F.when(F.col("_cur_not_last") == 1, F.lit("current_not_last")),
            F.when(F.col("_open") == 1, F.lit("open_end")),
            F.when(F.col("_gap") == 1, F.lit("gap_or_overlap")),
            F.when(F.col("_neg") == 1, F.lit("negative_length")),
        )
        broken = per_key.select(F.lit(spec.table).alias("table_name"), "business_key",
                                F.explode(F.array_compact(rules)).alias("rule"))
        out = broken if out is None else out.unionByName(broken)
    return out


def orphan_current_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current child versions still pointing at a closed parent version (the child was absent when its parent changed)."""
    rp = build(spark, data_dir, with_fact=False)
    out = None
    for spec in VERSIONED:
        if not spec.parent:
            continue
        pspec = BY_NAME[spec.parent]
        parent = rp.dims[spec.parent].where(~F.col("is_current")).select(
            spec.parent_key, F.col(pspec.business_key).alias("parent_name"),
            F.col("eff_end_date").alias("parent_closed_on"))
        o = rp.dims[spec.table].where("is_current").join(parent, spec.parent_key).select(
            F.lit(spec.table).alias("table_name"), F.col(spec.business_key).alias("business_key"),
            "parent_name", "parent_closed_on")
        out = o if out is None else out.unionByName(o)
    return out


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the declared primary keys, foreign keys and the one-current-version rule."""
    rp = build(spark, data_dir)
    return key_checks(rp.dims, rp.calendar, rp.fact)


def key_checks(dims: dict[str, DataFrame], calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Counts per (table, check); every count is 0 for a correct warehouse."""
    parts = []

    def pk(table: str, df: DataFrame, key: str):
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        bad = dup.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n")).otherwise(0)).alias("v"))
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit("primary_key").alias("check_name"),
                                F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")))

    for spec in DIMENSIONS:
        pk(spec.table, dims[spec.table], spec.key)
    pk("date", calendar, "date_key")
    pk("fact_sales", fact, "row_id")

    def fk(table: str, df: DataFrame, refs: list[tuple[str, DataFrame, str]]):
        flagged = df.select(*[c for c, _, _ in refs])
        miss = F.lit(False)
        for col, parent, pkey in refs:
            keys = parent.select(F.col(pkey).alias(col)).distinct().withColumn(f"_ok_{col}", F.lit(True))
            flagged = flagged.join(keys, col, "left")
            miss = miss | F.col(f"_ok_{col}").isNull()
        parts.append(flagged.agg(F.sum(miss.cast("bigint")).alias("v")).select(
            F.lit(table).alias("table_name"), F.lit("foreign_key").alias("check_name"),
            F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")))

    for spec in VERSIONED:
        if spec.parent:
            fk(spec.table, dims[spec.table], [(spec.parent_key, dims[spec.parent], spec.parent_key)])
    cal = calendar.select("date_key")
    fk("fact_sales", fact, [
        ("order_date_key", cal, "date_key"), ("ship_date_key", cal, "date_key"),
        ("customer_key", dims["customer"], "customer_key"), ("product_key", dims["product"], "product_key"),
        ("city_key", dims["city"], "city_key"), ("ship_mode_key", dims["ship_mode"], "ship_mode_key"),
    ])
    for spec in DIMENSIONS:
        per_key = dims[spec.table].groupBy(spec.business_key).agg(
            F.sum(F.col("is_current").cast("int")).alias("c"))
        parts.append(per_key.agg(F.sum((F.col("c") != 1).cast("bigint")).alias("v")).select(
            F.lit(spec.table).alias("table_name"), F.lit("one_current").alias("check_name"),
            F.coalesce(F.col("v"), F.lit(0)).cast("bigint").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_snapshot_diff(spark: SparkSession, data_dir: str, before: str = "2025-03-01",
                       after: str = "2025-03-02") -> DataFrame:
    """The fact after ``after`` against the fact after ``before``: added, changed, or rebound rows."""
    rp = build(spark, data_dir)
    f1 = fact_state_after(rp.fact_log, before)
    f2 = fact_state_after(rp.fact_log, after)
    values = ["order_id", "order_date_key", "ship_date_key", "quantity", "sales", "discount", "profit"]
    keys = ["customer_key", "product_key", "city_key", "ship_mode_key"]
    old = f1.select("row_id", F.lit(True).alias("_in_old"), *[F.col(c).alias(f"_old_{c}") for c in values + keys])
    j = f2.join(old, "row_id", "left")

    def diff(cols):
        out = F.lit(False)
        for c in cols:
            out = out | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        return out

    status = (F.when(F.col("_in_old").isNull(), F.lit("added"))
              .when(diff(values), F.lit("changed"))
              .when(diff(keys), F.lit("rebound")))
    return (j.select("row_id", status.alias("status"), F.col("_old_sales").alias("sales_before"),
                     F.col("sales").alias("sales_after"))
            .where(F.col("status").isNotNull()))


def fact_rebinding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose reload pointed them at a different customer or product version."""
    rp = build(spark, data_dir)
    w = Window.partitionBy("row_id").orderBy(NIGHT)
    log = rp.fact_log.select("row_id", NIGHT, "customer_key", "product_key",
                             F.lag("customer_key").over(w).alias("_old_c"),
                             F.lag("product_key").over(w).alias("_old_p"))
    log = log.where(F.col("_old_c").isNotNull())
    c_changed = F.col("customer_key") != F.col("_old_c")
    p_changed = F.col("product_key") != F.col("_old_p")
    log = log.where(c_changed | p_changed).withColumn(
        "dimension", F.when(c_changed & p_changed, F.lit("both"))
        .when(c_changed, F.lit("customer")).otherwise(F.lit("product")))
    cs = rp.dims["customer"].select("customer_key", "eff_start_date")
    ps = rp.dims["product"].select("product_key", "eff_start_date")
    j = (log.join(cs.withColumnRenamed("customer_key", "_old_c").withColumnRenamed("eff_start_date", "_oc"), "_old_c", "left")
         .join(cs.withColumnRenamed("eff_start_date", "_nc"), "customer_key", "left")
         .join(ps.withColumnRenamed("product_key", "_old_p").withColumnRenamed("eff_start_date", "_op"), "_old_p", "left")
         .join(ps.withColumnRenamed("eff_start_date", "_np"), "product_key", "left"))
    is_p = F.col("dimension") == "product"
    return j.select("row_id", NIGHT, "dimension",
                    F.when(is_p, F.col("_op")).otherwise(F.col("_oc")).alias("old_version_start"),
                    F.when(is_p, F.col("_np")).otherwise(F.col("_nc")).alias("new_version_start"))


def load_counts(spark: SparkSession, data_dir: str, night: str = "2025-03-02") -> DataFrame:
    """What ``night``'s load did per table: inserted, expired, updated and skipped rows."""
    rp = build(spark, data_dir)
    n = _date(night)
    zero = F.lit(0).cast("bigint")
    parts = []
    for spec in DIMENSIONS:
        d = rp.dims[spec.table].where((F.col("eff_start_date") == n) | (F.col("eff_end_date") == n))
        parts.append(d.select(
            F.lit(spec.table).alias("table_name"),
            (F.col("eff_start_date") == n).cast("bigint").alias("inserted"),
            ((F.col("eff_end_date") == n) & ~F.col("is_current")).cast("bigint").alias("expired"),
            zero.alias("updated"), zero.alias("skipped")))
        t = rp.members[spec.table].where((F.col(NIGHT) == n) & F.col("skipped"))
        parts.append(t.select(F.lit(spec.table).alias("table_name"), zero.alias("inserted"),
                              zero.alias("expired"), zero.alias("updated"),
                              F.lit(1).cast("bigint").alias("skipped")))
    log = rp.fact_log.where(F.col(NIGHT) == n)
    parts.append(log.select(F.lit("fact_sales").alias("table_name"), F.col("is_new").cast("bigint").alias("inserted"),
                            zero.alias("expired"), (~F.col("is_new")).cast("bigint").alias("updated"),
                            zero.alias("skipped")))
    rej = rp.rejected().where(F.col(NIGHT) == n)
    parts.append(rej.select(F.lit("fact_sales").alias("table_name"), zero.alias("inserted"), zero.alias("expired"),
                            zero.alias("updated"), F.lit(1).cast("bigint").alias("skipped")))
    tables = [s.table for s in DIMENSIONS] + ["fact_sales"]
    base = rp.calendar.sparkSession.createDataFrame(
        [(t, 0, 0, 0, 0) for t in tables], "table_name string, inserted long, expired long, updated long, skipped long")
    out = base
    for p in parts:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(*[F.sum(c).cast("bigint").alias(c)
                                           for c in ("inserted", "expired", "updated", "skipped")])
