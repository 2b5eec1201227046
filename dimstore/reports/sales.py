"""Sales analytics over the warehouse: facts reached through their dimension versions.

Facts follow their surrogate keys to the exact version they were loaded with,
whether or not that version is still current.  Dimension tables are small
next to the fact; geography, categories, segments, ship modes and the
calendar do not grow with sales volume and are broadcast when their size is
proven small, while customers and products stay shuffle joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstore.functions.cleaning import date_from_key
from dimstore.operators.keys import dense_number
from dimstore.operators.staging import derived_amounts
from dimstore.plans.replay import Replay
from dimstore.plans.warehouse_jobs import build
from dimstore.session import broadcast_if_small, saved_table


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def facts_with_geo(rp: Replay) -> DataFrame:
    """Facts with the city, state, region and country names their city version leads to."""
    city = rp.dims["city"].select("city_key", "state_key")
    st = rp.dims["state"].select("state_key", "state_name", "region_key")
    rg = rp.dims["region"].select("region_key", "region_name", "country_key")
    co = rp.dims["country"].select("country_key", "country_name")
    geo = city.join(st, "state_key", "left").join(rg, "region_key", "left").join(co, "country_key", "left")
    return rp.fact.join(broadcast_if_small(geo, materialized=True), "city_key", "left")


def sales_by_geo_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, units, sales and profit per country and region."""
    f = facts_with_geo(build(spark, data_dir))
    month = F.trunc(date_from_key("order_date_key"), "month")
    return f.groupBy(month.alias("month"), "country_name", "region_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def sales_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and profit per state with subtotals per region, per country and a grand total."""
    f = facts_with_geo(build(spark, data_dir))
    g = f.rollup("country_name", "region_name", "state_name").agg(
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"),
        F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, "state").when(F.col("_g") == 1, "region")
             .when(F.col("_g") == 3, "country").otherwise("total"))
    return g.select(level.alias("level"), "country_name", "region_name", "state_name", "sales", "profit")


def sales_by_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly sales, profit and margin per category and subcategory of the product version sold.

    Facts are summed by product version and quarter before they meet the products.
    """
    rp = build(spark, data_dir)
    prod = rp.dims["product"].select("product_key", "subcategory_key")
    sub = rp.dims["subcategory"].select("subcategory_key", "subcategory_name", "category_key")
    cat = rp.dims["category"].select("category_key", "category_name")
    cal = broadcast_if_small(rp.calendar.select(F.col("date_key").alias("order_date_key"), "year", "quarter"))
    sums = [F.sum("sales").alias("sales"), F.sum("profit").alias("profit")]
    f = (rp.fact.join(cal, "order_date_key", "left").groupBy("product_key", "year", "quarter").agg(*sums)
         .join(prod, "product_key", "left")
         .join(broadcast_if_small(sub.join(cat, "category_key", "left"), materialized=True), "subcategory_key", "left"))
    g = f.groupBy("year", "quarter", "category_name", "subcategory_name").agg(*sums)
    return g.withColumn("margin", _ratio("profit", "sales"))


def _lag_days() -> F.Column:
    return F.datediff(date_from_key("ship_date_key"), date_from_key("order_date_key")).cast("bigint")


def ship_lag_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to shipment per ship mode and order year: lines, min, max, mean and early shipments."""
    rp = build(spark, data_dir)
    modes = broadcast_if_small(rp.dims["ship_mode"].select("ship_mode_key", "ship_mode"), materialized=True)
    f = rp.fact.join(modes, "ship_mode_key", "left").withColumn("_lag", _lag_days())
    return f.groupBy("ship_mode", F.floor(F.col("order_date_key") / 10000).cast("bigint").alias("year")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("_lag").alias("min_lag"), F.max("_lag").alias("max_lag"),
        F.avg("_lag").cast("double").alias("avg_lag"), F.sum((F.col("_lag") < 0).cast("bigint")).alias("early"))


def ship_before_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts shipped before their order date or more than 30 days after it."""
    f = build(spark, data_dir).fact.withColumn("lag_days", _lag_days())
    issue = F.when(F.col("lag_days") < 0, "before_order").when(F.col("lag_days") > 30, "over_30_days")
    return (f.select("row_id", "order_date_key", "ship_date_key", "lag_days", issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def weekend_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales ordered on weekend days, per year and month, by the calendar's weekend flag."""
    rp = build(spark, data_dir)
    cal = broadcast_if_small(rp.calendar.select(F.col("date_key").alias("order_date_key"),
                                                "year", "month", "is_weekend"))
    g = rp.fact.join(cal, "order_date_key").groupBy("year", "month").agg(
        F.sum("sales").alias("sales"),
        F.sum(F.when(F.col("is_weekend"), F.col("sales")).otherwise(F.lit(0.0))).alias("weekend_sales"))
    return g.withColumn("weekend_share", _ratio("weekend_sales", "sales"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: lines, units, sales, discount amount, profit, first order date key and last ship date key."""
    f = build(spark, data_dir).fact
    return f.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum("sales").alias("sales"),
        F.sum("discount_amount").alias("discount_amount"), F.sum("profit").alias("profit"),
        F.min("order_date_key").alias("first_order_date_key"), F.max("ship_date_key").alias("last_ship_date_key"))


def discount_profit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per discount rate: lines, sales, discount amount, profit, loss-making lines and margin."""
    f = build(spark, data_dir).fact
    g = f.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").alias("sales"),
        F.sum("discount_amount").alias("discount_amount"), F.sum("profit").alias("profit"),
        F.sum((F.col("profit") < 0).cast("bigint")).alias("loss_lines"))
    return g.withColumn("margin", _ratio("profit", "sales"))


def customer_revenue(rp: Replay) -> DataFrame:
    """Revenue per customer_id; facts are summed by customer version before they meet the customers."""
    return (rp.fact.groupBy("customer_key").agg(F.sum("revenue").alias("revenue"))
            .join(rp.dims["customer"].select("customer_key", "customer_id"), "customer_key", "left")
            .groupBy("customer_id").agg(F.sum("revenue").alias("revenue")))


def customer_totals(rp: Replay) -> DataFrame:
    """Per customer_id: first and last order date, distinct orders, lines and revenue.

    Lines are summed by order first, so that a customer with a large share of them is spread over many tasks.
    """
    sums = lambda lines: [F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"), lines.alias("lines"),
                          F.sum("revenue").alias("revenue")]
    ordered = date_from_key("order_date_key")
    orders = (rp.fact.withColumns({"first_order": ordered, "last_order": ordered})
              .groupBy("customer_key", "order_id").agg(*sums(F.count(F.lit(1))))
              .join(rp.dims["customer"].select("customer_key", "customer_id"), "customer_key", "left")
              .groupBy("customer_id", "order_id").agg(*sums(F.sum("lines"))))
    return orders.groupBy("customer_id").agg(F.count("order_id").alias("orders"), *sums(F.sum("lines"))).select(
        "customer_id", "first_order", "last_order", "orders", "lines", "revenue")


def customer_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last order date, order count, lines and lifetime revenue."""
    return customer_totals(build(spark, data_dir))


def sales_by_segment_at_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order year, by the customer's segment when the sale was loaded and now."""
    rp = build(spark, data_dir)
    seg = broadcast_if_small(rp.dims["segment"].select("segment_key", "segment_name"), materialized=True)
    cust = rp.dims["customer"]
    at_load = cust.select("customer_key", "customer_id", F.col("segment_key").alias("_sk_load"))
    now = cust.where("is_current").select("customer_id", F.col("segment_key").alias("_sk_now"))
    year = F.floor(F.col("order_date_key") / 10000).cast("bigint").alias("year")
    sums = [F.sum("facts").alias("facts"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit")]
    yearly = rp.fact.withColumn("facts", F.lit(1)).groupBy(year, "customer_key").agg(*sums)
    f = (yearly.join(at_load, "customer_key", "left").join(now, "customer_id", "left")
         .join(seg.select(F.col("segment_key").alias("_sk_load"), F.col("segment_name").alias("segment_at_load")), "_sk_load", "left")
         .join(seg.select(F.col("segment_key").alias("_sk_now"), F.col("segment_name").alias("segment_now")), "_sk_now", "left"))
    return f.groupBy("year", "segment_at_load", "segment_now").agg(*sums)


def _revenue_ranked(rp: Replay) -> DataFrame:
    """Per customer_id revenue with its rank 1..n (revenue descending, then customer_id)."""
    return dense_number(customer_revenue(rp), [F.col("revenue").desc(), F.col("customer_id").asc()], "rank")


def top_customers_by_revenue(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` customers by lifetime revenue with their current name and segment."""
    rp = build(spark, data_dir)
    best = customer_revenue(rp).orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())).cast("bigint"))
    seg = rp.dims["segment"].select("segment_key", "segment_name")
    cur = rp.dims["customer"].where("is_current").select("customer_id", "customer_name", "segment_key")
    return (ranked.join(cur, "customer_id", "left").join(seg, "segment_key", "left")
            .select("rank", "customer_id", "customer_name", "segment_name", "revenue"))


def top_products_by_category(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` products by units within each category of their current catalogue placement.

    The rank filter lets Spark cut each category to its leaders inside every
    task before the shuffle, so a large category never reaches one task whole.
    """
    rp = build(spark, data_dir)
    prod = rp.dims["product"]
    sums = [F.sum("quantity").alias("quantity"), F.sum("sales").alias("sales")]
    per = (rp.fact.groupBy("product_key").agg(*sums).join(prod.select("product_key", "product_id"), "product_key", "left")
           .groupBy("product_id").agg(*sums).withColumnRenamed("quantity", "units"))
    sub = rp.dims["subcategory"].select("subcategory_key", "category_key")
    cat = rp.dims["category"].select("category_key", "category_name")
    placement = (prod.where("is_current").select("product_id", "subcategory_key")
                 .join(broadcast_if_small(sub.join(cat, "category_key", "left"), materialized=True), "subcategory_key", "left"))
    j = per.join(placement, "product_id", "left")
    w = Window.partitionBy("category_name").orderBy(F.col("units").desc(), F.col("sales").desc(),
                                                    F.col("product_id").asc())
    return (j.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
            .select("category_name", "rank", "product_id", "units", "sales"))


def _quintile(rank: str, n: int) -> F.Column:
    """Score 5..1 for a 1-based rank among n, five groups of sizes differing by at most one, larger first."""
    q, r = divmod(n, 5)
    big = r * (q + 1)
    i = F.col(rank)
    if q == 0:
        group = i
    else:
        group = F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1).otherwise(
            F.floor((i - big - 1) / q) + r + 1)
    return (F.lit(6) - group).cast("bigint")


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer as of the last order date."""
    rp = build(spark, data_dir)
    t = saved_table(customer_totals(rp), "customer-totals")
    last = t.agg(F.max("last_order")).collect()[0][0]
    base = t.select("customer_id",
                    F.datediff(F.lit(last), F.col("last_order")).cast("bigint").alias("recency_days"),
                    F.col("orders").cast("bigint").alias("frequency"), F.col("revenue").alias("monetary"))
    n = base.count()
    r = dense_number(base, [F.col("recency_days").asc(), F.col("customer_id").asc()], "_rr")
    r = dense_number(r, [F.col("frequency").desc(), F.col("customer_id").asc()], "_fr")
    r = dense_number(r, [F.col("monetary").desc(), F.col("customer_id").asc()], "_mr")
    return r.select("customer_id", "recency_days", "frequency", "monetary",
                    _quintile("_rr", n).alias("r_score"), _quintile("_fr", n).alias("f_score"),
                    _quintile("_mr", n).alias("m_score"))


def customer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share of the largest customer, the top 1% and 10% of customers, and all customers."""
    rp = build(spark, data_dir)
    ranked = _revenue_ranked(rp)
    n = ranked.count()
    tiers = [("top_1", 1), ("top_1pct", math.ceil(n / 100)), ("top_10pct", math.ceil(n / 10)), ("all", n)]
    aggs = []
    for name, k in tiers:
        inside = F.col("rank") <= k
        aggs += [F.sum(inside.cast("bigint")).alias(f"{name}_c"),
                 F.sum(F.when(inside, F.col("revenue"))).alias(f"{name}_r")]
    totals = ranked.agg(*aggs, F.sum("revenue").alias("_total"))
    rows = F.array(*[F.struct(F.lit(name).alias("tier"), F.col(f"{name}_c").alias("customers"),
                              F.col(f"{name}_r").alias("revenue")) for name, _ in tiers])
    return totals.select(F.explode(rows).alias("t"), "_total").select(
        "t.tier", F.coalesce("t.customers", F.lit(0)).cast("bigint").alias("customers"), "t.revenue",
        F.when(F.col("_total") != 0, F.col("t.revenue") / F.col("_total")).alias("share"))


def flat_facts(rp: Replay) -> DataFrame:
    """One row per fact with every name of the dimension versions it points to.

    Names follow the stored keys upwards, whether or not those versions are still current.  Customers and
    products grow with the facts, so facts may have to move to meet them; all other names join after that.
    """
    def chain(*tables: str) -> DataFrame:
        """A dimension with the names of its parents."""
        out = None
        for table in tables:
            own = rp.dims[table].drop("eff_start_date", "eff_end_date", "is_current")
            out = own if out is None else out.join(broadcast_if_small(own, materialized=True), f"{table}_key", "left")
        return out

    flat = rp.fact.drop(*derived_amounts())
    for key, names in (("customer_key", chain("customer")), ("product_key", chain("product")), ("segment_key", chain("segment")),
                       ("subcategory_key", chain("subcategory", "category")), ("city_key", chain("city", "state", "region", "country")),
                       ("ship_mode_key", chain("ship_mode"))):
        flat = flat.join(broadcast_if_small(names, materialized=True), key, "left")
    return flat.withColumns(derived_amounts()).select(
        "row_id", "order_id", date_from_key("order_date_key").alias("order_date"), date_from_key("ship_date_key").alias("ship_date"), "ship_mode",
        "customer_id", "customer_name", "segment_name", "country_name", "region_name", "state_name", "city_name", "postal_code",
        "category_name", "subcategory_name", "product_id", "product_name",
        "quantity", "sales", "discount", "discount_amount", "revenue", "profit")


def sales_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per fact with every name of the dimension versions it points to, written as one table."""
    return saved_table(flat_facts(build(spark, data_dir)), "sales-flat")


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each month since, and for how much.

    Facts are summed by customer version and month before they meet the customers, so a customer
    with a large share of all lines is a few rows by then.
    """
    rp = build(spark, data_dir)
    month = F.trunc(date_from_key("order_date_key"), "month")
    monthly = (rp.fact.groupBy("customer_key", month.alias("month")).agg(F.sum("revenue").alias("revenue"))
               .join(rp.dims["customer"].select("customer_key", "customer_id"), "customer_key")
               .groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue")))
    since = monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    cohorts = since.groupBy("cohort_month", F.months_between("month", "cohort_month").cast("bigint").alias("months_after")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    # everyone of a cohort ordered in its first month
    size = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_after", "cohort_size", "active_customers", _ratio("active_customers", "cohort_size").alias("retention"), "revenue")


def sales_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's revenue by month beside the same month a year before, and the year to date.

    Every category has every month from the first to the last with a sale, so a month a year before is twelve rows back.
    """
    rp = build(spark, data_dir)
    placed = (rp.dims["product"].select("product_key", "subcategory_key")
              .join(rp.dims["subcategory"].select("subcategory_key", "category_key"), "subcategory_key", "left")
              .join(rp.dims["category"].select("category_key", "category_name"), "category_key", "left"))
    month = F.trunc(date_from_key("order_date_key"), "month").alias("month")
    sold = saved_table(rp.fact.groupBy("product_key", month).agg(F.sum("revenue").alias("revenue"))
                       .join(placed, "product_key", "left").groupBy("category_name", "month").agg(F.sum("revenue").alias("revenue")), "category-months")
    span = sold.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month")
    grid = sold.select("category_name").distinct().join(F.broadcast(span)).select("category_name", months).alias("g")
    same = F.col("g.category_name").eqNullSafe(F.col("s.category_name")) & (F.col("g.month") == F.col("s.month"))
    full = grid.join(sold.alias("s"), same, "left").select("g.*", F.coalesce("s.revenue", F.lit(0.0)).alias("revenue"))
    by_month = Window.partitionBy("category_name").orderBy("month")
    this_year = Window.partitionBy("category_name", F.year("month")).orderBy("month")
    return full.withColumns({"year_to_date": F.sum("revenue").over(this_year), "revenue_year_before": F.lag("revenue", 12).over(by_month)}).select(
        "category_name", "month", "revenue", "year_to_date", "revenue_year_before", _ratio("revenue", "revenue_year_before").alias("ratio"))
