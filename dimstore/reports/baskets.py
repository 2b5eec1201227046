"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.plans.warehouse_jobs import build
from dimstore.session import saved_table

# Products of one order that one row holds; a larger order is cut into blocks, and its pairs of blocks are dealt out.
BLOCK = 256


def pairs_within(items: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """(a, b, together): how many groups hold both ``a`` and ``b``, a < b.  ``items`` has each item of a group once."""
    blocks = items.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    dealt = items.join(blocks, group).withColumn("_block", F.pmod(F.xxhash64(item), F.col("_blocks")))
    lists = dealt.groupBy(group, "_blocks", "_block").agg(F.collect_list(item).alias("_items"))
    within = lists.select(F.col("_items").alias("_a"), F.col("_items").alias("_b"))
    large = saved_table(lists.where("_blocks > 1"), "large-groups")
    left, right = (large.select(group, F.col("_block").alias(f"_n{side}"), F.col("_items").alias(side)) for side in ("_a", "_b"))
    across = left.join(right, group).where("_n_a < _n_b").select("_a", "_b")
    one_side = within.withColumn("_own", F.lit(True)).unionByName(across.withColumn("_own", F.lit(False)))
    pairs = one_side.select("_own", F.explode("_a").alias("x"), "_b").select("_own", "x", F.explode("_b").alias("y"))
    pairs = pairs.where((F.col("x") < F.col("y")) | (~F.col("_own") & (F.col("x") > F.col("y"))))
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count(F.lit(1)).alias("together"))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of products found in one order, with how much more often than chance that happens (lift)."""
    rp = build(spark, data_dir)
    lines = rp.fact.where(F.col("order_id").isNotNull()).select("order_id", "product_key").distinct()
    items = saved_table(lines.join(rp.dims["product"].select("product_key", "product_id"), "product_key").select("order_id", "product_id").distinct(), "baskets")
    n = items.agg(F.countDistinct("order_id")).first()[0]
    orders = saved_table(items.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders")), "product-orders")
    of = lambda side: orders.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
    pairs = pairs_within(items, "order_id", "product_id").toDF("product_a", "product_b", "orders_together")
    lift = F.col("orders_together") * F.lit(float(n)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(of("a"), "product_a").join(of("b"), "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
