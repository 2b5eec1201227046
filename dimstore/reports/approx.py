"""Approximate answers with stated error bounds, from mergeable sketches and map-side aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.operators.staging import stage_sales
from dimstore.sources.tables import read_sales_rows

# Theta sketches keep 2**16 hashes: exact up to that many customers, then with a standard error of 0.4%,
# so a 2% bound is five standard errors away.
DISTINCT_LOG_ENTRIES = 16
# Quantile sketch accuracy: rank error at most 1 / 10,000 of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct buying customers per order month and country, estimated with theta sketches within 2%."""
    typed = stage_sales(read_sales_rows(spark, data_dir)).where("valid")
    rows = typed.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
    return rows.groupBy(F.trunc("order_date", "month").alias("month"), "country").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", DISTINCT_LOG_ENTRIES)).cast("double").alias("customers"))


def approx_sales_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile line sales per category from a quantile sketch."""
    typed = stage_sales(read_sales_rows(spark, data_dir), keep=["category"])
    rows = typed.where(F.col("valid") & F.col("category").isNotNull())
    q = F.percentile_approx("sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    g = rows.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return g.select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def approx_top_products(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Products holding at least ``share`` of all units sold, with their units.

    Units per product are summed exactly with a map-side-combined aggregation:
    one row per product reaches the shuffle from each task, so the exact sum
    costs no more than a sketch would and has no error.
    """
    typed = stage_sales(read_sales_rows(spark, data_dir)).where("valid AND product_id IS NOT NULL")
    per = typed.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    total = typed.agg(F.sum("quantity")).first()[0] or 0
    return per.where(F.col("units") >= F.lit(share * total)).select(
        "product_id", F.col("units").cast("double").alias("est_units"))
