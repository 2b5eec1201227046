"""Unsupervised scoring and forecasting over the landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.operators.staging import stage_sales
from dimstore.sources.tables import read_sales_rows

# Measures scored for unusualness: amount, discount rate, and margin (profit per unit of sales).
SCORED = ["sales", "discount", "margin"]


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual each landed line is for its product and for its customer.

    For sales, discount and margin the line's robust z-score is taken against
    its product's lines and against its customer's lines (distance from the
    group median in units of 1.4826 x the median absolute deviation, whose
    quantiles come from a mergeable sketch).  ``score`` is the largest of the
    six.  The groups' statistics come from their valid lines; a measure that a line
    lacks, and a group without spread, scores 0.
    """
    out = stage_sales(read_sales_rows(spark, data_dir)).withColumn(
        "margin", F.when(F.col("sales") != 0, F.col("profit") / F.col("sales")))
    lines = out.where("valid")
    for group in ("product_id", "customer_id"):
        tag = group.split("_")[0]
        med = lines.groupBy(group).agg(
            *[F.percentile_approx(m, 0.5, 1000).alias(f"_{tag}_med_{m}") for m in SCORED])
        dev = lines.join(med, group).groupBy(group).agg(
            *[F.percentile_approx(F.abs(F.col(m) - F.col(f"_{tag}_med_{m}")), 0.5, 1000).alias(f"_{tag}_mad_{m}")
              for m in SCORED])
        out = out.join(med, group, "left").join(dev, group, "left")
        for m in SCORED:
            spread = F.col(f"_{tag}_mad_{m}") * 1.4826
            z = F.when(spread > 0,
                       F.abs(F.col(m) - F.col(f"_{tag}_med_{m}")) / spread).otherwise(F.lit(0.0))
            out = out.withColumn(f"{tag}_z_{m}", F.coalesce(z, F.lit(0.0)))
    zs = [f"{t}_z_{m}" for t in ("product", "customer") for m in SCORED]
    return out.select("extract_date", "source_file", "line_no", "row_id", "product_id", "customer_id",
                      "sales", "discount", "profit", *zs, F.greatest(*[F.col(z) for z in zs]).alias("score"))


def daily_demand_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 14,
                          half_life_days: int = 28) -> DataFrame:
    """Daily units per category for the ``horizon_days`` after the last landed night.

    Demand is counted by order date over valid lines, deduplicated to the
    latest line of each row_id so that corrections are not counted twice.  A
    day's forecast is the weighted mean of all earlier days of the same
    weekday since the category's first sale (days without sales count as 0);
    a day's weight halves every ``half_life_days``, so recent demand leads.
    """
    typed = stage_sales(read_sales_rows(spark, data_dir), keep=["category"]).where("valid AND category IS NOT NULL")
    last_night = F.lit(typed.agg(F.max("extract_date")).first()[0]).cast("date")
    latest = (typed.groupBy("row_id").agg(F.max_by(F.struct("order_date", "category", "quantity"),
                                                   F.struct("extract_date", "source_file", "line_no")).alias("w"))
              .select("w.*").where(F.col("order_date") <= last_night))
    daily = latest.groupBy("category", "order_date").agg(F.sum("quantity").alias("units"))
    days = daily.groupBy("category").agg(F.min("order_date").alias("first")).select(
        "category", F.explode(F.sequence("first", last_night)).alias("order_date"))
    weight = F.pow(F.lit(0.5), F.datediff(last_night, "order_date") / half_life_days)
    usual = (days.join(daily, ["category", "order_date"], "left")
             .groupBy("category", F.dayofweek("order_date").alias("weekday"))
             .agg((F.sum(weight * F.coalesce("units", F.lit(0))) / F.sum(weight)).alias("units_forecast")))
    ahead = daily.select("category").distinct().select("category", F.explode(F.sequence(
        F.date_add(last_night, 1), F.date_add(last_night, horizon_days))).alias("forecast_date"))
    return (ahead.withColumn("weekday", F.dayofweek("forecast_date")).join(usual, ["category", "weekday"], "left")
            .select("category", "forecast_date", F.coalesce("units_forecast", F.lit(0.0)).alias("units_forecast")))
