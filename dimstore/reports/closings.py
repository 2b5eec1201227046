"""How landed lines and booked revenue add up over time.

Both reports read the fact log, which has every line that entered the fact with the night it was
replaced on, instead of one state of the fact for each date in question.  Money is added as
decimals, so that what is taken away again leaves nothing behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstore.functions.cleaning import date_from_key
from dimstore.plans.replay import NIGHT
from dimstore.plans.warehouse_jobs import build


def _money(column: str) -> Column:
    return F.col(column).cast("decimal(38,10)")


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order month's lines and revenue at every month-end closing, and what changed since the one before.

    A closing is the last loaded night of a calendar month.  A line is booked at the closing of the month
    that loaded it, unless it was replaced within that month, and taken back at the closing of the month
    that replaced it; these signed changes are summed up to each closing.
    """
    rp = build(spark, data_dir)
    closings = [r[0] for r in rp.nights.groupBy(F.trunc(NIGHT, "month")).agg(F.max(NIGHT).alias("closing")).select("closing").collect()]
    closings = F.array(*map(F.lit, sorted(closings)))  # one for each month
    closing_of = lambda night: F.get(F.filter(closings, lambda c: c >= night), F.lit(0))
    held = rp.fact_log.select("row_id", NIGHT, F.trunc(date_from_key("order_date_key"), "month").alias("order_month"), _money("revenue").alias("revenue"),
                              closing_of(F.col(NIGHT)).alias("booked"), closing_of(F.col("replaced_on")).alias("taken_back"))
    held = held.where("taken_back IS NULL OR taken_back > booked")
    before = F.lag(F.struct("order_month", "revenue")).over(Window.partitionBy("row_id").orderBy(NIGHT))
    held = held.withColumn("before", before)
    differs = F.col("before").isNotNull() & ~F.col("before").eqNullSafe(F.struct("order_month", "revenue"))
    booked = F.struct(F.col("booked").alias("at"), F.lit(1).alias("lines"), F.col("revenue").alias("amount"),
                      F.col("before").isNull().cast("long").alias("added"), differs.cast("long").alias("changed"))
    taken_back = F.struct(F.col("taken_back").alias("at"), F.lit(-1).alias("lines"), (-F.col("revenue")).cast("decimal(38,10)").alias("amount"),
                          F.lit(0).cast("long").alias("added"), F.lit(0).cast("long").alias("changed"))
    changes = (held.select("order_month", F.explode(F.array(booked, taken_back)).alias("c")).select("order_month", "c.*").where("at IS NOT NULL")
               .groupBy("order_month", "at").agg(*(F.sum(c).alias(c) for c in ("lines", "amount", "added", "changed"))))
    later = F.explode(F.filter(closings, lambda c: c >= F.col("at"))).alias("closing_date")
    own = lambda c: F.coalesce(F.sum(F.when(F.col("at") == F.col("closing_date"), F.col(c))), F.lit(0)).cast("long")
    return changes.select("*", later).groupBy("closing_date", "order_month").agg(
        F.sum("lines").alias("line_count"), F.sum("amount").cast("double").alias("revenue"),
        own("added").alias("added_lines"), own("changed").alias("changed_lines")).where("line_count > 0")


def landed_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per night, how many landed lines stand in the fact, were replaced, were outranked within their night, or were rejected.

    Every accepted line that is not in the fact log was outranked, so two sums by night are enough.
    """
    rp = build(spark, data_dir)
    sums = [F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(_money("sales")), F.lit(0)).cast("decimal(38,10)").alias("sales")]
    landed = rp.resolved.groupBy(NIGHT, F.when(F.col("reason").isNull(), "outranked").otherwise("rejected").alias("fate")).agg(*sums)
    entered = rp.fact_log.groupBy(NIGHT, F.when(F.col("replaced_on").isNull(), "current").otherwise("replaced").alias("fate")).agg(*sums)
    less = entered.select(NIGHT, F.lit("outranked").alias("fate"), (-F.col("row_count")).alias("row_count"), (-F.col("sales")).alias("sales"))
    return (landed.unionByName(entered).unionByName(less).groupBy(NIGHT, "fate")
            .agg(F.sum("row_count").alias("row_count"), F.sum("sales").cast("double").alias("sales")).where("row_count > 0"))
