"""The date dimension: one row per day of a range, keyed ``yyyymmdd``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.functions.calendar import calendar_columns


def date_dimension(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive, with no cap on the range.

    Days are generated by ``spark.range`` over the day offsets, so the rows are
    produced in parallel rather than by one generator task.
    """
    days = F.datediff(F.lit(end).cast("date"), F.lit(start).cast("date")) + 1
    n = spark.range(1).select(days.alias("n")).first()["n"]
    offsets = spark.range(0, max(int(n), 0))
    d = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    cols = calendar_columns(d)
    return offsets.select(*[c.alias(name) for name, c in cols.items()])
