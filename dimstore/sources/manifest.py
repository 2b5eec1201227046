"""The delivery manifest: which files form each night's batch, and whether they all landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstore.sources.tables import read_table

NIGHT = "extract_date"


def extract_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (night, file): deliveries, first arrival, its checksum, repeated content and late arrival."""
    files = read_table(spark, data_dir, "extract_files")
    per_file = files.groupBy(NIGHT, "file_name").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.min_by("checksum", "delivered_at").alias("checksum"),
        F.collect_set("checksum").alias("_sums"),
    )
    repeated = F.when(F.col("deliveries") > 1, F.size("_sums") == 1)
    # earliest first arrival among files of any later night: a reverse running minimum over nights
    nights = per_file.groupBy(NIGHT).agg(F.min("first_delivered_at").alias("_night_first"))
    later = Window.orderBy(F.col(NIGHT).desc()).rowsBetween(Window.unboundedPreceding, -1)
    nights = nights.select(NIGHT, F.min("_night_first").over(later).alias("_later_first"))
    out = per_file.join(F.broadcast(nights), NIGHT, "left")
    late = F.coalesce(F.col("first_delivered_at") > F.col("_later_first"), F.lit(False))
    return out.select(NIGHT, "file_name", "deliveries", "first_delivered_at", "checksum",
                      repeated.alias("repeated_content"), late.alias("late"))


def manifest_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: declared record count against records actually landed, and how often it landed."""
    files = read_table(spark, data_dir, "extract_files").where(~F.col("file_name").startswith("incoming/"))
    declared = files.groupBy("file_name").agg(
        F.min_by("declared_rows", "delivered_at").alias("declared_rows"))
    rows = read_table(spark, data_dir, "sales_rows").groupBy(F.col("source_file").alias("file_name")).agg(
        F.countDistinct("line_no").alias("_landed"), F.count(F.lit(1)).alias("_rows"))
    j = declared.join(rows, "file_name", "left")
    landed = F.coalesce(F.col("_landed"), F.lit(0)).cast("bigint")
    landings = F.when(landed == 0, F.lit(0)).otherwise(F.floor(F.col("_rows") / landed)).cast("bigint")
    status = (F.when((landed == 0) & (F.col("declared_rows") > 0), "missing")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("declared_rows") == landed, "match").otherwise("mismatch"))
    return j.select("file_name", F.col("declared_rows").cast("bigint"), landed.alias("landed_rows"),
                    landings.alias("landings"), status.alias("status"))


# Files per night with deliveries and late arrival, in SQL (DuckDB dialect), for checking extract_batch_files.
BATCH_FILES_SQL = """
WITH f AS (
  SELECT extract_date, file_name, count(*) AS deliveries, min(delivered_at) AS first_delivered_at,
    first(checksum ORDER BY delivered_at) AS checksum, count(DISTINCT checksum) AS sums
  FROM extract_files GROUP BY extract_date, file_name),
n AS (SELECT extract_date, min(first_delivered_at) AS night_first FROM f GROUP BY extract_date)
SELECT f.extract_date, f.file_name, f.deliveries, f.first_delivered_at, f.checksum,
  CASE WHEN f.deliveries > 1 THEN f.sums = 1 END AS repeated_content,
  coalesce(f.first_delivered_at > (SELECT min(n.night_first) FROM n WHERE n.extract_date > f.extract_date), false)
    AS late
FROM f
"""

# Declared against landed records per landed file, in SQL (DuckDB dialect), for checking manifest_reconcile.
MANIFEST_RECONCILE_SQL = """
WITH d AS (
  SELECT file_name, first(declared_rows ORDER BY delivered_at) AS declared_rows
  FROM extract_files WHERE NOT starts_with(file_name, 'incoming/') GROUP BY file_name),
l AS (SELECT source_file AS file_name, count(DISTINCT line_no) AS landed, count(*) AS n FROM sales_rows GROUP BY 1)
SELECT d.file_name, d.declared_rows, coalesce(l.landed, 0) AS landed_rows,
  CASE WHEN coalesce(l.landed, 0) = 0 THEN 0 ELSE l.n // l.landed END AS landings,
  CASE WHEN coalesce(l.landed, 0) = 0 AND d.declared_rows > 0 THEN 'missing'
       WHEN d.declared_rows IS NULL THEN 'undeclared'
       WHEN d.declared_rows = coalesce(l.landed, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM d LEFT JOIN l USING (file_name)
"""
