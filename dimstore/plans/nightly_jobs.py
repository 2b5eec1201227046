"""Jobs around the nightly load: one night onto a built warehouse, a repeated night, and incoming files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.plans.nightly import TABLES, commit_tables, empty_warehouse, load_and_commit, replay_tables
from dimstore.plans.replay import replay
from dimstore.plans.store import WarehouseStore
from dimstore.plans.warehouse_jobs import build
from dimstore.session import scratch_path
from dimstore.sources.csv_text import accepted_records, parse_lines
from dimstore.sources.landing import night_extract, night_rows, refresh_landing
from dimstore.sources.tables import read_sales_rows, read_table

NIGHT = "extract_date"
CHANGE_COLUMNS = ["inserted", "expired", "updated"]


def _table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name in TABLES:
        df = tables[name]
        has_current = "is_current" in df.columns
        parts.append(df.agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            (F.sum(F.col("is_current").cast("bigint")) if has_current else F.lit(None)).cast("bigint").alias("current_count"),
        ).select(F.lit(name).alias("table_name"), "row_count",
                 F.coalesce("current_count", F.lit(0) if has_current else F.lit(None)).cast("bigint").alias("current_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_load(spark: SparkSession, data_dir: str, night: str = "2025-03-31",
                   store_root: str | None = None) -> DataFrame:
    """Load ``night`` onto the warehouse built from all earlier nights; row and current counts per table after it.

    The earlier state is replayed and committed to a store first.  The landing table below the
    store's folder is then replaced with the night's lines, and the night is loaded parent first
    and committed as one new state.
    """
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    sales_rows = read_sales_rows(spark, data_dir)
    before = replay(sales_rows.where(F.col(NIGHT) < F.lit(night).cast("date")))
    commit_tables(store, replay_tables(before), night)
    refresh_landing(night_extract(sales_rows, night), f"{store.root}/landing")
    result = load_and_commit(store, night_rows(sales_rows, night), night)
    return _table_counts(result.tables)


def warehouse_first_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Create the warehouse where none exists and load the earliest night into it; rows of each table before and after."""
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    sales_rows = read_sales_rows(spark, data_dir)
    first = sales_rows.agg(F.min(NIGHT)).first()[0]
    created = _table_counts(commit_tables(store, empty_warehouse(spark), first)).select("table_name", F.col("row_count").alias("rows_created"))
    refresh_landing(night_extract(sales_rows, first), f"{store.root}/landing")
    loaded = load_and_commit(store, night_rows(sales_rows, first), first)
    return created.join(_table_counts(loaded.tables), "table_name")


def _differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of two tables with the same columns, and how many rows one of them has and the other lacks; a digest stands for each row."""
    row = F.unhex(F.sha2(F.to_json(F.struct(*before.columns)), 256)).alias("row")
    sides = before.select(row, F.lit(1).alias("b"), F.lit(0).alias("a")).union(after.select(row, F.lit(0), F.lit(1)))
    rows = sides.groupBy("row").agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    total = lambda column, name: F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name)
    return rows.agg(total("b", "rows_before"), total("a", "rows_after"), total(F.abs(F.col("b") - F.col("a")), "changed_rows"))


def reload_unchanged_night(spark: SparkSession, data_dir: str, night: str = "2025-03-31",
                           store_root: str | None = None) -> DataFrame:
    """Load an already loaded night again and show per table that nothing changed."""
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    sales_rows = read_sales_rows(spark, data_dir)
    before = commit_tables(store, replay_tables(build(spark, data_dir)), night)
    after = load_and_commit(store, night_rows(sales_rows, night), night).tables
    parts = [_differences(before[name], after[name]).select(F.lit(name).alias("table_name"), "*") for name in TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incoming_landing(lines: DataFrame) -> DataFrame:
    """Accepted incoming records as landing rows, each with the night its file name carries."""
    acc = accepted_records(parse_lines(lines))
    night = F.to_date(F.regexp_extract("file_name", r"sales_([0-9]{8})", 1), "yyyyMMdd")
    return acc.withColumn(NIGHT, night).withColumnRenamed("file_name", "source_file")


def incoming_nightly_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load the incoming CSV files night by night after all landed nights; changes per night and table."""
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    commit_tables(store, replay_tables(build(spark, data_dir)), "2025-03-31")
    lines = read_table(spark, data_dir, "extract_lines")
    nights = [r[0] for r in lines.select(
        F.to_date(F.regexp_extract("file_name", r"sales_([0-9]{8})", 1), "yyyyMMdd").alias("d"))
        .where(F.col("d").isNotNull()).distinct().orderBy("d").collect()]
    landing = incoming_landing(lines).persist()
    reports = []
    for night in nights:
        rows = landing.where(F.col(NIGHT) == F.lit(night))
        result = load_and_commit(store, rows, night)
        reports.append(result.counts.where(F.col("table_name") != "date").select(
            F.lit(night).alias(NIGHT), "table_name", *CHANGE_COLUMNS))
    landing.unpersist()
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
