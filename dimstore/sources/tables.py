"""Named Parquet tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimstore.schema import LANDED_TEXT_COLUMNS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_sales_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed extract rows: 21 text columns plus extract_date, source_file and line_no."""
    return read_table(spark, data_dir, "sales_rows").select(
        *LANDED_TEXT_COLUMNS, "extract_date", "source_file", "line_no"
    )
