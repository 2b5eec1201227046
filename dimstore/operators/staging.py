"""Staging: trim landed text and type the sales lines.

Staging never filters rows.  Values that cannot be typed become NULL and the
``valid`` flag says whether a line carries everything the fact needs.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstore.functions.cleaning import (
    parse_mdy_date,
    parse_number,
    parse_whole_number,
    trim_spaces,
)
from dimstore.schema import LANDED_TEXT_COLUMNS

POSITION_COLUMNS = ["extract_date", "source_file", "line_no"]

# Hash of a line's whole landed text: tells lines landed at one position apart.
TEXT_HASH = "text_hash"

STAGED_SALES_COLUMNS = [
    "extract_date", "source_file", "line_no", "row_id", "order_id", "order_date", "ship_date",
    "customer_id", "product_id", "country", "region", "state", "city", "postal_code", "ship_mode",
    "quantity", "sales", "discount", "discount_amount", "revenue", "profit", "valid",
]

# Columns that must be typed for a line to be loadable into the fact.
REQUIRED_FOR_FACT = ["row_id", "order_date", "ship_date", "sales", "quantity", "discount", "profit"]


def trim_landed(landing: DataFrame, position: list[str] | None = None) -> DataFrame:
    """All 21 landed text columns trimmed of outer spaces, plus the row's position columns."""
    position = POSITION_COLUMNS if position is None else position
    text = [trim_spaces(c).alias(c) for c in LANDED_TEXT_COLUMNS]
    return landing.select(*[c for c in position if c in landing.columns], *text)


def with_text_hash(landing: DataFrame) -> DataFrame:
    """``landing`` with a hash of its text columns, in which NULL and empty text differ."""
    return landing.withColumn(TEXT_HASH, F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in LANDED_TEXT_COLUMNS]))


def derived_amounts() -> dict[str, Column]:
    """Amounts of a typed line that follow from its others."""
    return {"discount_amount": F.col("sales") * F.col("discount"), "revenue": F.col("sales")}


def valid_line() -> Column:
    """Whether a typed line carries everything that the fact needs."""
    return reduce(and_, [F.col(c).isNotNull() for c in REQUIRED_FOR_FACT])


def stage_sales(landing: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed row per landed row (duplicates kept), with a ``valid`` flag.

    ``keep`` names further landed text columns to carry along, trimmed.  A text
    hash (:func:`with_text_hash`) is carried along when there is one.
    """
    t = trim_spaces
    sales = parse_number("sales")
    discount = parse_number("discount")
    typed = landing.select(
        *[c for c in (*POSITION_COLUMNS, TEXT_HASH) if c in landing.columns],
        t("row_id").alias("row_id"),
        t("order_id").alias("order_id"),
        parse_mdy_date("order_date").alias("order_date"),
        parse_mdy_date("ship_date").alias("ship_date"),
        t("customer_id").alias("customer_id"),
        t("product_id").alias("product_id"),
        t("country").alias("country"),
        t("region").alias("region"),
        t("state").alias("state"),
        t("city").alias("city"),
        t("postal_code").alias("postal_code"),
        t("ship_mode").alias("ship_mode"),
        parse_whole_number("quantity").alias("quantity"),
        sales.alias("sales"),
        discount.alias("discount"),
        (sales * discount).alias("discount_amount"),
        sales.alias("revenue"),
        parse_number("profit").alias("profit"),
        *[t(c).alias(c) for c in (keep or [])],
    )
    return typed.withColumn("valid", valid_line())


def sql_trim(c: str) -> str:
    return f"trim({c}, ' ')"


def sql_mdy_date(c: str) -> str:
    t = sql_trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN try_cast("
            f"split_part({t}, '/', 3) || '-' || lpad(split_part({t}, '/', 1), 2, '0') || '-' || "
            f"lpad(split_part({t}, '/', 2), 2, '0') AS DATE) END")


def sql_number(c: str) -> str:
    t = sql_trim(c)
    return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') THEN CAST({t} AS DOUBLE) END"


def sql_whole_number(c: str) -> str:
    t = sql_trim(c)
    return (f"CASE WHEN regexp_full_match({t}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN CAST(round(CAST({t} AS DECIMAL(38,6))) AS BIGINT) END")


# Typed sales lines in SQL (DuckDB dialect), one row per landed row, for checking stage_sales.
STAGED_SALES_SQL = f"""
WITH typed AS (
  SELECT extract_date, source_file, line_no,
    {sql_trim('row_id')} AS row_id, {sql_trim('order_id')} AS order_id,
    {sql_mdy_date('order_date')} AS order_date, {sql_mdy_date('ship_date')} AS ship_date,
    {sql_trim('customer_id')} AS customer_id, {sql_trim('product_id')} AS product_id,
    {sql_trim('country')} AS country, {sql_trim('region')} AS region, {sql_trim('state')} AS state,
    {sql_trim('city')} AS city, {sql_trim('postal_code')} AS postal_code, {sql_trim('ship_mode')} AS ship_mode,
    {sql_whole_number('quantity')} AS quantity, {sql_number('sales')} AS sales,
    {sql_number('discount')} AS discount, {sql_number('profit')} AS profit
  FROM sales_rows)
SELECT extract_date, source_file, line_no, row_id, order_id, order_date, ship_date, customer_id, product_id,
  country, region, state, city, postal_code, ship_mode, quantity, sales, discount,
  sales * discount AS discount_amount, sales AS revenue, profit,
  (row_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL AND sales IS NOT NULL
   AND quantity IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL) AS valid
FROM typed
"""
