"""Fixed schemas of the landing table and the warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 text columns of a sales extract, in file order.
LANDED_TEXT_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode",
    "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "region",
    "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit",
]

LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDED_TEXT_COLUMNS])

FACT_COLUMNS = [
    "row_id", "order_id", "order_date_key", "ship_date_key",
    "customer_key", "product_key", "city_key", "ship_mode_key",
    "quantity", "sales", "discount", "discount_amount", "revenue", "profit",
]

FACT_SCHEMA = T.StructType(
    [T.StructField("row_id", T.StringType()), T.StructField("order_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in FACT_COLUMNS[2:9]]
    + [T.StructField(c, T.DoubleType()) for c in FACT_COLUMNS[9:]]
)

# Open end of a current version.
OPEN_END = "9999-12-31"
