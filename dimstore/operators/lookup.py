"""Resolving sale lines to surrogate keys of current dimension versions.

Lookups are left joins so that every line keeps its row and the first failed
lookup becomes its rejection reason; accepted and rejected lines come from
one plan.  Lines find the version current after their own night's load by an
equi-join on (business key, night) against the keys-by-night tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstore.functions.cleaning import date_key
from dimstore.operators.staging import derived_amounts, valid_line
from dimstore.session import broadcast_if_small

NIGHT = "extract_date"

# Rejection reasons, in the order they are tested.
REJECT_REASONS = [
    "null_row_id", "bad_order_date", "bad_ship_date", "bad_number",
    "no_customer", "no_product", "no_city", "no_ship_mode", "date_out_of_range",
]


# Text by which a place or ship mode is looked up, and the key that it leads to.
FOUND_BY = {"postal_code": "city_key", "city": "city_key", "ship_mode": "ship_mode_key"}


def reject_reason(calendar_start: str, calendar_end: str) -> Column:
    """The first reason, in :data:`REJECT_REASONS` order, that a resolved line fails."""
    numbers_ok = (F.col("sales").isNotNull() & F.col("quantity").isNotNull()
                  & F.col("discount").isNotNull() & F.col("profit").isNotNull())
    lo, hi = F.lit(calendar_start).cast("date"), F.lit(calendar_end).cast("date")
    in_range = F.col("order_date").between(lo, hi) & F.col("ship_date").between(lo, hi)
    checks = [
        F.col("row_id").isNull(),
        F.col("order_date").isNull(),
        F.col("ship_date").isNull(),
        ~numbers_ok,
        F.col("customer_key").isNull(),
        F.col("product_key").isNull(),
        F.col("city_key").isNull(),
        F.col("ship_mode_key").isNull(),
        ~in_range,
    ]
    out = F.lit(None).cast("string")
    for cond, reason in reversed(list(zip(checks, REJECT_REASONS))):
        out = F.when(cond, F.lit(reason)).otherwise(out)
    return out


def _looked_up_by() -> Column:
    """Hash of what a line's customer and product keys depend on, in which NULL and empty text differ."""
    return F.xxhash64(NIGHT, *[F.coalesce(c, F.lit("\0")) for c in ("customer_id", "product_id")])


def with_place_keys(staged: DataFrame, city: DataFrame, ship_mode: DataFrame) -> DataFrame:
    """Staged lines with the city and ship mode keys of their night, each in place of the text it was found by."""
    placed = (staged.join(broadcast_if_small(city, materialized=True), ["postal_code", NIGHT], "left")
              .join(broadcast_if_small(ship_mode, materialized=True), ["ship_mode", NIGHT], "left")
              .withColumn("city_key", F.when(F.col("city_name") == F.col("city"), F.col("city_key"))).drop("city_name"))
    return placed.withColumns({text: F.when(F.col(key).isNull(), F.col(text)) for text, key in FOUND_BY.items()})


def with_place_text(placed: DataFrame, city: DataFrame, ship_mode: DataFrame) -> DataFrame:
    """Lines of :func:`with_place_keys` with that text again; a key names one version, and so one text."""
    cities = city.dropDuplicates(["city_key"]).select("city_key", F.col("postal_code").alias("_postal_code"), F.col("city_name").alias("_city"))
    modes = ship_mode.dropDuplicates(["ship_mode_key"]).select("ship_mode_key", F.col("ship_mode").alias("_ship_mode"))
    lines = (placed.join(broadcast_if_small(cities, materialized=True), "city_key", "left")
             .join(broadcast_if_small(modes, materialized=True), "ship_mode_key", "left"))
    return lines.withColumns({text: F.coalesce(text, f"_{text}") for text in FOUND_BY}).drop(*[f"_{text}" for text in FOUND_BY])


def keys_of_lines(staged: DataFrame, placed: DataFrame, customer: DataFrame, product: DataFrame) -> DataFrame:
    """The lines ``placed`` with the customer and product keys of their night, laid out by row_id; ``staged`` holds the same lines.

    Customers and products grow with the data, so each lookup moves all lines.  Only what the lookups
    read makes these moves; the rest of a line moves once, to where the keys found for it arrive too.
    Among the lines of a row_id, a hash tells which keys are whose.
    The lookups hash the smaller side, so that no lines are sorted for them.
    """
    read = ["row_id", NIGHT, "customer_id", "product_id"]
    derived = [*derived_amounts(), "valid"]
    found = (staged.select(*read)
             .join(customer.select("customer_id", NIGHT, "customer_key").hint("shuffle_hash"), ["customer_id", NIGHT], "left")
             .join(product.select("product_id", NIGHT, "product_key").hint("shuffle_hash"), ["product_id", NIGHT], "left")
             .select("row_id", _looked_up_by().alias("_of"), "customer_key", "product_key"))
    rest = F.struct(*[c for c in placed.columns if c not in read + derived]).alias("_rest")
    met = placed.select(*read, rest).unionByName(found, allowMissingColumns=True).repartition("row_id")
    same = Window.partitionBy("row_id", "_of")
    keyed = (met.withColumn("_of", F.coalesce("_of", _looked_up_by()))
             .withColumns({key: F.max(key).over(same) for key in ("customer_key", "product_key")}).where(F.col("_rest").isNotNull()))
    return keyed.select(*read, "customer_key", "product_key", "_rest.*").withColumns(derived_amounts()).withColumn("valid", valid_line())


def resolve_by_night(staged: DataFrame, customer: DataFrame, product: DataFrame,
                     city: DataFrame, ship_mode: DataFrame,
                     calendar_start: str, calendar_end: str) -> DataFrame:
    """Add the four dimension keys, both date keys and ``reason`` to staged lines, and lay them out by row_id.

    ``customer``, ``product``, ``city`` and ``ship_mode`` are keys-by-night
    tables (business key, night, key); ``city`` also carries ``city_name``,
    since a line matches a city only when postal code and name are both equal.
    Geography and ship modes do not grow and are broadcast when their size is
    proven small; for the others see :func:`keys_of_lines`.  They are looked up
    before the lines move, so that a key travels in place of the text it was found by.
    """
    cities, modes = city.select("postal_code", NIGHT, "city_key", "city_name"), ship_mode.select("ship_mode", NIGHT, "ship_mode_key")
    out = with_place_text(keys_of_lines(staged, with_place_keys(staged, cities, modes), customer, product), cities, modes)
    out = out.withColumns({
        "order_date_key": date_key("order_date"),
        "ship_date_key": date_key("ship_date"),
    })
    return out.withColumn("reason", reject_reason(calendar_start, calendar_end))


def resolve_current(staged: DataFrame, customer: DataFrame, product: DataFrame,
                    city: DataFrame, ship_mode: DataFrame,
                    calendar_start: str, calendar_end: str) -> DataFrame:
    """Like :func:`resolve_by_night` for one night, against stored dimension tables.

    The smaller side is hashed, so that a task never sorts all lines of a customer who has many of them.
    """
    def cur(df: DataFrame, *cols: str) -> DataFrame:
        return df.where("is_current").select(*cols)
    cust = cur(customer, "customer_id", "customer_key").hint("shuffle_hash")
    prod = cur(product, "product_id", "product_key").hint("shuffle_hash")
    cty = broadcast_if_small(cur(city, "postal_code", "city_key", F.col("city_name").alias("_city_name")),
                             materialized=True)
    ship = broadcast_if_small(cur(ship_mode, "ship_mode", "ship_mode_key"), materialized=True)
    out = (staged
           .join(cust, "customer_id", "left")
           .join(prod, "product_id", "left")
           .join(cty, "postal_code", "left")
           .join(ship, "ship_mode", "left"))
    out = out.withColumn("city_key", F.when(F.col("_city_name") == F.col("city"), F.col("city_key"))).drop("_city_name")
    out = out.withColumns({
        "order_date_key": date_key("order_date"),
        "ship_date_key": date_key("ship_date"),
    })
    return out.withColumn("reason", reject_reason(calendar_start, calendar_end))
