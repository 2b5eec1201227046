"""Warehouse jobs over a data folder: staging, the dimensions, the fact and the replay report.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; night-relative
jobs take the night as a keyword argument.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimstore.operators.calendar import date_dimension
from dimstore.operators.keys import dense_number
from dimstore.operators.staging import STAGED_SALES_COLUMNS, STAGED_SALES_SQL, stage_sales
from dimstore.operators.upsert import latest_per_key
from dimstore.plans.replay import Replay, nightly_changes, replay
from dimstore.plans.specs import BY_NAME, CALENDAR_END, CALENDAR_START
from dimstore.sources.tables import read_sales_rows

NIGHT = "extract_date"


def _date(d: str | dt.date) -> F.Column:
    return F.lit(str(d)).cast("date")


_BUILT: dict[tuple, Replay] = {}
_MAX_BUILT = 4


def _input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Number, total size and a hash of names, sizes and times of the files that hold the landed rows.

    Spark lists the files, so this works on any file system; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{data_dir.rstrip('/')}/sales_rows.parquet").select("path", "length", "modificationTime"))
    return tuple(files.agg(F.count("path"), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def build(spark: SparkSession, data_dir: str, dimensions: list[str] | None = None,
          with_fact: bool = True) -> Replay:
    """Replay every landed night of ``data_dir`` into a warehouse of Parquet tables.

    Reports of one application share the tables built from unchanged input,
    and a full build also answers requests for fewer dimensions.
    """
    source = (spark.sparkContext.applicationId, _input_signature(spark, data_dir))
    key = (*source, tuple(dimensions) if dimensions and not with_fact else None, with_fact)
    for known in ((*source, None, True), key):
        if known in _BUILT:
            return _BUILT[known]
    if len(_BUILT) >= _MAX_BUILT:
        _BUILT.pop(next(iter(_BUILT)))
    _BUILT[key] = replay(read_sales_rows(spark, data_dir), with_fact=with_fact, dimensions=dimensions)
    return _BUILT[key]


def forget_builds() -> None:
    """Drop every remembered replay (the next request recomputes)."""
    _BUILT.clear()


def stg_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line typed: trimmed text, parsed dates and numbers, derived measures, ``valid`` flag."""
    return stage_sales(read_sales_rows(spark, data_dir)).select(*STAGED_SALES_COLUMNS)


def _dim(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build(spark, data_dir, [name], with_fact=False).dims[name]
    spec = BY_NAME[name]
    kind = ("with full history: a new version opens when "
            + " or ".join(spec.tracked) + " changes") if spec.versioned else "insert-only"
    job.__name__ = f"dim_{name}"
    job.__doc__ = (f"The {name} dimension after loading every landed night in order ({kind}). "
                   "Members skipped for a missing parent and keys with several variants in a "
                   "night are reported by :func:`dimension_load_report`.")
    return job


dim_country = _dim("country")
dim_region = _dim("region")
dim_state = _dim("state")
dim_city = _dim("city")
dim_category = _dim("category")
dim_subcategory = _dim("subcategory")
dim_product = _dim("product")
dim_segment = _dim("segment")
dim_customer = _dim("customer")
dim_ship_mode = _dim("ship_mode")


def dim_date(spark: SparkSession, data_dir: str | None = None,
             start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar: one row per day from ``start`` to ``end``."""
    return date_dimension(spark, start, end)


def dimension_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per night and dimension: members loaded, skipped for a missing parent, and keys with several variants."""
    rp = build(spark, data_dir, with_fact=False)
    parts = []
    for name, timeline in rp.members.items():
        parts.append(timeline.groupBy(NIGHT).agg(
            F.sum((~F.col("skipped")).cast("bigint")).alias("loaded"),
            F.sum(F.col("skipped").cast("bigint")).alias("skipped"),
            F.sum((F.col("variants") > 1).cast("bigint")).alias("multi_variant_keys"),
        ).withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(NIGHT, "table_name", "loaded", "skipped", "multi_variant_keys")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact after every landed night: one row per row_id, keys of the versions current when it was last loaded."""
    return build(spark, data_dir).fact


FACT_RESOLVE_COLUMNS = [
    "source_file", "line_no", "row_id", "order_id", "order_date_key", "ship_date_key",
    "customer_key", "product_key", "city_key", "ship_mode_key",
    "quantity", "sales", "discount", "discount_amount", "revenue", "profit",
]


def resolve_night(spark: SparkSession, data_dir: str, night: str = "2025-03-02") -> tuple[DataFrame, DataFrame]:
    """One night's valid typed lines: (resolved to current keys, unresolved with the failed lookup)."""
    rp = build(spark, data_dir)
    lines = rp.resolved.where((F.col(NIGHT) == _date(night)) & F.col("valid"))
    resolved = lines.where(F.col("reason").isNull()).select(*FACT_RESOLVE_COLUMNS)
    unresolved = lines.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "row_id", F.col("reason").alias("failed_lookup"))
    return resolved, unresolved


def fact_resolve_keys(spark: SparkSession, data_dir: str, night: str = "2025-03-02") -> DataFrame:
    """One night's valid lines resolved to current surrogate keys and date keys; unresolved lines are absent."""
    return resolve_night(spark, data_dir, night)[0]


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed upsert of valid typed lines over all nights: latest night's winning line per row_id, with its load history.

    Within a night the greatest (source_file, line_no) wins.  Both steps are
    ``max_by`` aggregations on row_id, so the input is shuffled once.
    """
    staged = stage_sales(read_sales_rows(spark, data_dir)).where("valid").repartition("row_id")
    values = ["order_id", "order_date", "ship_date", "quantity", "sales", "discount", "profit"]
    per_night = latest_per_key(staged, ["row_id", NIGHT], ["source_file", "line_no"], values)
    best = F.max_by(F.struct(*values), F.col(NIGHT))
    return per_night.groupBy("row_id").agg(
        best.alias("_w"),
        F.min(NIGHT).alias("first_night"),
        F.max(NIGHT).alias("last_night"),
        F.count(F.lit(1)).alias("nights"),
    ).select("row_id", *[F.col(f"_w.{c}").alias(c) for c in values], "first_night", "last_night", "nights")


def warehouse_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from empty over all landed nights; per night and table: inserted, expired, updated."""
    return nightly_changes(build(spark, data_dir))


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """A dense customer number 1..n in order of first appearance (first night, then customer_id)."""
    staged = stage_sales(read_sales_rows(spark, data_dir))
    first = (staged.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id").agg(F.min(NIGHT).alias("first_night")))
    return dense_number(first, ["first_night", "customer_id"], "customer_no").select(
        "customer_id", "first_night", "customer_no")


def customer_versions_named(rp: Replay) -> DataFrame:
    """Customer versions with the name of the segment version each points to."""
    seg = rp.dims["segment"].select("segment_key", "segment_name")
    return rp.dims["customer"].join(seg, "segment_key", "left")


def scd2_expire(spark: SparkSession, data_dir: str, night: str = "2025-03-02") -> DataFrame:
    """Customer versions that ``night``'s load closes because the name or the segment changed."""
    rp = build(spark, data_dir, ["customer"], with_fact=False)
    return customer_versions_named(rp).where(
        (F.col("eff_end_date") == _date(night)) & ~F.col("is_current")
    ).select("customer_id", "customer_name", "segment_name", "eff_start_date", "eff_end_date")


def scd2_new_versions(spark: SparkSession, data_dir: str, night: str = "2025-03-02") -> DataFrame:
    """Customer versions that ``night``'s load opens: 'new' customers and 'changed' ones."""
    rp = build(spark, data_dir, ["customer"], with_fact=False)
    v = customer_versions_named(rp)
    opened = v.where(F.col("eff_start_date") == _date(night))
    before = (v.where(F.col("eff_start_date") < _date(night))
              .select("customer_id").distinct().withColumn("_seen", F.lit(True)))
    return opened.join(before, "customer_id", "left").select(
        "customer_id", "customer_name", "segment_name", "eff_start_date",
        F.when(F.col("_seen"), F.lit("changed")).otherwise(F.lit("new")).alias("kind"))


def scd2_cascade(spark: SparkSession, data_dir: str, night: str = "2025-03-02") -> DataFrame:
    """Child versions opened on ``night`` only because their parent was re-versioned under the same name."""
    rp = build(spark, data_dir, with_fact=False)
    out = None
    for spec in [BY_NAME[t] for t in ("region", "state", "city", "subcategory", "product", "customer")]:
        d = rp.dims[spec.table]
        pspec = BY_NAME[spec.parent]
        parent = rp.dims[spec.parent].select(F.col(spec.parent_key), F.col(pspec.business_key).alias("_pname"))
        w = Window.partitionBy(spec.business_key).orderBy("eff_start_date")
        prev = {c: F.lag(c).over(w) for c in spec.attribute_names + [spec.parent_key]}
        v = d.select(spec.business_key, "eff_start_date", *spec.attribute_names, spec.parent_key,
                     *[e.alias(f"_prev_{c}") for c, e in prev.items()])
        v = v.where((F.col("eff_start_date") == _date(night)) & F.col(f"_prev_{spec.parent_key}").isNotNull())
        for a in spec.attribute_names:
            v = v.where(F.col(a).eqNullSafe(F.col(f"_prev_{a}")))
        v = v.where(F.col(spec.parent_key) != F.col(f"_prev_{spec.parent_key}"))
        new_p = parent.withColumnRenamed("_pname", "_new_pname")
        old_p = parent.withColumnRenamed(spec.parent_key, f"_prev_{spec.parent_key}").withColumnRenamed("_pname", "_old_pname")
        v = v.join(new_p, spec.parent_key).join(old_p, f"_prev_{spec.parent_key}")
        v = v.where(F.col("_new_pname").eqNullSafe(F.col("_old_pname"))).select(
            F.lit(spec.table).alias("table_name"),
            F.col(spec.business_key).alias("business_key"),
            F.col("_new_pname").alias("parent_name"))
        out = v if out is None else out.unionByName(v)
    return out


_TYPED = STAGED_SALES_SQL

# The keyed upsert over all nights in SQL (DuckDB dialect), for checking fact_upsert.
KEYED_UPSERT_SQL = f"""
WITH v AS (SELECT * FROM ({_TYPED}) WHERE valid),
ranked AS (SELECT *, row_number() OVER (PARTITION BY row_id
                                        ORDER BY extract_date DESC, source_file DESC, line_no DESC) AS rn FROM v),
agg AS (SELECT row_id, min(extract_date) AS first_night, max(extract_date) AS last_night,
               count(DISTINCT extract_date) AS nights FROM v GROUP BY row_id)
SELECT r.row_id, order_id, order_date, ship_date, quantity, sales, discount, profit, first_night, last_night, nights
FROM ranked r JOIN agg USING (row_id) WHERE rn = 1
"""

# Customers numbered by first appearance in SQL (DuckDB dialect), for checking surrogate_keys.
FIRST_APPEARANCE_NUMBERS_SQL = """
WITH c AS (SELECT trim(customer_id, ' ') AS customer_id, min(extract_date) AS first_night
           FROM sales_rows WHERE trim(customer_id, ' ') IS NOT NULL GROUP BY 1)
SELECT customer_id, first_night, row_number() OVER (ORDER BY first_night, customer_id) AS customer_no FROM c
"""
