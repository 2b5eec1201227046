"""Rebuilding the warehouse from landed nights in one set-based pass.

Loading nights one after another in a loop means a dozen Spark jobs per night
and a plan that grows with every night.  Because a version opens exactly where
a key's member differs from the member of its previous loaded night, the whole
history of every dimension follows from per-key windows over the member
timeline, and the fact from an equi-join of every line with the keys current
in its own night.  The result is identical to loading the nights in order
(the tests compare both) and its cost grows with the data, not with the
number of nights.

The state after any night ``n`` is recovered exactly from the result: a
dimension row belongs to it when ``eff_start_date <= n``, and is current then
when ``eff_end_date > n``; a line of the fact log belongs to the fact after
``n`` when it was loaded by then and not yet replaced (:func:`fact_state_after`).
Both are plain filters on stored Parquet tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstore.operators.calendar import date_dimension
from dimstore.operators.lookup import resolve_by_night
from dimstore.operators.scd2 import keys_by_night, member_timeline, versions_from_timeline
from dimstore.operators.staging import TEXT_HASH, stage_sales, trim_landed, with_text_hash
from dimstore.operators.variants import all_variant_counts, choose_variants, counts_for
from dimstore.plans.specs import BY_NAME, CALENDAR_END, CALENDAR_START, DIMENSIONS, DimensionSpec
from dimstore.schema import FACT_COLUMNS, OPEN_END
from dimstore.session import broadcast_if_small, saved_table

NIGHT = "extract_date"

FACT_LOG_COLUMNS = FACT_COLUMNS + ["source_file", "line_no"]
# What a line's keys are looked up by.
LOOKUP_COLUMNS = ["customer_id", "product_id", "postal_code", "city", "ship_mode", "order_date", "ship_date"]
STAGED_COLUMNS = ["row_id", "order_id", "source_file", "line_no", NIGHT, TEXT_HASH, "valid", "quantity", "sales", "discount",
                  "discount_amount", "revenue", "profit", *LOOKUP_COLUMNS]
# A line's place in the history of its row_id, see resolved_lines.
HISTORY_COLUMNS = ["entered", "is_new", "replaced_on"]
RESOLVED_COLUMNS = FACT_LOG_COLUMNS + [NIGHT, TEXT_HASH, "valid", "reason"] + LOOKUP_COLUMNS + HISTORY_COLUMNS


@dataclass
class Replay:
    """Everything a replay derives; the large tables are stored as Parquet and read lazily."""

    counts: DataFrame | None = None  # rows of every member variant in every night
    dims: dict[str, DataFrame] = field(default_factory=dict)
    members: dict[str, DataFrame] = field(default_factory=dict)
    keys_by_night: dict[str, DataFrame] = field(default_factory=dict)
    calendar: DataFrame | None = None
    nights: DataFrame | None = None
    resolved: DataFrame | None = None
    fact_log: DataFrame | None = None
    fact: DataFrame | None = None

    def rejected(self) -> DataFrame:
        """Every landed line the fact load did not take, with its first failed rule."""
        return self.resolved.where(F.col("reason").isNotNull())

    def dim(self, name: str) -> DataFrame:
        return self.dims[name]


def load_dimension(counts: DataFrame, spec: DimensionSpec, parent_keys: DataFrame | None,
                   existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """History of one dimension over all nights of its variant ``counts``.

    Returns (versions with keys, member timeline, keys by night).  The member
    timeline is stored in the shared folder; the other two are projections of
    it, so each dimension costs one write and children never re-plan their
    parents.  New keys differ from those of ``existing`` versions.
    """
    members = choose_variants(counts, spec)
    if spec.parent:
        parent = broadcast_if_small(parent_keys.select(
            F.col(NIGHT), F.col(_bk(spec.parent)).alias("parent_name"), F.col(spec.parent_key)),
            materialized=True)
        members = members.join(parent, [NIGHT, "parent_name"], "left")
        members = members.withColumn("skipped", F.col(spec.parent_key).isNull())
    else:
        members = members.withColumn("skipped", F.lit(False))
    carry = spec.attribute_names
    timeline = saved_table(member_timeline(members, spec.business_key, spec.key, spec.tracked, carry, existing), spec.table)
    versions = versions_from_timeline(timeline, spec.business_key, spec.key, spec.columns)
    kbn = keys_by_night(timeline, spec.business_key, spec.key, carry)
    return versions, timeline, kbn


def _bk(table: str) -> str:
    return BY_NAME[table].business_key


def needed_dimensions(targets: list[str] | None) -> list[DimensionSpec]:
    """The dimensions ``targets`` need (themselves and their ancestors), parent first."""
    if targets is None:
        return list(DIMENSIONS)
    need: set[str] = set()
    for t in targets:
        while t:
            need.add(t)
            t = BY_NAME[t].parent
    return [s for s in DIMENSIONS if s.table in need]


def replay(landing: DataFrame, calendar_start: str = CALENDAR_START,
           calendar_end: str = CALENDAR_END, with_fact: bool = True,
           dimensions: list[str] | None = None) -> Replay:
    """Load every night of ``landing`` in extract_date order, from an empty warehouse.

    ``dimensions`` limits the work to those dimensions and their parents (the
    fact needs all of them).
    """
    spark = landing.sparkSession
    trimmed = trim_landed(landing)
    out = Replay(calendar=date_dimension(spark, calendar_start, calendar_end),
                 nights=landing.select(NIGHT).distinct())
    specs = needed_dimensions(None if with_fact else dimensions)
    out.counts = saved_table(all_variant_counts(trimmed, specs), "members")
    add_dimensions(out, out.counts, specs)
    if with_fact:
        staged = stage_sales(with_text_hash(landing)).select(*STAGED_COLUMNS)
        out.resolved = saved_table(resolved_lines(staged, out.keys_by_night, calendar_start, calendar_end), "sales-lines")
        out.fact_log = fact_log(out.resolved)
        out.fact = fact_state_after(out.fact_log)
    return out


def add_dimensions(out: Replay, all_counts: DataFrame, specs: list[DimensionSpec]) -> None:
    """Add the histories of ``specs`` (parents first) to ``out``, from the members counted in every night."""
    for spec in specs:
        parent = out.keys_by_night.get(spec.parent) if spec.parent else None
        versions, members, kbn = load_dimension(counts_for(all_counts, spec), spec, parent)
        out.dims[spec.table], out.members[spec.table], out.keys_by_night[spec.table] = versions, members, kbn


def resolved_lines(staged: DataFrame, by_night: dict[str, DataFrame], calendar_start: str = CALENDAR_START,
                   calendar_end: str = CALENDAR_END) -> DataFrame:
    """Staged lines with their keys or the reason they are rejected for, and their place in the history of their row_id.

    Of a row_id's accepted lines of one night, the greatest (source_file, line_no) has ``entered`` the fact.
    ``is_new`` marks a row_id's first such night; ``replaced_on`` is the night that loads it next, NULL for
    the line that holds now.  ``staged`` must hold all lines of each row_id.
    """
    keys = [by_night[t] for t in ("customer", "product", "city", "ship_mode")]
    lines = resolve_by_night(staged.where(F.col("row_id").isNotNull()), *keys, calendar_start, calendar_end)
    lines = lines.withColumn("_day", F.unix_date(NIGHT).cast("bigint"))
    accepted = F.col("reason").isNull()
    best = Window.partitionBy("row_id", "_day").orderBy(accepted.desc(), F.col("source_file").desc(), F.col("line_no").desc())
    lines = lines.withColumn("entered", accepted & (F.row_number().over(best) == 1))
    loaded, nights = F.when(F.col("entered"), F.col(NIGHT)), Window.partitionBy("row_id").orderBy("_day")
    lines = lines.withColumns({"is_new": F.min(loaded).over(nights) == F.col(NIGHT),
                               "replaced_on": F.min(loaded).over(nights.rangeBetween(1, Window.unboundedFollowing))})
    # lines without a row_id would all meet in one task, and none of them can enter
    others = staged.where(F.col("row_id").isNull()).withColumns({"reason": F.lit("null_row_id"), "entered": F.lit(False)})
    return lines.unionByName(others, allowMissingColumns=True).select(*RESOLVED_COLUMNS)


def fact_log(resolved: DataFrame) -> DataFrame:
    """The line that entered the fact for each (row_id, night), with ``is_new`` and ``replaced_on``."""
    return resolved.where("entered").select(*FACT_LOG_COLUMNS, NIGHT, "is_new", "replaced_on")


def fact_state_after(log: DataFrame, night=None) -> DataFrame:
    """The fact after ``night`` (all nights when None): latest accepted line per row_id."""
    holds = F.col("replaced_on").isNull()
    if night is not None:
        n = F.lit(night).cast("date")
        holds = (F.col(NIGHT) <= n) & (holds | (F.col("replaced_on") > n))
    return log.where(holds).select(*FACT_COLUMNS)


def dimension_state_after(dim: DataFrame, night) -> DataFrame:
    """A dimension as it stood after loading ``night``."""
    n = F.lit(night).cast("date")
    rows = dim.where(F.col("eff_start_date") <= n)
    still_open = F.col("eff_end_date") > n
    return rows.withColumns({
        "eff_end_date": F.when(still_open, F.lit(OPEN_END).cast("date")).otherwise(F.col("eff_end_date")),
        "is_current": still_open,
    })


def nightly_changes(rp: Replay) -> DataFrame:
    """Per night and table: inserted, expired and updated rows (the replay's load report)."""
    parts = []
    for spec in DIMENSIONS:
        d = rp.dims[spec.table]
        ins = d.groupBy(F.col("eff_start_date").alias(NIGHT)).agg(F.count(F.lit(1)).alias("inserted"))
        exp = (d.where(~F.col("is_current"))
               .groupBy(F.col("eff_end_date").alias(NIGHT)).agg(F.count(F.lit(1)).alias("expired")))
        parts.append(ins.join(exp, NIGHT, "full").select(
            NIGHT, F.lit(spec.table).alias("table_name"),
            F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
            F.coalesce("expired", F.lit(0)).cast("bigint").alias("expired"),
            F.lit(0).cast("bigint").alias("updated")))
    parts.append(rp.fact_log.groupBy(NIGHT).agg(
        F.sum(F.col("is_new").cast("bigint")).alias("inserted"),
        F.sum((~F.col("is_new")).cast("bigint")).alias("updated"),
    ).select(NIGHT, F.lit("fact_sales").alias("table_name"), "inserted",
             F.lit(0).cast("bigint").alias("expired"), "updated"))
    changes = parts[0]
    for p in parts[1:]:
        changes = changes.unionByName(p)
    # every (night, table) pair appears, with zeros where nothing changed
    tables = [s.table for s in DIMENSIONS] + ["fact_sales"]
    grid = rp.nights.select(NIGHT, F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    return grid.join(changes, [NIGHT, "table_name"], "left").select(
        NIGHT, "table_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "expired", "updated")])
