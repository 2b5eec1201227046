"""Sale lines that the fact load rejects: kept by night with all their text, and tried again later."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimstore.operators.lookup import resolve_current
from dimstore.operators.staging import POSITION_COLUMNS, TEXT_HASH, with_text_hash
from dimstore.operators.upsert import latest_per_key, possibly_among
from dimstore.plans.nightly import FACT_PART, commit_tables, replay_tables, rewritten_fact
from dimstore.plans.replay import NIGHT, STAGED_COLUMNS, Replay
from dimstore.plans.specs import BY_NAME, CALENDAR_END, CALENDAR_START
from dimstore.plans.store import WarehouseStore
from dimstore.plans.warehouse_jobs import build
from dimstore.schema import FACT_COLUMNS, LANDED_TEXT_COLUMNS
from dimstore.session import reliable_checkpoint, saved_table, scratch_path
from dimstore.sources.tables import read_sales_rows

QUARANTINE_COLUMNS = [*POSITION_COLUMNS, *LANDED_TEXT_COLUMNS, "reason"]
LINE = [NIGHT, "source_file", "line_no", TEXT_HASH]

# The dimension whose member a line lacks, by its rejection reason.
LACKING = {"no_customer": "customer", "no_product": "product", "no_city": "city", "no_ship_mode": "ship_mode"}


def _same_line(prefix: str) -> Column:
    return reduce(and_, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in LINE])


def replace_nights(lines: DataFrame, nights: Iterable[dt.date], path: str) -> DataFrame:
    """Make ``lines`` all that the quarantine table at ``path`` holds of ``nights``; its other nights stay as they are.

    The table is partitioned by night.  ``lines`` must not be read from ``path`` itself.
    """
    written = lines.select(*QUARANTINE_COLUMNS)
    written.repartition(NIGHT).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(NIGHT).parquet(path)
    with_lines = {r[0] for r in written.select(NIGHT).distinct().collect()}
    for night in sorted(set(nights) - with_lines):
        written.drop(NIGHT).limit(0).write.mode("overwrite").parquet(f"{path}/{NIGHT}={night}")
    return read_quarantine(lines.sparkSession, path)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The lines in quarantine, as they were landed, with the reason each was rejected for."""
    schema = ", ".join(f"{c} {'date' if c == NIGHT else 'long' if c == 'line_no' else 'string'}" for c in QUARANTINE_COLUMNS)
    return spark.read.schema(schema).parquet(path).select(*QUARANTINE_COLUMNS)


def fact_rejection_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every landed line that the fact load drops, with all its landed text and the first reason it fails.

    Repeated lines are each kept.  The few rejected positions are looked up among the landed
    lines, so the text itself does not travel through the load.  The table is written to
    ``path`` (by default a new one in the shared folder); nights loaded again replace their own lines only.
    """
    rp = build(spark, data_dir)
    rejected = rp.rejected().select(*[F.col(c).alias(f"_{c}") for c in LINE], "reason").distinct()
    lines = possibly_among(with_text_hash(read_sales_rows(spark, data_dir)), rp.rejected(), TEXT_HASH).join(rejected, _same_line("_"))
    return replace_nights(saved_table(lines.select(*QUARANTINE_COLUMNS), "rejected"), [r[0] for r in rp.nights.collect()],
                          path or scratch_path(spark, "quarantine"))


def resolving_lines(rp: Replay, calendar_start: str = CALENDAR_START, calendar_end: str = CALENDAR_END) -> DataFrame:
    """Rejected lines that would enter the fact with the dimensions as they are now, with their ``former_reason``.

    A line can only resolve if the member it lacked has a version opened since.  So each line is first
    matched with those alone, and the few that are left are put to all the rules.
    """
    waiting = None
    for reason, table in LACKING.items():
        key = BY_NAME[table].business_key
        opened = rp.dims[table].where("is_current").select(key, F.col("eff_start_date").alias("_opened"))
        lines = rp.rejected().where(F.col("reason") == reason).join(opened, key).where(F.col("_opened") > F.col(NIGHT))
        lines = lines.select(*STAGED_COLUMNS, F.col("reason").alias("former_reason"))
        waiting = lines if waiting is None else waiting.unionByName(lines)
    current = [rp.dims[t] for t in LACKING.values()]
    return resolve_current(waiting, *current, calendar_start, calendar_end).where("reason IS NULL")


def retry_rejected(rp: Replay, store: WarehouseStore, quarantine: str) -> DataFrame:
    """Load the lines in quarantine that now resolve; one row for each that enters the fact.

    Of a row_id's resolving lines the latest counts, and only if the fact was not loaded from a later night.
    The fact changes in one new state of ``store``.  All resolving lines leave the quarantine table.
    """
    spark = store.spark
    resolved = reliable_checkpoint(resolving_lines(rp).select(*FACT_COLUMNS, *LINE, "former_reason"))
    held = rp.fact_log.where("replaced_on IS NULL").select("row_id", F.col(NIGHT).alias("_held"))
    values = [c for c in resolved.columns if c != "row_id"]
    entering = (latest_per_key(resolved, ["row_id"], [NIGHT, "source_file", "line_no"], values).join(held, "row_id", "left")
                .where(F.col("_held").isNull() | (F.col("_held") < F.col(NIGHT)))
                .withColumn("action", F.when(F.col("_held").isNull(), "added").otherwise("replaced")))
    entering = reliable_checkpoint(entering)

    fact, touched = rewritten_fact(store, store.read(["fact_sales"])["fact_sales"], entering.select(*FACT_COLUMNS))
    dimensions = {name: df for name, df in store.read([t for t in replay_tables(rp) if t != "fact_sales"]).items()}
    store.commit(dimensions, partitioned={"fact_sales": (fact, FACT_PART, touched)})

    nights = [r[0] for r in resolved.select(NIGHT).distinct().collect()]
    gone = resolved.select(*[F.col(c).alias(f"_{c}") for c in LINE])
    waiting = with_text_hash(read_quarantine(spark, quarantine).where(F.col(NIGHT).isin(nights)))
    replace_nights(saved_table(waiting.join(gone, _same_line("_"), "left_anti"), "waiting"), nights, quarantine)
    return entering.select("row_id", NIGHT, "source_file", "line_no", F.col("former_reason").alias("reason"), "action", "sales")


def rejected_sales_retry(spark: SparkSession, data_dir: str, store_root: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Load what was rejected for a missing member that exists by now; one row for each line that enters the fact.

    The warehouse of all landed nights is first committed to ``store_root``, and its rejected lines to the table ``quarantine``.
    """
    rp = build(spark, data_dir)
    store = WarehouseStore(spark, store_root or scratch_path(spark, "warehouse"))
    commit_tables(store, replay_tables(rp), None)
    quarantine = quarantine or scratch_path(spark, "quarantine")
    fact_rejection_quarantine(spark, data_dir, quarantine)
    return retry_rejected(rp, store, quarantine)
