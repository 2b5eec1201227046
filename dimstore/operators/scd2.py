"""Slowly changing dimensions of type 2.

Rule, per business key and night: a member with no current row opens one; a
member whose tracked values differ from its current row (NULL equals NULL)
closes that row at the load date and opens a new one; a member equal to its
current row, and a key absent that night, change nothing.  Closed rows are
never touched again, so validity reads as ``[eff_start_date, eff_end_date)``.

Two equivalent forms are provided:

* :func:`member_timeline` applies the rule to many nights at once.  After
  one night the current row always carries that night's tracked values, so a
  version opens exactly where a member differs from the member of the key's
  previous loaded night.  That is a window over the key's earlier nights,
  partitioned by the business key: one shuffle, however many nights, and a
  partition never holds more than one row per night for a key.
* :func:`apply_night` applies one night's members to a stored table, for the
  nightly load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstore.operators.keys import bucketed_keys
from dimstore.schema import OPEN_END

NIGHT = "extract_date"


def _open_end() -> Column:
    return F.lit(OPEN_END).cast("date")


def differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs, comparing NULL-safely."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def key_versions(versions: DataFrame, key: str, business_key: str,
                 existing: DataFrame | None = None, start_col: str = "eff_start_date") -> DataFrame:
    """Give every version a surrogate key, never reusing one of ``existing``."""
    return bucketed_keys(versions, business_key, [start_col], key, existing)


def member_timeline(members: DataFrame, business_key: str, key: str, tracked: list[str],
                    carry: list[str], existing: DataFrame | None = None) -> DataFrame:
    """Every (key, night) member with the version it opened and the version current after it.

    ``members`` carries a ``skipped`` flag and a ``_bucket`` column (a hash of
    the business key, see :func:`dimstore.operators.keys.bucket_of`) by which
    it is already partitioned.  Every window below is partitioned by that
    bucket first, so the whole timeline is computed without another shuffle:

    * a loaded member opens a version when its key has no earlier loaded
      member or its tracked values differ from the latest earlier one
      (skipped members open nothing and are passed over);
    * ``opened_key`` numbers the opened versions of a bucket in (night,
      business key) order: ``bucket << 32 | rank``, continuing after the
      ranks ``existing`` keys already use;
    * ``key`` is the version current after the night, carried forward from
      the latest opened version, with its ``carry`` columns as ``cur_*``;
    * ``next_open`` is the night the key's next version opens, which closes
      the version opened here.
    """
    per_key = Window.partitionBy("_bucket", business_key).orderBy(NIGHT)
    before = per_key.rowsBetween(Window.unboundedPreceding, -1)
    upto = per_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # read backwards, so that the frame only grows; one that shrinks would be computed anew for every row
    later = (Window.partitionBy("_bucket", business_key).orderBy(F.col(NIGHT).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    loaded = ~F.col("skipped")
    prev = F.last(F.when(loaded, F.struct(*[F.col(c) for c in tracked])) if tracked
                  else F.when(loaded, F.lit(True)), ignorenulls=True).over(before)
    if tracked:
        change = differs([F.col(c) for c in tracked], [prev[c] for c in tracked])
    else:
        change = F.lit(False)
    t = members.withColumn("_opens", loaded & (prev.isNull() | change))
    in_bucket = (Window.partitionBy("_bucket").orderBy(NIGHT, business_key)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rank = F.sum(F.col("_opens").cast("long")).over(in_bucket)
    if existing is not None:
        used = existing.select(
            F.shiftright(F.col(key), 32).alias("_bucket"),
            F.col(key).bitwiseAND(F.lit((1 << 32) - 1)).alias("_r"),
        ).groupBy("_bucket").agg(F.max("_r").alias("_used"))
        t = t.join(F.broadcast(used), "_bucket", "left")
        rank = rank + F.coalesce(F.col("_used"), F.lit(0))
    t = t.withColumn("opened_key", F.when(F.col("_opens"), F.shiftleft(F.col("_bucket"), 32) + rank))
    v = F.when(F.col("_opens"), F.struct(F.col("opened_key").alias("k"), *[F.col(c) for c in carry]))
    cur = F.last(v, ignorenulls=True).over(upto)
    nxt = F.last(F.when(F.col("_opens"), F.col(NIGHT)), ignorenulls=True).over(later)
    cols = [c for c in t.columns if c not in ("_opens", "_used")]
    return t.select(*cols, cur["k"].alias(key), *[cur[c].alias(f"cur_{c}") for c in carry],
                    nxt.alias("next_open"))


def keys_by_night(timeline: DataFrame, business_key: str, key: str, carry: list[str]) -> DataFrame:
    """(business key, night) -> key current after that night's load, plus carried columns.

    Facts find their version with an equi-join on (business key, night)
    instead of a range join on validity dates.
    """
    return timeline.select(business_key, NIGHT, key, *[F.col(f"cur_{c}").alias(c) for c in carry])


def versions_from_timeline(timeline: DataFrame, business_key: str, key: str, columns: list[str]) -> DataFrame:
    """The dimension table: one row per opened version, with its validity."""
    opened = timeline.where(F.col("opened_key").isNotNull())
    return opened.select(
        F.col("opened_key").alias(key), business_key,
        *[c for c in columns if c not in (key, business_key, "eff_start_date", "eff_end_date", "is_current")],
        F.col(NIGHT).alias("eff_start_date"),
        F.coalesce(F.col("next_open"), _open_end()).alias("eff_end_date"),
        F.col("next_open").isNull().alias("is_current"),
    ).select(*columns)


def apply_night(dim: DataFrame, members: DataFrame, business_key: str, key: str,
                tracked: list[str], load_date: dt.date | str, columns: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply one night's loaded members to a stored dimension.

    Returns (next table, opened versions, closed keys).  Keys of new versions
    never reuse a key of ``dim``.
    """
    day = F.lit(str(load_date)).cast("date")
    cur = dim.where("is_current").select(
        business_key, F.col(key).alias("_old_key"), *[F.col(c).alias(f"_old_{c}") for c in tracked]
    )
    joined = members.select(business_key, *tracked).join(cur, business_key, "left")
    change = F.col("_old_key").isNull() | differs(
        [F.col(c) for c in tracked], [F.col(f"_old_{c}") for c in tracked]
    )
    touched = joined.where(change)
    closed = touched.where(F.col("_old_key").isNotNull()).select(F.col("_old_key").alias(key))
    new_rows = touched.select(
        business_key, *tracked,
        day.alias("eff_start_date"),
        _open_end().alias("eff_end_date"),
        F.lit(True).alias("is_current"),
    )
    new_rows = key_versions(new_rows, key, business_key, existing=dim)
    closing = closed.withColumn("_close", F.lit(True))
    kept = dim.join(closing, key, "left").select(
        *[c for c in columns if c not in ("eff_end_date", "is_current")],
        F.when(F.col("_close"), day).otherwise(F.col("eff_end_date")).alias("eff_end_date"),
        F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    return kept.select(*columns).unionByName(new_rows.select(*columns)), new_rows.select(*columns), closed
