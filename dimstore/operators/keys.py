"""Surrogate keys without a single-partition window.

Two schemes are offered.  :func:`bucketed_keys` gives version keys inside the
plan, with no extra job.  :func:`dense_number` gives a gapless 1..n numbering
in a stated order, for reports that need ranks.

``row_number()`` over an unpartitioned window moves every row to one task.
Instead the rows are range-partitioned and sorted on the order columns,
materialised in the shared checkpoint folder (range bounds are sampled, so
the layout must be fixed before it is counted), counted per partition, and
numbered as partition offset plus position within the partition.  The
result equals a global ``row_number`` over the same order whatever the
partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimstore.session import reliable_checkpoint

_PARTITION_SHIFT = 1 << 33  # monotonically_increasing_id() puts the partition id above bit 33


def dense_number(df: DataFrame, order: list[str | Column], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = start + 1, 2, 3, ... following ``order`` (which must be a total order)."""
    spark = df.sparkSession
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    laid_out = reliable_checkpoint(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols))
    pid = F.spark_partition_id()
    positioned = laid_out.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - pid.cast("long") * _PARTITION_SHIFT).alias("_pos"),
    )
    counts = sorted(
        (r["_pid"], r["n"])
        for r in positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets, running = [], start
    for p, n in counts:
        offsets.append((p, running))
        running += n
    offset_df = spark.createDataFrame(offsets or [(0, start)], "_pid int, _offset long")
    numbered = positioned.join(F.broadcast(offset_df), "_pid")
    return numbered.withColumn(name, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")).drop(
        "_pid", "_pos", "_offset"
    )


# Surrogate keys of versions: bucket of the business key in the high bits, rank within the bucket below.
KEY_BUCKETS = 4096
_RANK_BITS = 32


def bucket_of(business_key: str | Column, buckets: int = KEY_BUCKETS) -> Column:
    c = F.col(business_key) if isinstance(business_key, str) else business_key
    return F.pmod(F.xxhash64(c), F.lit(buckets)).cast("long")


def bucketed_keys(df: DataFrame, business_key: str, order: list[str], name: str,
                  existing: DataFrame | None = None, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Unique, never reused surrogate keys computed inside the plan.

    A key is ``bucket << 32 | rank``: the bucket is a hash of the business key
    and the rank numbers the bucket's rows in ``order`` (business key and
    ``order`` together must be unique).  Keys depend only on the data, so a
    recomputed partition after a lost executor gets the same keys, and the
    window is spread over ``buckets`` groups instead of one task.  With
    ``existing`` keys, ranks continue after the highest rank used per bucket.
    """
    b = bucket_of(business_key, buckets)
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c) for c in order], F.col(business_key))
    ranked = df.withColumn("_bucket", b).withColumn("_rank", F.row_number().over(w).cast("long"))
    if existing is not None:
        used = existing.select(
            F.shiftright(F.col(name), _RANK_BITS).alias("_bucket"),
            F.col(name).bitwiseAND(F.lit((1 << _RANK_BITS) - 1)).alias("_r"),
        ).groupBy("_bucket").agg(F.max("_r").alias("_used"))
        ranked = ranked.join(F.broadcast(used), "_bucket", "left").withColumn(
            "_rank", F.col("_rank") + F.coalesce("_used", F.lit(0))).drop("_used")
    key = F.shiftleft(F.col("_bucket"), _RANK_BITS) + F.col("_rank")
    return ranked.withColumn(name, key.cast("bigint")).drop("_bucket", "_rank")
