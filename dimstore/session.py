"""Session helpers: where to write intermediate tables, and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest table, in bytes, that a lookup may broadcast to every executor.
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate tables and reliable checkpoints go there so that they survive
    the loss of an executor.  Only a local-mode session without the setting
    gets a private temporary folder, since there every task shares one disk.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="dimstore-")
    sc.setCheckpointDir(local)
    return local


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path below the shared folder."""
    return f"{shared_dir(spark)}/dimstore/{name}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared folder and read it back.

    Unlike a checkpoint, the table lets every later reader load just the
    columns and row groups that it needs.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Frees the shuffle files of a query as soon as it has run.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved_and_freed(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`saved_table`, and frees the disk space of the shuffles that led to the table.

    Otherwise their files stay until the driver's garbage collector happens to find them unused.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.parquet(path)


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate for ``df``, or None when it has none."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


# Width in bytes assumed per value when sizing a table from its row count.
_VALUE_WIDTH = {"string": 64, "date": 4, "boolean": 1, "int": 4}


def _row_width(df: DataFrame) -> int:
    return sum(_VALUE_WIDTH.get(f.dataType.simpleString(), 8) for f in df.schema.fields) + 8


def broadcast_if_small(df: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT, materialized: bool = False) -> DataFrame:
    """Hint a broadcast only when ``df`` is proven small.

    For a ``materialized`` table (stored, so that counting is one cheap scan)
    the proof is its exact row count times the row width, since the size of
    compressed files says little about the size in memory; otherwise it is
    the optimiser's estimate.  Without a proof the plain DataFrame is
    returned and Spark keeps a shuffle join (adaptive execution may still
    switch it at run time).
    """
    size = df.count() * _row_width(df) if materialized else estimated_bytes(df)
    return F.broadcast(df) if size is not None and size <= limit else df
