"""Members of a dimension per night, with one variant chosen per business key.

A business key may show several variants in one extract (a renamed customer
sent with both spellings, say).  The variant carried by the most rows wins;
ties go to the smallest variant, NULL first and then byte order.  Counting is
a map-side-combined aggregation, so a key that holds a third of all rows
still reaches the shuffle as one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimstore.operators.keys import bucket_of
from dimstore.plans.specs import DimensionSpec

NIGHT = "extract_date"


def member_projection(trimmed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Project trimmed landed rows onto (night, business key, attributes, parent name)."""
    cols = [F.col(NIGHT), F.col(spec.source_key).alias(spec.business_key)]
    cols += [F.col(src).alias(name) for name, src in spec.attributes]
    if spec.parent:
        cols.append(F.col(spec.parent_source).alias("parent_name"))
    return trimmed.select(*cols).where(F.col(spec.business_key).isNotNull())


def variant_counts(trimmed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Rows per (night, business key, variant), hash-partitioned by a bucket of the business key.

    The count combines map-side first; the small result is then laid out once
    by ``_bucket`` so that every later per-key window reuses that layout.
    """
    counts = (member_projection(trimmed, spec)
              .groupBy(NIGHT, spec.business_key, *spec.variant_columns)
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.withColumn("_bucket", bucket_of(spec.business_key)).repartition("_bucket")


def all_variant_counts(trimmed: DataFrame, specs: list[DimensionSpec]) -> DataFrame:
    """Rows per (table, night, business key, attribute, parent name) for several dimensions in one scan.

    Each landed row becomes one member per dimension (``explode`` of a small
    array); the aggregation combines them map-side, so the input is read once
    for all dimensions and only partial counts are shuffled.  A dimension has
    at most one tracked attribute and one parent, held in ``a1`` and ``p``.
    """
    members = []
    for spec in specs:
        attr = F.col(spec.attributes[0][1]) if spec.attributes else F.lit(None).cast("string")
        parent = F.col(spec.parent_source) if spec.parent else F.lit(None).cast("string")
        members.append(F.struct(F.lit(spec.table).alias("t"), F.col(spec.source_key).alias("bk"),
                                attr.alias("a1"), parent.alias("p")))
    exploded = trimmed.select(NIGHT, F.explode(F.array(*members)).alias("m")).select(NIGHT, "m.*")
    return (exploded.where(F.col("bk").isNotNull())
            .groupBy("t", NIGHT, "bk", "a1", "p").agg(F.count(F.lit(1)).alias("rows")))


def counts_for(all_counts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One dimension's variant counts out of :func:`all_variant_counts`, laid out by ``_bucket``."""
    cols = [F.col(NIGHT), F.col("bk").alias(spec.business_key)]
    if spec.attributes:
        cols.append(F.col("a1").alias(spec.attribute_names[0]))
    if spec.parent:
        cols.append(F.col("p").alias("parent_name"))
    counts = all_counts.where(F.col("t") == spec.table).select(*cols, "rows")
    return counts.withColumn("_bucket", bucket_of(spec.business_key)).repartition("_bucket")


def choose_variants(counts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """One member per (night, business key): the winning variant.

    Adds ``variants`` (distinct variants that night) and ``key_rows`` (rows
    carrying the key that night).  The window is partitioned by night and key,
    so a partition holds only that key's few variants.
    """
    w = Window.partitionBy("_bucket", NIGHT, spec.business_key)
    order = [F.col("rows").desc()] + [F.col(c).asc_nulls_first() for c in spec.variant_columns]
    ranked = counts.select(
        "*",
        F.row_number().over(w.orderBy(*order)).alias("_rank"),
        F.count(F.lit(1)).over(w).alias("variants"),
        F.sum("rows").over(w).alias("key_rows"),
    )
    return ranked.where("_rank = 1").drop("_rank", "rows")


def night_members(trimmed: DataFrame, spec: DimensionSpec) -> DataFrame:
    """The members of ``spec`` for every night present in ``trimmed``."""
    return choose_variants(variant_counts(trimmed, spec), spec)
