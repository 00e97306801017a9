"""Exact ranks within large groups, spread over many tasks.

A window ordered within one group runs in one task, so a group holding a
large share of all rows would make that task huge. Here each group is cut
into value ranges at approximate quantiles; rows are ranked inside their
range by a window over (group, range), and every rank is shifted by the
number of rows (for ``rank``) or distinct values (for ``dense_rank``) in the
ranges above. Equal values always fall in the same range, so ranks are exact;
only the per-range counts, a small table, are combined in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopstack.operators.joins import bounded_broadcast


# Rows ranked by one task at most, roughly; larger groups are cut into more
# value ranges (up to ``_FINE_RANGES``).
RANGE_ROWS = 1_000_000
_FINE_RANGES = 64


def descending_ranks(df: DataFrame, group: str, value: str, range_rows: int = RANGE_ROWS) -> DataFrame:
    """``df`` with ``rank`` and ``dense_rank`` of ``value`` (descending) within ``group``.

    Rows with a NULL ``value`` get NULL ranks. A group of ``n`` rows is cut
    into about ``n / range_rows`` value ranges.
    """
    present = df.filter(F.col(value).isNotNull())
    largest = present.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    if largest <= range_rows:
        # Every group fits in one task: a plain window is exact and cheapest.
        order = Window.partitionBy(group).orderBy(F.col(value).desc())
        ranked = (present.withColumn("rank", F.rank().over(order).cast("int"))
                  .withColumn("dense_rank", F.dense_rank().over(order).cast("int")))
        missing = (df.filter(F.col(value).isNull())
                   .withColumn("rank", F.lit(None).cast("int"))
                   .withColumn("dense_rank", F.lit(None).cast("int")))
        return ranked.unionByName(missing)
    fractions = [i / _FINE_RANGES for i in range(1, _FINE_RANGES)]
    cuts = present.groupBy(group).agg(
        F.least(F.greatest(F.ceil(F.count(F.lit(1)) / F.lit(range_rows)), F.lit(1)),
                F.lit(_FINE_RANGES)).alias("_ranges"),
        F.percentile_approx(value, fractions, 1000).alias("_cuts"))
    fine = F.size(F.filter("_cuts", lambda c: c < F.col(value)))
    tagged = (present.join(bounded_broadcast(cuts), group)
              .withColumn("_range", F.floor(fine * F.col("_ranges") / F.lit(_FINE_RANGES)))
              .drop("_cuts", "_ranges"))
    sizes = tagged.groupBy(group, "_range").agg(
        F.count(F.lit(1)).alias("_rows"), F.countDistinct(value).alias("_values"))
    above = Window.partitionBy(group).orderBy(F.col("_range").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, "_range",
        F.coalesce(F.sum("_rows").over(above), F.lit(0)).alias("_row_offset"),
        F.coalesce(F.sum("_values").over(above), F.lit(0)).alias("_value_offset"),
    )
    inside = Window.partitionBy(group, "_range").orderBy(F.col(value).desc())
    ranked = (
        tagged.join(bounded_broadcast(offsets), [group, "_range"])
        .withColumn("rank", (F.rank().over(inside) + F.col("_row_offset")).cast("int"))
        .withColumn("dense_rank", (F.dense_rank().over(inside) + F.col("_value_offset")).cast("int"))
        .drop("_range", "_row_offset", "_value_offset")
    )
    missing = (df.filter(F.col(value).isNull())
               .withColumn("rank", F.lit(None).cast("int"))
               .withColumn("dense_rank", F.lit(None).cast("int")))
    return ranked.unionByName(missing)
