"""Exact row numbers within groups that may be arbitrarily large.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends each group to one task, which fails when a
single group holds a large share of the rows.  Here the rows are range-partitioned on ``(g, o)``
instead (Spark samples the boundaries, so a hot group is split over many tasks), numbered inside
each partition, and corrected with the count of the group's rows in earlier partitions.  The small
``(partition, group)`` count table is the only thing aggregated.

The numbered rows are checkpointed to the reliable checkpoint folder before the offsets are joined
back: range boundaries come from sampling, so a recomputation after a lost executor could place
rows differently, and the checkpoint makes the numbering computed once and for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def row_numbers(df: DataFrame, group_cols: list[str], order: list[Column], out: str = "seq",
                ) -> DataFrame:
    """``df`` plus ``out``: 1-based position within ``group_cols`` in ``order`` (a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    sort_spec = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    ranked = (df.orderBy(*sort_spec)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_row", F.monotonically_increasing_id()))
    ranked = ranked.checkpoint(eager=True)
    per_part = ranked.groupBy("_part", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    per_part = per_part.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    joined = ranked.join(per_part.drop("_n"), ["_part", *group_cols], "inner") if group_cols \
        else ranked.join(per_part.drop("_n"), ["_part"], "inner")
    return joined.withColumn(out, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")) \
        .drop("_part", "_row", "_first", "_offset")
