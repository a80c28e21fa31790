"""Distributed row numbering of a sorted table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termbill.sources.sinks import checkpointed


def number_rows(df: DataFrame, *order: Column | str, name: str = "row_no") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``name`` column in that order.

    A global ``row_number()`` window would pull every row into one task. Here
    the sorted rows are stored once with their partition and position; the
    partitions' sizes and the rows are both read from there, so they agree, and
    the small table of offsets is broadcast. ``order`` must identify rows uniquely for the
    numbers to be stable.
    """
    ordered = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - (F.spark_partition_id().cast("bigint") * (1 << 33)))
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    numbered = ordered.join(F.broadcast(offsets), "_part", "left").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + F.lit(1)).cast("bigint")
    )
    return numbered.drop("_part", "_pos", "_offset").orderBy(name)
