"""Row numbers within groups without gathering a group into one task.

``frequency_index`` numbers the rows of each group 0, 1, 2, ... in a given
order. A window partitioned by the group would send a whole group (say, every
distinct value of one feature) to a single task. Instead the rows are range
partitioned on the full ordering, numbered inside each partition, and shifted
by the row counts of earlier partitions. The per-partition counts form a table
of at most (partitions x groups) rows; adaptive execution sees its measured
size and broadcasts it when it is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmood.sources.workspace import checkpoint_root


def frequency_index(df: DataFrame, group: str, order: list[Column], out: str = "index") -> DataFrame:
    """Add ``out``: the 0-based position of each row in its ``group`` under ``order``.

    ``order`` must make rows unique within a group, so the result does not
    depend on partitioning. The numbered rows are checkpointed, so the two
    reads below see the same partition layout even if tasks are recomputed.
    """
    ordering = [F.col(group).asc()] + order
    ranged = df.repartitionByRange(*ordering).sortWithinPartitions(*ordering)
    numbered = ranged.withColumns({"_part": F.spark_partition_id(), "_seq": F.monotonically_increasing_id()})
    checkpoint_root(df.sparkSession)
    numbered = numbered.checkpoint(eager=True)
    per_part = numbered.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        group, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = numbered.join(offsets, [group, "_part"])
    index = (F.col("_offset") + F.col("_seq") - F.col("_first")).cast("bigint")
    return joined.withColumn(out, index).drop("_part", "_seq", "_first", "_offset")
