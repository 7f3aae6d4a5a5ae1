"""Global row numbers without moving all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.operators.joins import join_checked
from velocast.session import ensure_checkpoint_dir


def number_rows(df: DataFrame, order: list[Column | str], name: str = "row_no") -> DataFrame:
    """Add a 1-based row number in the given total order.

    Rows are range-partitioned and sorted, then the sorted result is
    checkpointed so partition contents are fixed. Each row's number is the
    count of rows in earlier partitions (a table with one row per partition)
    plus its position within its own partition.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    sorted_df = sorted_df.checkpoint(eager=True)
    local = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = join_checked(sorted_df, offsets, ["_part"], "inner")
    return numbered.withColumn(name, F.col("_offset") + local + 1).drop("_part", "_pos", "_offset")
