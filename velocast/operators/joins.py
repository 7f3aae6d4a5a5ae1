"""Joins against a side whose size is checked before it is broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest number of rows broadcast to every task; above it the join shuffles.
DEFAULT_BROADCAST_ROWS = 200_000


def fits_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``small`` has at most ``max_rows`` rows (stops counting past the bound)."""
    return small.limit(max_rows + 1).count() <= max_rows


def join_checked(
    big: DataFrame,
    small: DataFrame,
    on: list[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its size is proven small.

    Beyond the bound the join is left to the planner (sort-merge with adaptive
    skew handling), so the result never depends on the side's size.
    """
    side = F.broadcast(small) if fits_broadcast(small, max_rows) else small
    return big.join(side, on, how)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when its scan gives fewer partitions than cores.

    A small input stored as one Parquet row group is read by a single task; the
    per-line parsing that follows is CPU-bound, so it is spread first. Inputs
    that already scan into many partitions are returned unchanged (no shuffle).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
