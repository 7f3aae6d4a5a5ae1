"""The stored station-status snapshot history.

Snapshots are appended as landed, raw text kept, with no deduplication (a
retried poll is a second row). Null and invalid payloads go to a reject table
with their reason. The history is partitioned by UTC month (yyyy-MM).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.operators.snapshots import (
    accepted_snapshots,
    month_range_check,
    rejected_snapshots,
    snapshot_checks,
    with_month,
)
from velocast.schemas import STATION_STATUS_RAW, with_field
from velocast.sources.station_index import index_stations

REJECT_SUFFIX = "_rejected"


def append_snapshots(spark: SparkSession, landed: DataFrame, table_path: str, index_path: str | None = None) -> None:
    """Append valid landed snapshots to an unpartitioned table; reject the rest.

    With ``index_path`` their entries are added to a station index as well.

    The landed rows are read once for each of the two tables, so no document is
    stored more than once.
    """
    checked = snapshot_checks(landed)
    accepted_snapshots(checked).write.mode("append").parquet(table_path)
    rejected_snapshots(checked).write.mode("append").parquet(table_path + REJECT_SUFFIX)
    if index_path:
        index_stations(accepted_snapshots(checked), index_path)


def read_snapshots(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(STATION_STATUS_RAW).parquet(table_path)


def ingest_station_snapshots(spark: SparkSession, landed: DataFrame, table_path: str) -> None:
    """Append valid landed snapshots to the month-partitioned history (any month)."""
    checked = snapshot_checks(landed)
    accepted = with_month(accepted_snapshots(checked)).hint("rebalance", "month")
    accepted.write.mode("append").partitionBy("month").parquet(table_path)
    rejected_snapshots(checked).write.mode("append").parquet(table_path + REJECT_SUFFIX)


def read_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The month-partitioned history with month as text (not re-inferred as a date)."""
    return spark.read.schema(with_field(STATION_STATUS_RAW, "month", "string")).parquet(table_path)


def partition_snapshots(
    spark: SparkSession,
    stored: DataFrame,
    table_path: str,
    first_month: str = "2025-06",
    last_month: str = "2025-08",
) -> None:
    """Write stored snapshots into monthly partitions from first to last month.

    Rows outside the allowed months go to ``<table_path>_rejected`` with reason
    ``month_out_of_range``.
    """
    checked = month_range_check(stored, first_month, last_month)
    inside = checked.filter("in_range").select("ts", "json_doc", "month").hint("rebalance", "month")
    inside.write.mode("append").partitionBy("month").parquet(table_path)
    outside = checked.filter(~F.col("in_range")).select(
        "ts", "json_doc", "month", F.lit("month_out_of_range").alias("reason")
    )
    outside.write.mode("append").parquet(table_path + REJECT_SUFFIX)


def read_rejects(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path + REJECT_SUFFIX)
