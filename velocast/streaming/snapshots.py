"""Continuous ingest of station-status documents into the month-partitioned history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velocast.operators.snapshots import accepted_snapshots, rejected_snapshots, snapshot_checks, with_month
from velocast.sources.snapshot_store import REJECT_SUFFIX
from velocast.streaming.files import run_available


def start_snapshot_streams(landed: DataFrame, history_path: str, checkpoint_path: str, available_now: bool = True):
    """Start the two exactly-once file sinks: valid snapshots by month, and rejects.

    Returns the two streaming queries.
    """
    checked = snapshot_checks(landed)
    writers = []
    accepted = with_month(accepted_snapshots(checked)).writeStream.format("parquet").partitionBy("month")
    rejected = rejected_snapshots(checked).writeStream.format("parquet")
    for writer, path, name in (
        (accepted, history_path, "accepted"),
        (rejected, history_path + REJECT_SUFFIX, "rejected"),
    ):
        writer = writer.option("checkpointLocation", f"{checkpoint_path}/{name}").option("path", path)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        writers.append(writer.start())
    return writers


def ingest_available(spark: SparkSession, landed: DataFrame, history_path: str, checkpoint_path: str) -> None:
    """Process everything landed so far and stop."""
    for query in start_snapshot_streams(landed, history_path, checkpoint_path):
        run_available(query)
