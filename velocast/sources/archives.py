"""Choosing what to read from landed trip archives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Landed archive names: SYSTEM-yyyyMM-tripdata.zip or SYSTEM-yyyyMM-tripdata.csv.zip.
ARCHIVE_NAME = r"^(.+)-(\d{6})-tripdata\.(csv\.)?zip\z"


def select_zip_member(members: DataFrame) -> DataFrame:
    """The one CSV member read from each archive, or ``no_csv_member``.

    Candidates end in ``.csv`` (case ignored; a path prefix is part of the name).
    If some contain ``tripdata`` (case ignored) only those remain. The smallest
    remaining name in code-point order wins.
    """
    name = F.col("member_name")
    is_csv = F.lower(name).endswith(".csv")
    is_trip = is_csv & F.lower(name).contains("tripdata")
    chosen = F.coalesce(F.min(F.when(is_trip, name)), F.min(F.when(is_csv, name)))
    return (
        members.groupBy("archive_path")
        .agg(chosen.alias("member_name"))
        .withColumn("error", F.when(F.col("member_name").isNull(), F.lit("no_csv_member")))
    )


def is_csv_file(name: Column) -> Column:
    """Whether a member is a CSV file of its own, not one that macOS adds beside it."""
    return F.lower(name).endswith(".csv") & ~name.rlike("(^|/)__MACOSX/")


def all_trip_members(members: DataFrame) -> DataFrame:
    """Every trip file of each archive: its CSV files with ``tripdata`` in their names, else all CSV files."""
    name = F.col("member_name")
    is_csv = is_csv_file(name)
    trip_names = F.collect_set(F.when(is_csv & F.lower(name).contains("tripdata"), name))
    names = members.groupBy("archive_path").agg(trip_names.alias("trips"), F.collect_set(F.when(is_csv, name)).alias("all"))
    return names.select("archive_path", F.explode(F.when(F.size("trips") > 0, F.col("trips")).otherwise(F.col("all"))).alias("member_name"))


def _month_text(run_date: dt.date, back: int) -> str:
    year, month = run_date.year, run_date.month - back
    while month < 1:
        year, month = year - 1, month + 12
    return f"{year:04d}{month:02d}"


def select_training_month(members: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Per system, the archive of the last full month before ``run_date``, else the month before.

    One row per system seen in any archive name: ``month`` (yyyyMM) and the
    ``.csv.zip`` archive of that month if present, else the ``.zip`` one; when
    neither month is landed, month and archive are null and error is ``no_archive``.
    """
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    last_month, month_before = _month_text(run_date, 1), _month_text(run_date, 2)
    file_name = F.substring_index(F.col("archive_path"), "/", -1)
    named = (
        members.select("archive_path")
        .distinct()
        .select(
            "archive_path",
            F.regexp_extract(file_name, ARCHIVE_NAME, 1).alias("system"),
            F.regexp_extract(file_name, ARCHIVE_NAME, 2).alias("month"),
            (F.regexp_extract(file_name, ARCHIVE_NAME, 3) == "").alias("plain_zip"),
        )
        .filter(file_name.rlike(ARCHIVE_NAME))
    )
    preference = F.struct(
        (F.col("month") != last_month).alias("older"),
        F.col("plain_zip"),
        F.col("archive_path"),
    )
    chosen = (
        named.filter(F.col("month").isin(last_month, month_before))
        .groupBy("system")
        .agg(F.min_by(F.struct("month", "archive_path"), preference).alias("pick"))
    )
    systems = named.select("system").distinct()
    return (
        systems.join(chosen, "system", "left")
        .select(
            "system",
            F.col("pick.month").alias("month"),
            F.col("pick.archive_path").alias("archive_path"),
            F.when(F.col("pick").isNull(), F.lit("no_archive")).alias("error"),
        )
    )
