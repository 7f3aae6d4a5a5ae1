"""Reports on what a job's input loses on the way, and on how features change from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.operators.normalize import MAX_RIDE_MINUTES, MIN_RIDE_MINUTES, materialized_headers, trip_lines
from velocast.operators.training import BASE_INPUTS
from velocast.session import ensure_checkpoint_dir
from velocast.sources.trip_files import FILE_KEY, landed_files, read_headers, resolve_headers


def trip_loss_report(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Per trip file, how many lines go on their way into the feature table, each under its first reason.

    ``landed`` tells whether the feature job reads the file (an archive member may not be the
    chosen one). A file without time columns has an ``error`` and no counts but ``n_lines``.
    """
    headers = materialized_headers(read_headers(lines))
    trips = trip_lines(lines, headers)
    reasons = {
        "n_no_start": F.col("started_at").isNull(),
        "n_no_length": F.col("ride_minutes").isNull(),
        "n_no_station": F.col("start_station_id").isNull(),
        "n_bad_length": ~F.col("ride_minutes").between(MIN_RIDE_MINUTES, MAX_RIDE_MINUTES),
    }
    reason = F.coalesce(*(F.when(condition, F.lit(name)) for name, condition in reasons.items()), F.lit("n_kept"))
    names = [*reasons, "n_kept"]
    read = trips.groupBy(*FILE_KEY).agg(*(F.count_if(reason == name).alias(name) for name in names))
    landed = landed_files(lines, members).select(*FILE_KEY, F.lit(True).alias("landed"))
    report = lines.groupBy(*FILE_KEY).agg(F.count_if(F.col("line_no") > 1).alias("n_lines"))
    # Plain files have no member, which an equality of columns wouldn't match.
    for more in (resolve_headers(headers).select(*FILE_KEY, "error"), landed, read):
        key = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in FILE_KEY]
        report = report.alias("a").join(more.alias("b"), key, "left").select("a.*", *(f"b.{c}" for c in more.columns if c not in FILE_KEY))
    counts = {name: F.when(F.col("error").isNull(), F.coalesce(name, F.lit(0))) for name in names}
    malformed = F.col("n_lines") - sum(counts.values(), F.lit(0))
    return report.select(
        *FILE_KEY, F.coalesce("landed", F.lit(False)).alias("landed"), "error", "n_lines", malformed.alias("n_malformed"), *(c.alias(n) for n, c in counts.items())
    )


def feature_drift(features: DataFrame) -> DataFrame:
    """How far each model input and the label moved from one month to the next.

    ``drift`` is the largest difference between the two months' shares of values up to any
    one value (Kolmogorov-Smirnov). Values are counted first; a month's distinct values of
    one feature are then added up in order, at most one for each station-hour.
    """
    ensure_checkpoint_dir(features.sparkSession)
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in ["trips", *BASE_INPUTS])))
    values = features.select(F.trunc(F.to_date("ds"), "month").alias("month"), named.alias("f")).select("month", "f.*")
    counts = values.groupBy("month", "feature", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    known = F.col("value").isNotNull()
    totals = counts.groupBy("month", "feature").agg(F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(known, F.col("n"))), F.lit(0)).alias("n_known"))
    before = totals.select(F.add_months("month", 1).alias("month"), "feature", F.col("n_rows").alias("n_before"), F.col("n_known").alias("known_before"))
    pairs = totals.join(before, ["month", "feature"])

    both = counts.select("month", "feature", "value", F.col("n").alias("own"), F.lit(0).alias("prev")).unionByName(
        counts.select(F.add_months("month", 1).alias("month"), "feature", "value", F.lit(0).alias("own"), F.col("n").alias("prev"))
    )
    steps = both.filter(known).groupBy("month", "feature", "value").agg(F.sum("own").alias("own"), F.sum("prev").alias("prev"))
    upto = Window.partitionBy("month", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = steps.select("month", "feature", F.sum("own").over(upto).alias("own"), F.sum("prev").over(upto).alias("prev"))
    gap = F.abs(F.try_divide("own", "n_known") - F.try_divide("prev", "known_before"))
    drift = summed.join(pairs, ["month", "feature"]).groupBy("month", "feature").agg(F.max(gap).alias("drift"))
    return pairs.join(drift, ["month", "feature"], "left").select(
        F.date_format("month", "yyyy-MM").alias("month"),
        "feature",
        "n_rows",
        (1 - F.col("n_known") / F.col("n_rows")).alias("null_share"),
        (1 - F.col("known_before") / F.col("n_before")).alias("prev_null_share"),
        "drift",
    )
