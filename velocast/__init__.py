"""velocast: bike-share trip analytics and station demand forecasting on Spark.

The package turns landed trip files, raw trip tables, station-status snapshots and
weather readings into hourly station demand features, trains and promotes MLlib
forest models on them and scores prediction requests, in batch or as streams.

Layout:
  functions/  column expressions (CSV splitting, time parsing, JSON checks, hashing)
  sources/    readers and writers for landed data and stored tables
  operators/  DataFrame -> DataFrame transformations
  plans/      end-to-end jobs and one query function per job, taking (spark, data_dir)
  streaming/  Structured Streaming versions of the recurring jobs
"""

__version__ = "0.1.0"
