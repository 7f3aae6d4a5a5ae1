"""Structured Streaming versions of the recurring jobs.

Each stream is checkpointed; sinks are either the exactly-once Parquet file
sink or ``foreachBatch`` writes keyed by batch id (a replayed batch overwrites
its own output), so stopping and restarting neither loses nor repeats rows.
"""
