"""Reproducible row bucketing that does not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key_text: Column, buckets: int) -> Column:
    """First 8 hex digits of MD5(key) read as an unsigned integer, modulo ``buckets``."""
    unsigned = F.conv(F.substring(F.md5(key_text), 1, 8), 16, 10).cast("bigint")
    return F.pmod(unsigned, F.lit(buckets)).cast("int")
