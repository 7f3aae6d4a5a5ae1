"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.session import ensure_checkpoint_dir


def _halves(links: DataFrame) -> DataFrame:
    """Each link once, from its larger end (``node``) to its smaller one (``near``)."""
    ends = links.select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
    return ends.filter("node <> near").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the least node of its component, for every node with a link to another one.

    Links are turned into stars: every node's larger neighbours are linked to its least
    neighbour, then its smaller ones too, until nothing changes. Each turn is a grouping
    and a join on the nodes and shortens paths by a factor, so long chains take few turns.
    Links with a null end, and nodes linked only to themselves, are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    stars = _halves(links.select(F.col(a).alias("node"), F.col(b).alias("near"))).checkpoint()
    before = _fingerprint(stars)
    while True:
        both = stars.unionByName(stars.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        larger = both.join(least, "node").filter("near > node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("near").alias("least"))
        smaller = larger.join(least, "node")
        # A node keeps its least neighbour, which its other smaller neighbours get as well.
        stars = _halves(
            least.select("node", F.col("least").alias("near")).unionByName(smaller.select(F.col("near").alias("node"), F.col("least").alias("near")))
        ).checkpoint()
        after = _fingerprint(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("near").alias("node")).distinct()
    return stars.select("node", F.col("near").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
