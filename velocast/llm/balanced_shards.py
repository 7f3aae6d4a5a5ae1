"""Spread documents over shards of equal size while keeping linked documents together.

Balanced label propagation: documents start in shards dealt by hash. In every round the
documents of a link count in which shards they lie, ask for the one that holds most of
them among those with room for all, and move there as far as its quota lasts. Those
refused ask for another shard in the next round. Documents without links then fill
what is left, so that the sizes of shards never depend on the links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators.ordering import number_rows
from velocast.session import ensure_checkpoint_dir


def admit(requests: list[tuple[int, int, int]], free: list[int]) -> list[tuple[int, int, int]]:
    """Let links into shards, the largest first, and lower the rows ``free`` in each shard.

    ``requests`` holds (shard, members, links that ask); returns the same with the links let in.
    """
    admitted = []
    for shard, members, links in sorted(requests, key=lambda r: -r[1]):
        count = min(links, free[shard] // members)
        free[shard] -= count * members
        admitted.append((shard, members, count))
    return admitted


def _in_order(df: DataFrame, by: list[str], order: list[Column | str], name: str) -> DataFrame:
    """Add each row's position, from 0, among the rows with equal ``by`` columns (which hold no nulls)."""
    numbered = number_rows(df, [*by, *order], "_row")
    first = numbered.groupBy(*by).agg(F.min("_row").alias("_first"))
    return numbered.join(first, by).select(*df.columns, (F.col("_row") - F.col("_first")).alias(name))


def _wanted_shard(free: list[int]) -> Column:
    """The shard with most of a link's documents among those with room for all; null if there is none."""
    shards = F.array(
        *(
            F.when(F.col("members") <= room, F.struct(F.coalesce(F.col("votes")[n], F.lit(0)), F.xxhash64("link", F.lit(n)), F.lit(n).alias("shard")))
            for n, room in enumerate(free)
        )
    )
    return F.array_max(shards)["shard"]


def propagate(links: DataFrame, free: list[int]) -> DataFrame:
    """Move links (``link``, ``members``, ``votes``: documents by shard) into shards until no other one fits.

    Adds ``shard``, null for links that no shard has room for, and lowers ``free``. Large
    links move first, as only they need nearly empty shards. A refused link no longer
    fits the shard it asked for, so the rounds end.
    """
    spark = links.sparkSession
    small = max(free) // 64
    links = links.withColumn("shard", F.lit(None).cast("int")).checkpoint()
    while True:
        asking = links.filter("shard is null").withColumn("wanted", _wanted_shard(free)).filter("wanted is not null")
        requests = [tuple(r) for r in asking.groupBy("wanted", "members").count().collect()]
        if not requests:
            return links
        largest = max(members for _, members, _ in requests)
        least = largest // 2 + 1 if largest > small else 0
        admitted = admit([r for r in requests if r[1] >= least], free)
        quotas = F.broadcast(spark.createDataFrame(admitted, "wanted int, members long, quota long"))
        ranked = _in_order(asking.filter(F.col("members") >= least), ["wanted", "members"], [F.xxhash64("link"), "link"], "rank")
        moved = ranked.join(quotas, ["wanted", "members"]).filter("rank < quota").select("link", "wanted")
        links = (
            links.join(moved, "link", "left")
            .select("link", "members", "votes", F.coalesce("shard", "wanted").alias("shard"))
            .checkpoint()
        )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Put every document into one of ``shards`` shards whose row counts differ by one at most.

    Documents with equal texts are linked and share a shard as long as one has room; a
    link larger than a shard is divided into shard-sized ones first. Returns ``doc_id``,
    ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``law`` ("rows"), ``shard``, ``slot``
    (position in the shard) and ``grown_shard`` (null). A null text counts as empty;
    repeated rows and null ids are placed like any other; no rows give no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    same_text = ["text_hash", "text_crc32", "size"]
    numbered = number_rows(rows, [*same_text, "doc_id"], "node").checkpoint()
    groups = numbered.groupBy(*same_text).agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("members"))
    total = groups.agg(F.sum("members")).first()[0] or 0
    room = max(1, total // shards)
    first = F.col("first") + F.expr(f"(node - first) div {room}") * room
    members = F.least(F.lit(room), F.col("first") + F.col("members") - first)
    linked = numbered.join(groups, same_text).select("node", first.alias("link"), members.alias("members")).checkpoint()
    label = F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("label")
    votes = linked.filter("members > 1").groupBy("link", "members", label).agg(F.count(F.lit(1)).alias("there"))
    links = votes.groupBy("link", "members").agg(F.map_from_entries(F.collect_list(F.struct("label", "there"))).alias("votes"))
    free = [total // shards + (s < total % shards) for s in range(shards)]
    homes = propagate(links, free).select("link", "shard")
    housed = linked.join(homes, "link", "left").checkpoint()
    # Groups without a home come first and in one piece, so that few shards divide them.
    alone = F.col("members") == 1
    order = [alone, F.when(~alone, F.col("link")), F.xxhash64("node"), "node"]
    loose = number_rows(housed.filter("shard is null").select("node", "link", "members"), order, "place")
    filled = F.array(*(F.lit(sum(free[: s + 1])).cast("long") for s in range(shards)))
    dealt = loose.select("node", F.size(F.filter(filled, lambda end: end < F.col("place"))).alias("shard"))
    placed = numbered.join(housed.filter("shard is not null").select("node", "shard").unionByName(dealt), "node")
    slots = _in_order(placed, ["shard"], ["node"], "slot")
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
