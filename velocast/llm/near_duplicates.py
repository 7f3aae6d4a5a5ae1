"""Group near-duplicate documents by the probability Jaccard similarity of their word shingles.

ProbMinHash signatures (exponential arrivals per shingle, stopped once no register can
improve) are cut into bands. Documents that agree in a band meet in a bucket, where
their signatures pick the likely links: each document's nearest ones, the most central
one and a spanning tree. Every picked link is verified on the full texts. Documents that
these links leave apart are then compared with all that buckets connect them to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.llm.texts import mix, shingle_hashes, slices_by_bytes, split_words, texts_of
from velocast.session import ensure_checkpoint_dir, run_folder

REGISTERS = 128
ROWS_PER_BAND = 5
# Members of a bucket, or of a pivot, that are compared in the same task.
MEMBERS_PER_TASK = 256
NEAREST = 2
# Texts and their bytes on each side when unconnected documents are compared with all around them.
BLOCK_TEXTS = 1024
BLOCK_BYTES = 4 << 20
# Links that a task joins to groups by itself.
LINKS_PER_TASK = 1 << 20


def weighted_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hashes in order, their counts, and each text's bounds.

    A text with fewer words than a shingle is one shingle; one without words has none.
    """
    words = split_words(column)
    hashes, bounds = shingle_hashes(words, size)
    owners = np.repeat(np.arange(len(column)), np.diff(bounds))
    short = np.flatnonzero((np.diff(bounds) == 0) & (np.diff(words.bounds) > 0))
    if len(short):
        whole = [mix(words.hashes[words.bounds[i] : words.bounds[i + 1]] * np.arange(3, 3 + 2 * (words.bounds[i + 1] - words.bounds[i]), 2, dtype=np.uint64)).sum(dtype=np.uint64) for i in short]
        hashes = np.concatenate([hashes, np.array(whole, np.uint64)])
        owners = np.concatenate([owners, short])
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(first)
    counts = np.diff(np.append(at, len(hashes)))
    return hashes[at], counts, np.searchsorted(owners[at], np.arange(len(column) + 1))


def prob_min_hash(hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray, registers: int = REGISTERS) -> np.ndarray:
    """For each text and register, the shingle that arrives first (0 for texts without shingles).

    Every shingle arrives at random times, at a rate given by its weight, each time at
    a random register. All its times and registers follow from its hash, so equal
    shingles behave alike in all texts. A shingle is done once it is later than all of
    its text's registers.
    """
    texts = len(bounds) - 1
    times = np.full(texts * registers, np.inf)
    winners = np.zeros(texts * registers, np.uint64)
    owner = np.repeat(np.arange(texts), np.diff(bounds))
    clock = np.zeros(len(hashes))
    rate = weights.astype(float)
    turn = 0
    while len(hashes):
        turn += 1
        with np.errstate(over="ignore"):
            draw = mix(hashes + np.uint64(turn) * np.uint64(0x9E3779B97F4A7C15))
        clock = clock - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) / 2**53) / rate
        slot = owner * registers + (mix(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(times, slot, clock)
        won = times[slot] == clock
        winners[slot[won]] = hashes[won]
        active = np.unique(owner)
        latest = np.empty(texts)
        latest[active] = times.reshape(texts, registers)[active].max(axis=1)
        go_on = clock < latest[owner]
        hashes, owner, clock, rate = hashes[go_on], owner[go_on], clock[go_on], rate[go_on]
    return winners.reshape(texts, registers)


def band_keys(signatures: np.ndarray, rows: int = ROWS_PER_BAND) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` registers."""
    bands = signatures.shape[1] // rows
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signatures), bands)).copy()
    for row in range(rows):
        keys = mix(keys + signatures[:, row : bands * rows : rows])
    return keys.view(np.int64)


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Probability Jaccard similarity of two weighted sets given as sorted hashes with weights."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(i):
        return 0.0
    # Sorted by their ratio of weights, the elements before one count with x, those after it with y.
    ratio = y[j] / x[i]
    order = np.argsort(ratio, kind="stable")
    xs, ys, ratio = x[i][order].astype(float), y[j][order].astype(float), ratio[order]
    upto = np.searchsorted(ratio, ratio, "right")
    below = np.concatenate([[0.0], np.cumsum(xs)])[upto] + (x.sum() - xs.sum())
    above = ys.sum() - np.concatenate([[0.0], np.cumsum(ys)])[upto] + (y.sum() - ys.sum())
    return float((1 / (below / xs + above / ys)).sum())


def similarity_of(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """The larger of probability Jaccard and plain Jaccard, so that counts of repeated shingles can't hide a copy."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    plain = common / max(1, len(a) + len(b) - common)
    return max(plain, probability_jaccard(a, x, b, y)) if common else 0.0


def sign_documents(docs: DataFrame, shingle: int) -> DataFrame:
    """Each document's ``node`` (a digest of its text), its ``bands`` and ``code``, one byte for each register."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text"):
            shingles = weighted_shingles(batch.column("text"), shingle)
            signatures = prob_min_hash(*shingles)
            keys = band_keys(signatures)
            codes = pa.array([code.tobytes() for code in signatures.astype(np.uint8)], pa.binary())
            # Texts without words have no candidates; equal ones share a node.
            sizes = np.where(np.diff(shingles[2]) > 0, keys.shape[1], 0)
            bands = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(keys[sizes > 0].ravel())
            )
            yield pa.record_batch([batch.column("doc_id"), batch.column("node"), bands, codes], names=["doc_id", "node", "bands", "code"])

    keyed = texts_of(docs).withColumn("node", F.md5(F.col("text").cast("binary")))
    return keyed.mapInArrow(sign, f"doc_id {id_type}, node string, bands array<long>, code binary")


def likely_links(codes: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Pairs of rows worth verifying: each row's nearest ones, the most central row and a maximal spanning forest."""
    alike = np.stack([(codes == code).mean(axis=1) for code in codes])
    np.fill_diagonal(alike, 0)
    # Copies of one original may be less like each other than like the original.
    centre = int(alike.sum(axis=1).argmax())
    links = {(min(row, centre), max(row, centre)) for row in map(int, np.flatnonzero(alike[centre] >= least))}
    for row, near in enumerate(np.argsort(-alike, axis=1, kind="stable")[:, :NEAREST]):
        links |= {(min(row, int(n)), max(row, int(n))) for n in near if alike[row, n] >= least}
    # Prim's algorithm: the row most similar to the tree joins it next.
    best, parent, outside = np.full(len(codes), -1.0), np.zeros(len(codes), int), np.ones(len(codes), bool)
    for _ in range(len(codes)):
        row = int(np.where(outside, best, -2).argmax())
        if best[row] >= least:
            links.add((min(row, int(parent[row])), max(row, int(parent[row]))))
        outside[row] = False
        closer = alike[row] > best
        best[closer], parent[closer] = alike[row][closer], row
    return sorted(links)


def bucket_members(nodes: DataFrame) -> DataFrame:
    """The documents (``node``, ``code``) in each ``bucket`` of ``n`` > 1 documents that agree in a band."""
    # Most bands are nobody else's: they are sorted out by short keys, before codes come along.
    key = F.xxhash64("node").alias("key")
    banded = nodes.select(key, F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return banded.join(buckets, "bucket").join(nodes.select(key, "node", "code"), "key").select("bucket", "n", "node", "code")


def _codes(members: pa.StructArray) -> np.ndarray:
    return np.frombuffer(b"".join(members.field("code").to_pylist()), np.uint8).reshape(len(members), -1)


def _least_agreement(similarity: float) -> float:
    # Signatures estimate the similarity with a standard error of 0.035; four of them are allowed for.
    return similarity - 0.15


def _central(groups: DataFrame) -> DataFrame:
    """Of each group's ``members``, the one (``node``, ``code``) that agrees most with the others."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for group in batch.column("members"):
                codes = _codes(group.values)
                # How many members have the same value in a register, summed over the registers.
                votes = sum(np.bincount(column, minlength=256)[column] for column in codes.T)
                chosen.append(group.values[int(np.argmax(votes))].as_py())
            columns = [batch.column("bucket"), *(pa.array([c[k] for c in chosen], t) for k, t in (("node", pa.string()), ("code", pa.binary())))]
            yield pa.record_batch(columns, names=["bucket", "node", "code"])

    return groups.select("bucket", "members").mapInArrow(choose, "bucket long, node string, code binary")


def candidate_pairs(members: DataFrame, similarity: float) -> DataFrame:
    """Likely links (``pivot``, ``node``) between the members of each bucket.

    A large bucket is divided by a register on which similar documents tend to agree,
    and again at random where that leaves too many; its most central member joins every part.
    """
    register = F.expr(f"substring(code, cast(pmod(bucket, {REGISTERS}) as int) + 1, 1)")
    parts = F.ceil(F.col("n") / MEMBERS_PER_TASK)
    placed = members.withColumn("part", F.pmod(F.hash(register), parts))
    crowded = placed.filter(F.col("n") > MEMBERS_PER_TASK).groupBy("bucket", "part").agg(
        F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).alias("pieces")
    )
    # With the bucket in the hash, documents parted in one bucket can meet in another.
    spread = placed.join(crowded, ["bucket", "part"], "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("node", "bucket"), F.col("pieces")), F.lit(0))
    )
    member = F.struct("node", "code")
    groups = spread.groupBy("bucket", "part", "piece").agg(F.first("n").alias("n"), F.collect_list(member).alias("members"))
    nominees = _central(groups.filter(F.col("n") > MEMBERS_PER_TASK)).groupBy("bucket").agg(F.collect_list(member).alias("members"))
    groups = groups.join(_central(nominees).select("bucket", member.alias("extra")), "bucket", "left")
    everyone = F.when(F.col("extra").isNull(), F.col("members")).otherwise(
        F.array_distinct(F.concat("members", F.array("extra")))
    )
    least = _least_agreement(similarity)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for group in batch.column("members"):
                nodes = group.values.field("node").to_pylist()
                for i, j in likely_links(_codes(group.values), least):
                    found.add((min(nodes[i], nodes[j]), max(nodes[i], nodes[j])))
            pairs = sorted(found)
            yield pa.record_batch([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], names=["pivot", "node"])

    grouped = groups.select(everyone.alias("members")).filter(F.size("members") > 1)
    return grouped.mapInArrow(pick, "pivot string, node string").distinct()


def compare_with_pivots(pairs: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """The pairs (``pivot``, ``node``) whose texts have at least the given similarity.

    Members of a large group are spread over tasks, each with a copy of the pivot's text.
    """
    sizes = pairs.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / MEMBERS_PER_TASK).cast("int").alias("parts"))
    members = pairs.join(sizes, "pivot").select(
        "pivot", "node", F.pmod(F.hash("node"), "parts").alias("part"), F.lit(1).alias("role")
    )
    pivots = sizes.select("pivot", F.col("pivot").alias("node"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("role"))
    groups = (
        members.unionByName(pivots)
        .join(texts, "node")
        .repartition("pivot", "part")
        .sortWithinPartitions("pivot", "part", "role")
        .select("pivot", "node", "role", "text")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = (np.zeros(0, np.uint64), np.zeros(0))
        for batch in slices_by_bytes(batches, "text"):
            hashes, counts, bounds = weighted_shingles(batch.column("text"), shingle)
            alike = np.zeros(batch.num_rows, bool)
            for i, role in enumerate(batch.column("role").to_numpy()):
                own = slice(bounds[i], bounds[i + 1])
                if role == 0:
                    pivot = hashes[own], counts[own]
                else:
                    alike[i] = similarity_of(*pivot, hashes[own], counts[own]) >= similarity
            yield batch.select(["pivot", "node"]).filter(pa.array(alike))

    return groups.mapInArrow(compare, "pivot string, node string")


def least_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one part of the links (``a``, ``b``), each with the least node that the part connects it to."""
    links = pa.Table.from_batches(batches, pa.schema([("a", pa.string()), ("b", pa.string())]))
    nodes = pc.unique(pa.chunked_array(links.column("a").chunks + links.column("b").chunks, pa.string()))
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(links.column(c), value_set=nodes).to_numpy() for c in ("a", "b"))
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        x, y = root[a], root[b]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]
    yield pa.record_batch([nodes, nodes.take(pa.array(root))], names=["node", "root"])


def connected(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """The least member (``root``) of each node's component, for the nodes of ``links`` (``a``, ``b``).

    Similar texts have many links. Each part of them is first reduced to one link a node,
    which is all there is to do if one task can hold them; else the parts' links are followed.
    """
    links = links.select("a", "b").distinct().checkpoint()
    parts = -(-links.count() // links_per_task)
    reduced = links.repartition(max(parts, 1)).mapInArrow(least_members, "node string, root string").checkpoint()
    if parts <= 1:
        return reduced
    links = reduced.select(F.col("node").alias("a"), F.col("root").alias("b"))
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node").checkpoint()
    while True:
        nearby = both.join(roots, F.col("b") == F.col("node")).groupBy("a").agg(F.min("root").alias("near"))
        stepped = roots.join(nearby, F.col("node") == F.col("a")).select("node", "root", F.least("root", "near").alias("next"))
        # Following the root's own root halves long chains.
        onward = stepped.select(F.col("node").alias("at"), F.col("next").alias("far"))
        moved = stepped.join(onward, F.col("next") == F.col("at"), "left").select(
            "node", "root", F.least("next", F.coalesce("far", "next")).alias("next")
        ).checkpoint()
        changed = not moved.filter("root <> next").isEmpty()
        roots = moved.select("node", F.col("next").alias("root"))
        if not changed:
            return roots


def links_within(block: pa.Table, shingle: int, similarity: float) -> list[tuple[str, str]]:
    """Links from the rows that ask (``asks``) to similar ones of another component (``root``).

    One link is enough for two components.
    """
    block = block.combine_chunks()
    nodes, roots = (block.column(x).to_pylist() for x in ("node", "root"))
    asks = block.column("asks").to_numpy()
    codes = np.frombuffer(b"".join(block.column("code").to_pylist()), np.uint8).reshape(len(nodes), -1)
    hashes, counts, bounds = weighted_shingles(block.column("text").combine_chunks(), shingle)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    sizes = np.diff(bounds)
    repeats = np.add.reduceat(counts, bounds[:-1]) > sizes
    component = np.unique(roots, return_inverse=True)[1]
    own, links = np.zeros(len(vocabulary), bool), []
    for row in np.flatnonzero(asks):
        span = slice(bounds[row], bounds[row + 1])
        own[numbers[span]] = True
        common = np.add.reduceat(own[numbers].astype(np.int64), bounds[:-1])
        own[numbers[span]] = False
        alike = common / (sizes + sizes[row] - common) >= similarity
        # Only repeated shingles make the two similarities differ.
        unsure = ~alike & (repeats | repeats[row]) & ~asks & ((codes == codes[row]).mean(axis=1) >= _least_agreement(similarity))
        for other in (*np.flatnonzero(alike & ~asks), *np.flatnonzero(unsure)):
            if component[other] == component[row]:
                continue
            there = slice(bounds[other], bounds[other + 1])
            if alike[other] or similarity_of(hashes[span], counts[span], hashes[there], counts[there]) >= similarity:
                links.append((nodes[row], nodes[other]))
                component[component == component[other]] = component[row]
    return links


def missed_links(members: DataFrame, roots: DataFrame, texts: DataFrame, shingle: int, similarity: float) -> DataFrame:
    """Links (``a``, ``b``) between similar documents that buckets connect but ``roots`` hold apart.

    Documents outside the largest component of such a crowd are compared with all of
    the crowd, block by block; those inside it are connected already.
    """
    # In smaller buckets the nearest ones are all there are.
    large = members.filter(F.col("n") > NEAREST + 1).select("bucket", "node")
    rooted = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # A bucket connects components, and few buckets hold more than one.
    shared = rooted.select("bucket", "root").distinct()
    least = shared.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("last")).filter("least <> last")
    crowds = connected(shared.join(least, "bucket").select(F.col("root").alias("a"), F.col("least").alias("b")))
    crowded = rooted.select("node", "root").distinct().join(
        crowds.select(F.col("node").alias("root"), F.col("root").alias("crowd")), "root"
    )
    found = crowded.join(texts, "node").select("crowd", "root", "node", "code", "text").checkpoint()
    weight = F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum(F.octet_length("text")) / BLOCK_BYTES)
    components = found.groupBy("crowd", "root").agg(F.count(F.lit(1)).alias("size"), weight.alias("weight"))
    sizes = components.groupBy("crowd").agg(
        F.max_by("root", F.struct("size", "root")).alias("main"),
        F.ceil(F.sum("weight")).alias("all"),
        F.ceil(F.sum("weight") - F.max_by("weight", F.struct("size", "root"))).alias("strays"),
    )
    placed = found.join(sizes, "crowd")

    def own(blocks: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.greatest(F.col(blocks), F.lit(1)))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col(blocks), F.lit(1)) - 1))

    columns = ["node", "root", "code", "text"]
    asking = placed.filter("root <> main").select("crowd", own("strays").alias("x"), every("all").alias("y"), *columns, F.lit(1).alias("asks"))
    asked = placed.select("crowd", every("strays").alias("x"), own("all").alias("y"), *columns, F.lit(0).alias("asks"))
    blocks = (
        asking.unionByName(asked)
        .repartition("crowd", "x", "y")
        .sortWithinPartitions("crowd", "x", "y")
        .select(F.concat_ws(" ", "crowd", "x", "y").alias("block"), *columns, F.col("asks").cast("boolean").alias("asks"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            links = links_within(pa.Table.from_batches(held), shingle, similarity)
            return pa.record_batch([pa.array([x[k] for x in links], pa.string()) for k in (0, 1)], names=["a", "b"])

        held, current = [], None
        for batch in slices_by_bytes(batches, "text"):
            names = batch.column("block").to_numpy(zero_copy_only=False)
            starts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)]
            for start, end in zip(starts, starts[1:], strict=False):
                if names[start] != current and held:
                    yield linked(held)
                    held = []
                current = names[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield linked(held)

    return blocks.mapInArrow(compare, "a string, b string")


def group_near_duplicates(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``text_md5`` and ``first``.

    ``class_id`` is the least id of the document's group of near duplicates, and
    ``first`` marks the document that has it. Groups are connected: every member is
    similar to some other one. Documents with equal texts share a group, also those
    without words (null counts as empty). A group without any id has a null
    ``class_id``. Repeated rows are marked alike.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "near")
    sign_documents(docs, shingle).write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    signed.select("node", "code", "bands").dropDuplicates(["node"]).write.parquet(f"{folder}/nodes")
    members = bucket_members(spark.read.parquet(f"{folder}/nodes")).checkpoint()
    keyed = texts_of(docs).select(F.md5(F.col("text").cast("binary")).alias("node"), "text")
    pairs = candidate_pairs(members, similarity).checkpoint()
    concerned = pairs.select(F.explode(F.array("pivot", "node")).alias("node"))
    concerned = concerned.union(members.filter(F.col("n") > NEAREST + 1).select("node")).distinct()
    keyed.join(concerned, "node").dropDuplicates(["node"]).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    links = compare_with_pivots(pairs, texts, shingle, similarity).select(F.col("pivot").alias("a"), F.col("node").alias("b")).checkpoint()
    roots = connected(links)
    coded = texts.join(spark.read.parquet(f"{folder}/nodes").select("node", "code"), "node")
    missed = missed_links(members, roots, coded, shingle, similarity).checkpoint()
    if not missed.isEmpty():
        roots = connected(links.union(missed))

    grouped = signed.select("doc_id", "node").join(roots, "node", "left").select(
        "doc_id", F.col("node").alias("text_md5"), F.coalesce("root", "node").alias("root")
    )
    # Ids come before nulls, and among equal ids the least digest.
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_md5")
    least = grouped.groupBy("root").agg(F.min(order).alias("least"), F.min("doc_id").alias("class_id"))
    return grouped.join(least, "root").select("doc_id", "class_id", "text_md5", order.eqNullSafe(F.col("least")).alias("first"))


def keep_first(docs: DataFrame, shingle: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one row of each group stays."""
    groups = group_near_duplicates(docs, shingle, similarity)
    kept = groups.filter("first").select(F.col("doc_id").alias("_id"), F.col("text_md5").alias("_md5")).distinct()
    keyed = docs.withColumn("_text_md5", F.md5(F.coalesce("text", F.lit("")).cast("binary")))
    found = keyed.join(kept, (F.col("_text_md5") == F.col("_md5")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    # Only repeated rows with the same id and text are left to choose from.
    copies = Window.partitionBy("doc_id", "_text_md5").orderBy("_text_md5")
    return found.withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1").select(docs.columns)
