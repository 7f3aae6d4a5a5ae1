"""Link nearly equal vectors through spherical caps.

Directions are products of small random codes: the space is turned at random and cut into
blocks, and every combination of one code word for each block is a direction. A vector's
caps are all directions that it agrees with more than its own threshold, which is set so
that every vector has equally many; they are decoded block by block without looking at
the others. Vectors of one label that share a cap meet there and are compared by their
exact cosine; a pair counts in the first cap that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.operators.components import connected_components
from velocast.session import ensure_checkpoint_dir, run_folder

# Independent codes, and a vector's caps in each.
CODES = 4
CAPS_PER_CODE = 8
# Directions of a code for each vector of the largest label, which leaves few strangers in a cap.
DIRECTIONS_PER_VECTOR = 16
# Code words of a block; more directions take more blocks.
LARGEST_BLOCK_CODE = 1024
# Members of a cap that are compared in the same task; larger caps are cut into blocks.
MEMBERS_PER_BLOCK = 1024


class ProductCode:
    """Random directions in a space of ``size`` dimensions, as products of one small code for each block."""

    def __init__(self, size: int, directions: int, seed: int):
        rng = np.random.default_rng(seed)
        blocks = min(size, max(2, int(np.ceil(np.log(directions) / np.log(LARGEST_BLOCK_CODE)))))
        words = max(2, int(np.ceil(directions ** (1 / blocks))))
        self.turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        self.bounds = np.linspace(0, size, blocks + 1).astype(int)
        self.words = []
        for width in np.diff(self.bounds):
            code = rng.normal(size=(words, width))
            self.words.append(code / np.linalg.norm(code, axis=1, keepdims=True) * np.sqrt(width / size))

    def caps_of(self, vectors: np.ndarray, caps: int) -> np.ndarray:
        """For each vector the ``caps`` directions that it agrees with most (fewer if there are fewer).

        The best sums over some blocks go on from the best sums over the blocks before.
        """
        turned = vectors @ self.turn
        reached, direction = np.zeros((len(vectors), 1)), np.zeros((len(vectors), 1), np.int64)
        for a, b, code in zip(self.bounds, self.bounds[1:], self.words, strict=False):
            agreement = turned[:, a:b] @ code.T
            word = np.argpartition(-agreement, min(caps, len(code)) - 1, axis=1)[:, :caps]
            sums = (reached[:, :, None] + np.take_along_axis(agreement, word, 1)[:, None, :]).reshape(len(vectors), -1)
            ids = (direction[:, :, None] * len(code) + word[:, None, :]).reshape(len(vectors), -1)
            best = np.argpartition(-sums, min(caps, sums.shape[1]) - 1, axis=1)[:, :caps]
            reached, direction = np.take_along_axis(sums, best, 1), np.take_along_axis(ids, best, 1)
        return direction


def _caps_for(directions: int) -> int:
    """Caps per code: among more directions two near vectors share fewer, so each gets more."""
    return max(CAPS_PER_CODE, round(directions**0.18))


def _unit(column: pa.Array) -> np.ndarray:
    vectors = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    # Dividing by the largest number first keeps the squares of huge and tiny ones finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def with_caps(classes: DataFrame, directions: int) -> DataFrame:
    """Add ``caps``, the numbers of all caps of each ``vector``."""
    caps = _caps_for(directions)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, list[ProductCode]] = {}
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                if size not in codes:
                    codes[size] = [ProductCode(int(size), directions, seed) for seed in range(CODES)]
                vectors = _unit(rows.column("vector"))
                found = [np.sort(code.caps_of(vectors, caps), axis=1) * CODES + n for n, code in enumerate(codes[size])]
                found = np.concatenate(found, axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.record_batch([*rows.columns, lists], names=[*batch.schema.names, "caps"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.schema.fields)
    return classes.mapInArrow(decode, f"{schema}, caps array<long>")


def _shared_before(caps: np.ndarray, cap: int) -> np.ndarray:
    """Which pairs of rows already share a cap with a smaller number than ``cap``."""
    values, column, times = np.unique(caps, return_inverse=True, return_counts=True)
    column = column.reshape(caps.shape)
    shared = np.flatnonzero((times > 1) & (values < cap))
    place = np.full(len(values), -1)
    place[shared] = np.arange(len(shared))
    member = np.zeros((len(caps), len(shared) + 1), np.float32)
    member[np.arange(len(caps))[:, None], place[column]] = 1  # caps of no interest land in the last column
    member = member[:, :-1]
    return member @ member.T > 0


def linked_in_cap(rows: pa.Table, cosine: float) -> pa.RecordBatch:
    """The rows of one block of a cap that have links: ``node``, ``links`` first found here, and the least node ``near`` reached."""
    rows = rows.combine_chunks()
    nodes, sides, copies = (rows.column(c).to_numpy() for c in ("node", "side", "copies"))
    vectors = _unit(rows.column("vector").combine_chunks())
    caps = rows.column("caps").combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    alike = vectors @ vectors.T >= cosine
    np.fill_diagonal(alike, False)
    if rows.column("x")[0] != rows.column("y")[0]:  # pairs within one side belong to another block
        alike &= sides[:, None] != sides[None, :]
    linked = np.flatnonzero(alike.any(axis=1))
    alike, nodes, copies = alike[np.ix_(linked, linked)], nodes[linked], copies[linked]
    links = (alike & ~_shared_before(caps[linked], rows.column("cap")[0].as_py())) @ copies if len(linked) else copies
    least = nodes.copy()
    waiting = np.ones(len(nodes), bool)
    for start in np.argsort(nodes):
        if waiting[start]:
            reached = np.zeros(len(nodes), bool)
            edge = np.array([start])
            while len(edge):
                reached[edge] = True
                edge = np.flatnonzero(alike[edge].any(axis=0) & ~reached)
            least[reached], waiting[reached] = nodes[start], False
    return pa.record_batch([pa.array(x, pa.int64()) for x in (nodes, links, least)], names=["node", "links", "near"])


def compare_in_caps(coded: DataFrame, cosine: float) -> DataFrame:
    """Links between the vectors of each label that share a cap, as rows of ``linked_in_cap``."""
    place = ["label", "size", "cap"]
    members = coded.select("node", "label", "size", F.explode("caps").alias("cap"))
    crowded = members.groupBy(*place).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / MEMBERS_PER_BLOCK).cast("int")
    placed = (
        members.join(crowded, place)
        .withColumn("side", F.pmod(F.xxhash64("node"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("node", "cap", "side", F.least("side", "other").alias("x"), F.greatest("side", "other").alias("y"))
    )
    block = ["label", "size", "cap", "x", "y"]
    rows = placed.join(coded, "node").repartition(*block).sortWithinPartitions(*block)
    block_id = F.xxhash64(*block).alias("block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            starts = [0, *(np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist(), len(blocks)] if len(blocks) else [0]
            for start, end in zip(starts, starts[1:], strict=False):
                if blocks[start] != current and held:
                    yield linked_in_cap(pa.Table.from_batches(held), cosine)
                    held = []
                current = blocks[start]
                held.append(batch.slice(start, end - start))
        if held:
            yield linked_in_cap(pa.Table.from_batches(held), cosine)

    columns = ["cap", "x", "y", "side", "node", "copies", "vector", "caps"]
    return rows.select(block_id, *columns).mapInArrow(compare, "node long, links long, near long")


def link_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link the vectors of equal ``label`` whose cosine is at least ``cosine``; one row for each input row.

    Returns ``vec_id``, ``n_links`` (other ids linked directly), ``component_id`` (the least
    id reachable by links) and ``kept`` (whether that is its own). Equal vectors of a label
    are compared once and linked with each other. Rows with a null label or id, and
    vectors that are null, empty, all zero or hold null or non-finite numbers, link with nothing
    and are kept; so do vectors of different length. Rows repeated whole count once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    folder = run_folder(spark, "caps")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", F.col("embedding").alias("vector"))
    # Two hashes name a vector; adding zero turns -0.0 into 0.0.
    plain = F.transform("vector", lambda x: x + F.lit(0).cast("float"))
    keyed = rows.withColumns({"key": F.when(usable, F.xxhash64("label", plain)), "check": F.when(usable, F.xxhash64(plain, "label"))})
    key = ["key", "check"]
    classes = keyed.filter("key is not null").groupBy(*key).agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.min("vec_id").alias("first_id"), F.count_distinct("vec_id").alias("copies")
    )
    classes.select("*", F.size("vector").alias("size"), F.monotonically_increasing_id().alias("node")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    largest = classes.groupBy("label", "size").count().agg(F.max("count")).first()[0] or 1
    compared = classes.select("node", "label", "size", "copies", "vector")
    with_caps(compared, largest * DIRECTIONS_PER_VECTOR).write.parquet(f"{folder}/coded")
    found = compare_in_caps(spark.read.parquet(f"{folder}/coded"), cosine).checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "node", "near")
    known = classes.select(*key, "node", "first_id", "copies").join(links, "node", "left").join(groups, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node")).checkpoint()
    least = known.groupBy("component").agg(F.min("first_id").alias("component_id"))
    facts = known.join(least, "component").select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return keyed.join(facts, key, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
