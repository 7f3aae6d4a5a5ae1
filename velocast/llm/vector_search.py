"""Nearest neighbours by cosine, through binary codes indexed in several substrings.

Vectors become bits by rotations learnt on a sample (iterative quantisation). Each
block of rows is indexed by every 16-bit substring of its codes. Two codes within a
radius agree up to radius/substrings bits in at least one substring (pigeonhole), so
probing all near values of each substring retrieves every code within the radius; the
vectors found are then ranked by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import ensure_checkpoint_dir

# Rows on which rotations and radius are fitted.
FITTED_ROWS = 20_000
ROTATIONS = 4
# Query vectors that tasks hold at a time; more queries take several passes.
QUERIES_PER_PASS = 20_000
# Share of true neighbours in the sample that the radius must retrieve.
RETRIEVED = 0.98


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, steps: int = 20) -> np.ndarray:
    """Orthogonal maps, side by side, after which the signs of the sample lose the least."""
    rng = np.random.default_rng(7)
    size, found = sample.shape[1], []
    for _ in range(rotations):
        turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        for _ in range(steps):
            left, _, right = np.linalg.svd(np.sign(sample @ turn).T @ sample)
            turn = (left @ right).T
        found.append(turn)
    columns = np.concatenate(found, axis=1)
    return columns[:, : columns.shape[1] // 16 * 16] if columns.shape[1] >= 16 else np.tile(columns, (1, 16))[:, :16]


def codes_of(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One row of 16-bit substrings for each vector."""
    return np.packbits(vectors @ rotations > 0, axis=1).view(np.uint16)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hamming distances between all rows of two sets of codes."""
    out = np.zeros((len(a), len(b)), np.uint16)
    for part in range(a.shape[1]):
        out += np.bitwise_count(a[:, part, None] ^ b[None, :, part])
    return out


def fitting_radius(sample: np.ndarray, rotations: np.ndarray, neighbours: int) -> int:
    """The code distance within which the sample finds nearly all its true neighbours.

    Neighbours in the whole table are nearer than in a sample, so there it finds more.
    """
    asked = sample[:: max(1, len(sample) // 200)][:200]
    near = asked @ sample.T
    near[near > 1 - 1e-12] = -2
    best = np.argsort(-near, axis=1)[:, :neighbours]
    apart = _distances(codes_of(asked, rotations), codes_of(sample, rotations))
    return int(np.quantile(np.take_along_axis(apart, best, 1), RETRIEVED)) + 1 if best.size else rotations.shape[1]


def search_block(queries: np.ndarray, rows: np.ndarray, rotations: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, row) of all pairs whose codes differ in at most ``radius`` bits."""
    asked, stored = codes_of(_unit(queries), rotations), codes_of(_unit(rows), rotations)
    reach = radius // stored.shape[1]
    probed = np.zeros((len(asked), len(stored)), bool)
    for part in range(stored.shape[1]):
        # The index of a substring: its distinct values, and the rows that have each.
        values, member = np.unique(stored[:, part], return_inverse=True)
        probed |= (np.bitwise_count(asked[:, part, None] ^ values[None, :]) <= reach)[:, member]
    query, row = np.nonzero(probed)
    apart = np.bitwise_count(asked.view(np.uint16)[query] ^ stored[row]).sum(axis=1, dtype=np.int64)
    return query[apart <= radius], row[apart <= radius]


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows that take part: with an id, and a vector of finite numbers that aren't all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    return vectors.select("vec_id", vector.alias("vector")).filter(
        "vec_id is not null and vector is not null"
    ).filter(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def nearest(vectors: DataFrame, neighbours: int = 5, every: int = 50) -> DataFrame:
    """For each vector whose id is divisible by ``every``, its nearest other vectors by cosine.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id. Vectors that are null, all zero, or hold null or non-finite numbers take
    no part, nor do those of another length than most. Rows repeated whole count once.
    A query that finds too few within the radius searches everything.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    usable = _usable(vectors)
    length = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == length["n"])
    fitted = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FITTED_ROWS).toArrow()
    sample = _unit(_matrix(fitted.column("vector").combine_chunks()))
    rotations = learn_rotations(sample)
    radius = fitting_radius(sample, rotations, neighbours)

    queries = usable.filter(F.col("vec_id") % every == 0)
    found = _search(usable, queries, rotations, radius, neighbours, schema).checkpoint()
    # Blocks may each have found a copy of the same row.
    full = found.groupBy("query_id").agg(F.countDistinct("vec_id").alias("count")).filter(F.col("count") >= neighbours)
    rest = queries.join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
    again = _search(usable, rest, rotations, rotations.shape[1], neighbours, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.unionByName(again)
        .distinct()
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unrepeated(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Positions of the rows without those that repeat an earlier id and vector."""
    if len(np.unique(ids)) == len(ids):
        return np.arange(len(ids))
    # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
    whole = np.column_stack([ids.astype(np.int64), (vectors + 0.0).view(np.int64)])
    return np.sort(np.unique(whole, axis=0, return_index=True)[1])


def _search(rows: DataFrame, queries: DataFrame, rotations: np.ndarray, radius: int, neighbours: int, schema: str) -> DataFrame:
    """The best rows of each block of ``rows`` for each query."""
    passes = queries.count() // QUERIES_PER_PASS + 1
    found = None
    for turn in range(passes):
        block = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == turn).distinct().toArrow()
        held = rows.sparkSession.sparkContext.broadcast(block)
        part = rows.mapInArrow(_searcher(held, rotations, radius, neighbours), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _searcher(held, rotations: np.ndarray, radius: int, neighbours: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = held.value
        if not asked.num_rows:
            return
        ids, vectors = asked.column("vec_id").to_numpy(), _matrix(asked.column("vector").combine_chunks())
        lengths = np.linalg.norm(vectors, axis=1)
        for batch in batches:
            if not batch.num_rows:
                continue
            own, rows = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"))
            # Copies of a near row must not take the places of other neighbours.
            kept = _unrepeated(own, rows)
            own, rows = own[kept], rows[kept]
            sizes = np.linalg.norm(rows, axis=1)
            for start in range(0, len(ids), 256):
                query, row = search_block(vectors[start : start + 256], rows, rotations, radius)
                query += start
                other = ids[query] != own[row]
                query, row = query[other], row[other]
                score = np.einsum("ij,ij->i", vectors[query], rows[row]) / (lengths[query] * sizes[row])
                order = np.lexsort((own[row], -score, query))
                query, row, score = query[order], row[order], score[order]
                place = np.arange(len(query)) - np.searchsorted(query, query)
                best = place < neighbours
                yield pa.record_batch(
                    [pa.array(ids[query[best]], pa.int64()), pa.array(own[row[best]], pa.int64()), pa.array(score[best])],
                    names=["query_id", "vec_id", "score"],
                )

    return search
