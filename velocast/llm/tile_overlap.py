"""Find documents that contain benchmark items, also with their passages in another order.

Greedy string tiling: runs of words shared by a document and an item are found by
rolling hashes; the longest one is marked on both sides, then the longest of what is
left, and so on. The share of an item's words covered by such tiles tells a leak.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.texts import shingle_hashes, slices_by_bytes, split_words, texts_of

# Words of the shortest tile.
LEAST_TILE = 5
# Bytes of benchmark text that tasks hold at a time; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
# Words of the longest phrase whose endless repetition is cut short before places are paired.
LONGEST_PERIOD = 8


def greedy_tiles(at: np.ndarray, there: np.ndarray, least: int, words: int, item_words: int) -> list[tuple[int, int, int]]:
    """Longest-first, non-overlapping common runs (place in the text, place in the item, words).

    ``at`` and ``there`` are the places where equal runs of ``least`` words start.
    """
    diagonal = at - there
    order = np.lexsort((at, diagonal))
    at, there, diagonal = at[order], there[order], diagonal[order]
    breaks = np.flatnonzero((np.diff(diagonal) != 0) | (np.diff(at) != 1)) + 1
    starts, ends = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(at)]])
    heap = [(-int(e - s) - least + 1, int(at[s]), int(there[s])) for s, e in zip(starts, ends, strict=True)]
    heapq.heapify(heap)
    taken, covered, tiles = np.zeros(words, bool), np.zeros(item_words, bool), []
    while heap:
        length, a, b = heapq.heappop(heap)
        free = ~(taken[a : a - length] | covered[b : b - length])
        if free.all():
            taken[a : a - length] = covered[b : b - length] = True
            tiles.append((a, b, -length))
            continue
        # Something longer took a part: what is left of the run goes back in line.
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for s, e in edges.reshape(-1, 2):
            if e - s >= least:
                heapq.heappush(heap, (int(s - e), a + int(s), b + int(s)))
    return tiles


def without_middles(hashes: np.ndarray, bounds: np.ndarray, places: np.ndarray, words: int) -> np.ndarray:
    """Drop ``places`` deep inside stretches that repeat a short phrase.

    An item of at most ``words`` words can't fill more than the kept start and end of
    such a stretch, so its tiles cover as much as before.
    """
    for period in range(1, LONGEST_PERIOD + 1):
        start = bounds[np.searchsorted(bounds, places, "right") - 1]
        repeats = places - period >= start
        repeats[repeats] = hashes[places[repeats]] == hashes[places[repeats] - period]
        first = np.flatnonzero(~repeats | (np.diff(places, prepend=-2) != 1))
        size = np.diff(first, append=len(places))
        inside = np.arange(len(places)) - np.repeat(first, size)
        places = places[(inside < 2 * words) | (np.repeat(size, size) - inside <= words)]
    return places


class ItemIndex:
    """Benchmark items as sorted hashes of their short word runs."""

    def __init__(self, texts: list[str], least: int):
        words = split_words(pa.array(texts, pa.string()), "letters")
        hashes, bounds = shingle_hashes(words, least)
        owners = np.repeat(np.arange(len(texts)), np.diff(bounds))
        places = np.arange(len(hashes)) - bounds[owners]
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owners, self.places = hashes[order], owners[order], places[order]
        self.lengths = np.diff(words.bounds)
        self.least = least
        # A bitmap spares most words of the corpus the search.
        self.seen = np.zeros(1 << 22, bool)
        self.seen[hashes & np.uint64((1 << 22) - 1)] = True

    def matches(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of positions: in ``hashes``, of texts that start at ``bounds``, and in this index."""
        maybe = np.flatnonzero(self.seen[hashes & np.uint64((1 << 22) - 1)])
        maybe = without_middles(hashes, bounds, maybe, int(self.lengths.max(initial=0)))
        low = np.searchsorted(self.hashes, hashes[maybe], "left")
        counts = np.searchsorted(self.hashes, hashes[maybe], "right") - low
        inside = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return np.repeat(maybe, counts), np.repeat(low, counts) + inside


def overlaps(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, least: int = LEAST_TILE) -> DataFrame:
    """Pairs of documents and benchmark items of which at least ``coverage`` stands in the document.

    Returns ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` (word places in document
    and item, and words). Case and punctuation don't count. Null texts and items
    shorter than a tile match nothing; repeated rows are each reported.
    """
    spark = docs.sparkSession
    items = benchmark.filter("text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, coverage double, tiles array<struct<at:int,item_at:int,words:int>>"
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        held = spark.sparkContext.broadcast((rows.column("text").to_pylist(), rows.column("item_id").to_pylist()))
        part = texts_of(docs).mapInArrow(_scanner(held, coverage, least, schema), schema)
        found = part if found is None else found.unionByName(part)
    return found


def _scanner(held, coverage: float, least: int, schema: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, ids = held.value
        index = ItemIndex(texts, least)
        tile = pa.struct([("at", pa.int32()), ("item_at", pa.int32()), ("words", pa.int32())])
        for batch in slices_by_bytes(batches, "text"):
            words = split_words(batch.column("text"), "letters")
            hashes, bounds = shingle_hashes(words, least)
            position, entry = index.matches(hashes, bounds)
            document = np.searchsorted(bounds, position, "right") - 1
            order = np.lexsort((index.owners[entry], document))
            position, entry, document = position[order], entry[order], document[order]
            item = index.owners[entry]
            cuts = np.flatnonzero((np.diff(document) != 0) | (np.diff(item) != 0)) + 1
            rows, items, shares, tilings = [], [], [], []
            for s, e in zip([0, *cuts], [*cuts, len(entry)], strict=True):
                if s == e:
                    continue
                doc, own = int(document[s]), int(item[s])
                tiles = greedy_tiles(
                    position[s:e] - bounds[doc],
                    index.places[entry[s:e]],
                    least,
                    int(words.bounds[doc + 1] - words.bounds[doc]),
                    int(index.lengths[own]),
                )
                share = sum(t[2] for t in tiles) / index.lengths[own]
                if share >= coverage:
                    rows.append(doc)
                    items.append(ids[own])
                    shares.append(float(share))
                    tilings.append([dict(zip(("at", "item_at", "words"), t, strict=True)) for t in tiles])
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(items), pa.array(shares, pa.float64()), pa.array(tilings, pa.list_(tile))]
            if rows:
                yield pa.record_batch(columns, names=["doc_id", "item_id", "coverage", "tiles"])

    return scan
