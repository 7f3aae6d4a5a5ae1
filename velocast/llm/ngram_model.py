"""Score texts with a word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs of the training documents. The counts are stored in
the shared folder as sorted arrays, divided into shards by hash, and every task that
scores texts maps those files into memory instead of loading them.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.texts import mix, slices_by_bytes, split_words, texts_of
from velocast.session import run_folder

# Text bytes for each shard of the model.
SHARD_BYTES = 16 << 20
# Distinct entries that a task holds before it passes them on.
HELD_ENTRIES = 6_000_000

END = np.uint64(0x656E64)  # stands for the end of a text among the word hashes
COUNTS = "shard int, keys binary, counts binary"
HISTORY = np.dtype([("total", "<u8"), ("once", "<u4"), ("twice", "<u4"), ("more", "<u4"), ("before", "<u4")])


def save_array(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array to the shared folder; a repeated attempt replaces the file by an equal one."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(draft) as out:
        np.lib.format.write_array(out, np.ascontiguousarray(array), allow_pickle=False)
    store.move(draft, f"{path}/{name}.npy")


def map_array(folder: str, name: str) -> np.ndarray:
    """A stored array, mapped into memory; from a remote store by way of an unnamed local copy."""
    store, path = fs.FileSystem.from_uri(folder)
    if isinstance(store, fs.LocalFileSystem):
        return np.load(f"{path}/{name}.npy", mmap_mode="r")
    with store.open_input_stream(f"{path}/{name}.npy") as remote, tempfile.NamedTemporaryFile() as local:
        while chunk := remote.read(1 << 22):
            local.write(chunk)
        local.flush()
        return np.load(local.name, mmap_mode="r")


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_keys(texts: DataFrame, keys_of: Callable, shard_of: Callable, shards: int) -> DataFrame:
    """Count 64-bit keys of all texts: packed rows ``COUNTS``, several for each shard."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        shard = shard_of(keys)
        order = np.argsort(shard, kind="stable")
        keys, counts, bounds = keys[order], counts[order].astype(np.uint32), np.searchsorted(shard[order], np.arange(shards + 1))
        spans = [(n, slice(a, b)) for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
        columns = [pa.array([x[s].tobytes() for _, s in spans], pa.binary()) for x in (keys, counts)]
        return pa.record_batch([pa.array([n for n, _ in spans], pa.int32()), *columns], names=["shard", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in slices_by_bytes(batches, "text"):
            held.append(keys_of(batch.column("text")))
            if sum(map(len, held)) > HELD_ENTRIES:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    return texts.mapInArrow(count, COUNTS)


def merged_shards(batches: Iterator[pa.RecordBatch], value: type = np.uint32) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The packed rows of this task by shard, with equal keys summed."""
    parts: dict[int, list] = {}
    for batch in batches:
        for shard, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts.setdefault(shard, []).append((np.frombuffer(keys, np.uint64), np.frombuffer(counts, value)))
    for shard in list(parts):
        keys, counts = (np.concatenate(x) for x in zip(*parts.pop(shard), strict=True))
        yield shard, *summed(keys, counts.astype(np.int64))


def word_sequence(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, and the bounds of the texts in it."""
    words = split_words(column)
    bounds = words.bounds + np.arange(len(words.bounds))
    hashes = np.empty(bounds[-1], np.uint64)
    is_end = np.zeros(len(hashes), bool)
    is_end[bounds[1:] - 1] = True
    hashes[is_end], hashes[~is_end] = END, words.hashes
    return hashes, bounds


class Model:
    """A stored model, opened by the tasks that use it; words are numbered by shard and hash."""

    def __init__(self, folder: str, shards: int, offsets: np.ndarray):
        self.folder, self.shards, self.offsets = folder, shards, offsets
        self.array = cache(lambda name: map_array(folder, name))

    def __reduce__(self):
        return Model, (self.folder, self.shards, self.offsets)

    @property
    def words(self) -> int:
        return int(self.offsets[-1])

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix(keys) % np.uint64(self.shards)).astype(np.int64)

    def _find(self, kind: str, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shard, place in it (-1 if absent) and count of each of the sorted or unsorted distinct keys."""
        shard = self.shard_of(keys)
        place, count = np.full(len(keys), -1), np.zeros(len(keys), np.int64)
        for n in np.unique(shard):
            if self.offsets[n + 1] == self.offsets[n] and kind == "words":
                continue
            own = np.flatnonzero(shard == n)
            stored = self.array(f"{kind}-{n}-keys")
            at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
            hit = stored[at] == keys[own] if len(stored) else np.zeros(len(own), bool)
            place[own[hit]] = at[hit]
            count[own[hit]] = self.array(f"{kind}-{n}-counts")[at[hit]]
        return shard, place, count

    def numbers(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each word (-1 if unknown) and its count."""
        distinct, back = np.unique(hashes, return_inverse=True)
        shard, place, count = self._find("words", distinct)
        return np.where(place < 0, -1, place + self.offsets[shard])[back], count[back]

    def pairs(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Word numbers and counts, the number of the word before each (``words`` at a start), and bounds."""
        hashes, bounds = word_sequence(column)
        number, count = self.numbers(hashes)
        before = np.concatenate([[self.words], number[:-1]]) if len(number) else number
        before[bounds[:-1]] = self.words
        return number, count, before, bounds

    def pair_counts(self, keys: np.ndarray) -> np.ndarray:
        distinct, back = np.unique(keys, return_inverse=True)
        return self._find("pairs", distinct)[2][back]

    def history(self, numbers: np.ndarray) -> np.ndarray:
        """What follows each word, by its number."""
        out = np.zeros(len(numbers), HISTORY)
        width = self.words // self.shards + 1
        shard = numbers // width
        for n in np.unique(shard):
            own = shard == n
            out[own] = self.array(f"history-{n}")[numbers[own] - n * width]
        return out


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and 3 or more, given how many counts are 1, 2, 3 and 4."""
    n = np.maximum(counts_of_counts.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05 * k, 0.95 * k) for k in (1, 2, 3))])


def _pair_keys(model: Model) -> Callable:
    def keys(column: pa.Array) -> np.ndarray:
        number, _, before, _ = model.pairs(column)
        return (before.astype(np.uint64) << np.uint64(32)) | number.astype(np.uint64)

    return keys


def train(texts: DataFrame, folder: str) -> tuple[Model, dict]:
    """Count the ``text`` column into a model stored in ``folder``; also its totals."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES + 8)
    blank = Model(folder, shards, np.zeros(shards + 1, np.int64))

    def store(kind: str) -> Callable:
        def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, keys, counts in merged_shards(batches):
                save_array(folder, f"{kind}-{shard}-keys", keys)
                save_array(folder, f"{kind}-{shard}-counts", counts.astype(np.uint32 if counts.max() < 2**32 else np.uint64))
                same = np.array([(counts == k).sum() for k in (1, 2, 3, 4)], np.int64)
                row = [[shard], [len(keys)], [int(counts.sum())], [same.tolist()]]
                yield pa.record_batch([pa.array(v, t) for v, t in zip(row, totals_types, strict=True)], names=totals_names)

        return save

    totals_types = (pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()))
    totals_names, totals = ["shard", "size", "total", "same"], "shard int, size long, total long, same array<long>"
    counted = count_keys(texts, lambda c: word_sequence(c)[0], blank.shard_of, shards)
    rows = counted.repartition(shards, "shard").mapInArrow(store("words"), totals).collect()
    sizes = np.zeros(shards, np.int64)
    for row in rows:
        sizes[row["shard"]] = row["size"]
    model = Model(folder, shards, np.concatenate([[0], np.cumsum(sizes)]))
    if model.words >= 2**32 - 1:
        raise ValueError("a word pair needs more than 64 bits: over four billion distinct words")
    facts = {"tokens": sum(r["total"] for r in rows), "words": model.words}

    counted = count_keys(texts, _pair_keys(model), model.shard_of, shards)
    pair_rows = counted.repartition(shards, "shard").mapInArrow(store("pairs"), totals).collect()
    present = texts.sparkSession.createDataFrame([(r["shard"],) for r in pair_rows], "shard int")
    for shard in set(range(shards)) - {r["shard"] for r in pair_rows}:
        save_array(folder, f"pairs-{shard}-keys", np.zeros(0, np.uint64))
        save_array(folder, f"pairs-{shard}-counts", np.zeros(0, np.uint32))
    facts["pairs"] = sum(r["size"] for r in pair_rows)
    facts["pair_discounts"] = discounts(sum((np.array(r["same"]) for r in pair_rows), np.zeros(4, np.int64)))
    same, followers = _store_histories(present.repartition(shards, "shard"), model)
    take = discounts(same)
    saved = take[1] * same[0] + take[2] * same[1] + take[3] * (followers - same[0] - same[1])
    facts |= {"word_discounts": take, "word_saved": saved / facts["pairs"] if facts["pairs"] else 1.0}
    return model, facts


def _store_histories(present: DataFrame, model: Model) -> tuple[np.ndarray, int]:
    """Sum up, for each word, what follows it and how many different words come before it.

    Returns how many words have 1, 2, 3 and 4 different ones before them, and how many have any.
    """
    width = model.words // model.shards + 1
    fields = len(HISTORY.names)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("shard").to_pylist():
                keys, counts = (np.asarray(model.array(f"pairs-{shard}-{x}")) for x in ("keys", "counts"))
                first, second = keys >> np.uint64(32), keys & np.uint64(2**32 - 1)
                # A key is a word's number times the fields of its history, plus the field.
                kinds = first * np.uint64(fields) + np.minimum(counts, 3).astype(np.uint64)
                parts = [
                    summed(first * np.uint64(fields), counts.astype(np.int64)),
                    *(np.unique(k, return_counts=True) for k in (kinds, second * np.uint64(fields) + np.uint64(4))),
                ]
                key, value = (np.concatenate(x) for x in zip(*parts, strict=True))
                target = (key // np.uint64(fields * width)).astype(np.int64)
                order = np.argsort(target, kind="stable")
                bounds = np.searchsorted(target[order], np.arange(model.shards + 1))
                for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    if b > a:
                        blobs = [pa.array([x[order[a:b]].tobytes()], pa.binary()) for x in (key, value.astype(np.uint64))]
                        yield pa.record_batch([pa.array([n], pa.int32()), *blobs], names=["shard", "keys", "counts"])

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, keys, values in merged_shards(batches, np.uint64):
            table = np.zeros(width, HISTORY)
            number, field = keys // np.uint64(fields) - np.uint64(shard * width), keys % np.uint64(fields)
            for n, name in enumerate(HISTORY.names):
                table[name][number[field == n].astype(np.int64)] = values[field == n]
            save_array(model.folder, f"history-{shard}", table)
            same = [*(int((table["before"] == k).sum()) for k in (1, 2, 3, 4)), int((table["before"] > 0).sum())]
            yield pa.record_batch([pa.array([shard], pa.int32()), pa.array([same], pa.list_(pa.int64()))], names=["shard", "same"])

    rows = (
        present.mapInArrow(partial, COUNTS).repartition(model.shards, "shard").mapInArrow(store, "shard int, same array<long>").collect()
    )
    for shard in set(range(model.shards)) - {r["shard"] for r in rows}:
        save_array(model.folder, f"history-{shard}", np.zeros(width, HISTORY))
    same = sum((np.array(r["same"]) for r in rows), np.zeros(5, np.int64))
    return same[:4], int(same[4])


def log_probabilities(column: pa.Array, model: Model, facts: dict) -> tuple[np.ndarray, ...]:
    """For each text: its tokens, the known ones, and its log10 probability by single words and by the model."""
    number, count, before, bounds = model.pairs(column)
    vocabulary, known = facts["words"] + 1, number >= 0
    base = np.log10((count + 0.5) / (facts["tokens"] + 0.5 * vocabulary))

    # Words alone: in how many different pairs a word is the second one.
    take = facts["word_discounts"]
    follows = np.zeros(len(number))
    follows[known] = model.history(number[known])["before"]
    pairs = max(1, facts["pairs"])
    direct = np.maximum(follows - take[np.minimum(follows, 3).astype(int)], 0) / pairs
    alone = direct + facts["word_saved"] / vocabulary

    take = facts["pair_discounts"]
    probability = alone.copy()
    past = np.zeros(len(number), HISTORY)
    past[before >= 0] = model.history(before[before >= 0])
    seen = past["total"] > 0
    total = np.maximum(past["total"], 1).astype(float)
    back_off = (take[1] * past["once"] + take[2] * past["twice"] + take[3] * past["more"]) / total
    both = seen & known
    times = np.zeros(len(number))
    times[both] = model.pair_counts((before[both].astype(np.uint64) << np.uint64(32)) | number[both].astype(np.uint64))
    direct = np.maximum(times - take[np.minimum(times, 3).astype(int)], 0) / total
    probability[seen] = (direct + back_off * alone)[seen]

    sums = lambda x: np.add.reduceat(x, bounds[:-1]) if len(x) else np.zeros(0)
    return np.diff(bounds), sums(known.astype(np.int64)), sums(base), sums(np.log10(probability))


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every document with a model learnt from those that are not ``held_out``.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and an end), ``n_known``,
    ``train_tokens``, ``base_score`` (single words, add one half) and ``score`` (the
    model), both as log10 probabilities. A null or empty text is just an end. Repeated
    rows count and are scored like any other.
    """
    folder = run_folder(docs.sparkSession, "ngrams")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{os.path.abspath(folder)}"
    texts = texts_of(docs.withColumn("_held_out", held_out), "_held_out")
    model, facts = train(texts.filter(~F.col("_held_out")).select("text"), folder)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text"):
            tokens, known, base, own = log_probabilities(batch.column("text"), model, facts)
            longs = [pa.array(x, pa.int64()) for x in (tokens, known, np.full(len(tokens), facts["tokens"]))]
            doubles = [pa.array(x, pa.float64()) for x in (base, own)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("_held_out"), *longs, *doubles], names=names)

    return texts.mapInArrow(
        score,
        f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
