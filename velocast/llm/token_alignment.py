"""Align the tokens that two tokenizers make of the same text, and weigh how often ids stand for each other.

Tokens are byte intervals. Those of both tokenizers are sorted by start, and a group ends
where the next start reaches the furthest end so far; within a group every token of one
side is linked to every token of the other. How many documents link two ids is counted
over the whole corpus and given back to each document: the most frequent id pairs are
broadcast (a fixed number), only the rarer ones are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.ngram_model import summed
from velocast.llm.sequence_packing import TextEncoder
from velocast.llm.texts import slices_by_bytes, text_buffer, texts_of
from velocast.session import ensure_checkpoint_dir, run_folder

# Id pairs whose document counts every task gets; all others are joined.
BROADCAST_PAIRS = 1_000_000
# Distinct id pairs that a task holds before it passes its counts on.
HELD_PAIRS = 4_000_000
# Groups with more links are reduced to distinct ids before these are paired.
LINKS_TO_EXPAND = 64


class ByteLevelTokens:
    """Ids and bytes of a byte-level tokenizer file; special strings in texts are plain text."""

    def __init__(self, path: str):
        encoder = TextEncoder(path)
        encoder.tokenizer.encode_special_tokens = True
        self.tokenizer, self.fast = encoder.tokenizer, encoder.fast
        printable, others = {*range(33, 127), *range(161, 173), *range(174, 256)}, iter(range(256, 512))
        byte_of = {chr(b if b in printable else next(others)): b for b in range(256)}
        tokens = self.tokenizer.get_vocab(with_added_tokens=True)
        spelt = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            spelt[i] = bytes(byte_of.get(c, 0) for c in token)
        self.bytes = pa.array(spelt, pa.large_binary())

    def encode(self, texts: list[str]) -> list:
        """The ids of each text with a blank before it."""
        if self.fast is None:
            return [x.ids for x in self.tokenizer.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        return [self.fast.encode_ordinary(" " + t) for t in texts]


class PieceTokens:
    """Ids and bytes of a SentencePiece model, which puts the blank before a text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        spelt = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.bytes = pa.array(spelt, pa.large_binary())

    def encode(self, texts: list[str]) -> list:
        return self.model.encode(texts, num_threads=1)


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of the group that each interval belongs to; intervals that overlap share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), np.int64)
    opens[1:] = starts[order[1:]] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(opens) - 1
    return groups


def _distinct_in_large(group: np.ndarray, ids: np.ndarray, large: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens by group, with how often each stands there; in large groups equal ids are one entry."""
    crowded = large[group]
    times = np.ones(len(group), np.int64)
    if not crowded.any():
        return group, ids, times
    keys, counts = summed(group[crowded] * size + ids[crowded], times[crowded])
    group, ids = np.concatenate([group[~crowded], keys // size]), np.concatenate([ids[~crowded], keys % size])
    order = np.argsort(group, kind="stable")
    return group[order], ids[order], np.concatenate([times[~crowded], counts])[order]


def linked_ids(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, sizes: tuple[int, int]) -> tuple[np.ndarray, ...]:
    """Group, id pair (``a * sizes[1] + b``) and number of links, for all ids that share a group."""
    groups = int(max(group_a[-1], group_b[-1])) + 1
    large = np.bincount(group_a, minlength=groups) * np.bincount(group_b, minlength=groups) > LINKS_TO_EXPAND
    group_a, a, times_a = _distinct_in_large(group_a, a, large, sizes[0])
    group_b, b, times_b = _distinct_in_large(group_b, b, large, sizes[1])
    partners = np.bincount(group_b, minlength=groups)
    first = np.cumsum(partners) - partners
    each = partners[group_a]
    left = np.repeat(np.arange(len(a)), each)
    right = np.arange(len(left)) - np.repeat(np.cumsum(each) - each, each) + first[group_a[left]]
    return group_a[left], a[left] * sizes[1] + b[right], times_a[left] * times_b[right]


class Aligner:
    """Aligns slices of texts; opened once in each task."""

    def __init__(self, byte_level_path: str, piece_path: str):
        self.sides = ByteLevelTokens(byte_level_path), PieceTokens(piece_path)
        self.sizes = tuple(len(s.bytes) for s in self.sides)
        self.lengths = [np.diff(np.frombuffer(s.bytes.buffers()[1], np.int64)) for s in self.sides]
        # Each id as decimal digits with the mark that follows it inside and at the end of its side of a group.
        marks = [[",", "|"], [",", ";"]]
        self.digits = pa.array([f"{i}{m}" for size, ends in zip(self.sizes, marks, strict=True) for m in ends for i in range(size)], pa.large_string())

    def _encoded(self, column: pa.Array) -> tuple[list[int], list[tuple[np.ndarray, np.ndarray]]]:
        """The texts that both sides spell in full, and per side their ids and how many each text has."""
        raw, offsets = text_buffer(column)
        raw = raw.tobytes()
        rows = np.flatnonzero(np.diff(offsets)).tolist()
        texts = [raw[offsets[i] : offsets[i + 1]].decode() for i in rows]
        whole, found = np.ones(len(rows), bool), []
        for side in self.sides:
            ids = side.encode(texts)
            counts = np.array([len(x) for x in ids], np.int64)
            flat = np.concatenate([np.asarray(x, np.int64) for x in ids]) if ids else np.zeros(0, np.int64)
            spelt = side.bytes.take(pa.array(flat))
            data = spelt.buffers()[2].to_pybytes() if len(flat) else b""
            ends = np.frombuffer(spelt.buffers()[1], np.int64)[np.cumsum(counts)] if len(flat) else np.zeros(len(rows), np.int64)
            at = 0
            for n, (i, end) in enumerate(zip(rows, ends, strict=True)):
                whole[n] &= data[at:end] == b" " + raw[offsets[i] : offsets[i + 1]]
                at = end
            found.append((flat, counts))
        return [i for i, w in zip(rows, whole, strict=True) if w], [(x[np.repeat(whole, n)], n[whole]) for x, n in found]

    def align(self, column: pa.Array) -> list[pa.Array]:
        """Per text: tokens of both sides, groups, links, digest of the groups, and its id pairs with their links."""
        texts = len(column)
        rows, ((a, n_a), (b, n_b)) = self._encoded(column)
        totals = np.zeros((4, texts), np.int64)
        digests, pairs, times = [""] * texts, [b""] * texts, [b""] * texts
        if rows:
            totals[0, rows], totals[1, rows] = n_a, n_b
            ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, (a, b), strict=True)]
            starts = [e - lengths[ids] for e, lengths, ids in zip(ends, self.lengths, (a, b), strict=True)]
            group = coalesced(np.concatenate(starts), np.concatenate(ends))
            in_a, in_b = group[: len(a)], group[len(a) :]
            first = in_a[np.cumsum(n_a) - n_a]  # the first group of each text
            bounds = np.append(first, group.max() + 1)
            links = np.concatenate([[0], np.cumsum(np.bincount(in_a) * np.bincount(in_b))])
            totals[2, rows], totals[3, rows] = np.diff(bounds), np.diff(links[bounds])

            for row, digest in zip(rows, self._digests(in_a, a, in_b, b, n_a + n_b), strict=True):
                digests[row] = digest
            where, pair, count = linked_ids(in_a, a, in_b, b, self.sizes)
            every = self.sizes[0] * self.sizes[1]
            keys, count = summed((np.searchsorted(first, where, "right") - 1) * every + pair, count)
            cuts = np.searchsorted(keys, np.arange(len(rows) + 1) * every)
            keys, count = (keys % every).astype("<u8" if every > 2**32 else "<u4"), count.astype("<u4")
            for row, start, end in zip(rows, cuts, cuts[1:], strict=False):
                pairs[row], times[row] = keys[start:end].tobytes(), count[start:end].tobytes()
        return [*(pa.array(x) for x in totals), pa.array(digests), pa.array(pairs, pa.binary()), pa.array(times, pa.binary())]

    def _digests(self, in_a: np.ndarray, a: np.ndarray, in_b: np.ndarray, b: np.ndarray, tokens: np.ndarray) -> Iterator[str]:
        """SHA-256 of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (in_a, in_b))
        word = np.concatenate([a + last_a * self.sizes[0], b + last_b * self.sizes[1] + 2 * self.sizes[0]])
        order = np.argsort(np.concatenate([in_a * 2, in_b * 2 + 1]), kind="stable")
        written = self.digits.take(pa.array(word[order]))
        data, ends = memoryview(written.buffers()[2]), np.frombuffer(written.buffers()[1], np.int64)[np.cumsum(tokens)]
        at = 0
        for end in ends.tolist():
            yield hashlib.sha256(data[at : end - 1]).hexdigest()
            at = end


TOTALS = ["n_a", "n_b", "n_groups", "n_links"]


def align_documents(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Each document's ``row`` (a number of its own), id, ``TOTALS``, ``groups_sha256``, and its id ``pairs`` with their ``times``."""
    schema = f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in TOTALS)}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level_path, piece_path)
        for batch in slices_by_bytes(batches, "text"):
            columns = [batch.column("row"), batch.column("doc_id"), *aligner.align(batch.column("text"))]
            yield pa.record_batch(columns, names=["row", "doc_id", *TOTALS, "groups_sha256", "pairs", "times"])

    numbered = texts_of(docs).withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(align, f"{schema}, groups_sha256 string, pairs binary, times binary")


def count_pairs(aligned: DataFrame, key_type: str) -> DataFrame:
    """How many documents (``n``) link each id ``pair``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(np.frombuffer(b"".join(batch.column("pairs").to_pylist()), key_type))
            size += len(held[-1])
            if size > HELD_PAIRS:
                yield counted(held)
                held, size = [], 0
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.record_batch([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return aligned.select("pairs").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def frequent_pairs(counts: DataFrame, most: int) -> DataFrame:
    """The pairs of highest count, down to a count with which at most ``most`` pairs remain."""
    level = F.floor(F.log2("n") * 16)  # a coarse scale, so that few levels cover any corpus
    total, lowest = 0, 1 << 20
    for row in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return counts.filter(level >= lowest)


def weigh_links(docs: DataFrame, byte_level_path: str, piece_path: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align every document's tokens under a byte-level tokenizer (A) and a SentencePiece model (B).

    Returns, one row per input row, ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``,
    of groups and of links, ``n_best`` (links whose id pair is in as many documents as any
    pair of its A id), ``count_sum`` (over the links, how many documents hold their id pair
    linked) and ``groups_sha256``. Null and empty texts, and texts that a tokenizer doesn't
    spell in full (the model B turns U+2581 into a blank), have no tokens: all their numbers
    are zero and the digest is empty. Repeated rows and null ids are kept and counted.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    sizes = Aligner(byte_level_path, piece_path).sizes
    key_type = "<u8" if sizes[0] * sizes[1] > 2**32 else "<u4"
    folder = run_folder(spark, "aligned")
    align_documents(docs, byte_level_path, piece_path).write.option("compression", "zstd").parquet(f"{folder}/documents")
    aligned = spark.read.parquet(f"{folder}/documents")
    count_pairs(aligned, key_type).write.parquet(f"{folder}/pairs")
    counts = spark.read.parquet(f"{folder}/pairs")
    # One row for each id of the vocabulary at most.
    highest = counts.groupBy(F.expr(f"pair div {sizes[1]}").alias("a")).agg(F.max("n").alias("most")).checkpoint()
    best = np.zeros(sizes[0], np.int64)
    for a, most in highest.collect():
        best[a] = most
    frequent = frequent_pairs(counts, broadcast_pairs).toArrow()
    keys, known = frequent.column("pair").to_numpy(), frequent.column("n").to_numpy()
    order = np.argsort(keys)
    held = spark.sparkContext.broadcast((np.append(keys[order], -1), np.append(known[order], 0), best))

    plain = [f for f in aligned.schema.fields if f.name not in ("pairs", "times")]
    own = [f.name for f in plain if f.name != "row"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each document with the weights of its frequent pairs, then one for each rarer pair."""
        keys, known, best = held.value
        for batch in batches:
            pairs, times = (batch.column(c) for c in ("pairs", "times"))
            spans = np.array([len(x) for x in times.to_pylist()], np.int64) // 4
            pairs = np.frombuffer(b"".join(pairs.to_pylist()), key_type).astype(np.int64)
            times = np.frombuffer(b"".join(times.to_pylist()), "<u4").astype(np.int64)
            at = np.searchsorted(keys[:-1], pairs)
            hit = keys[at] == pairs
            count = np.where(hit, known[at], 0)
            sums = [np.concatenate([[0], np.cumsum(x)]) for x in (times * (hit & (count == best[pairs // sizes[1]])), times * count)]
            ends = np.cumsum(spans)
            rare = np.flatnonzero(~hit)
            row = batch.column("row").to_numpy()
            where = np.searchsorted(ends, rare, "right")
            add = lambda values, more, kind: pa.concat_arrays([pa.array(values, kind), pa.array(more, kind)])
            none = pa.nulls(len(rare))
            yield pa.record_batch(
                [
                    add(row, row[where], pa.int64()),
                    *(pa.concat_arrays([batch.column(c), none.cast(batch.column(c).type)]) for c in own),
                    *(add(s[ends] - s[ends - spans], np.zeros(len(rare), np.int64), pa.int64()) for s in sums),
                    pa.concat_arrays([pa.nulls(len(row), pa.int64()), pa.array(pairs[rare])]),
                    add(np.zeros(len(row), np.int64), times[rare], pa.int64()),
                ],
                names=["row", *own, "n_best", "count_sum", "pair", "times"],
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in plain)
    parts = aligned.mapInArrow(weigh, f"{schema}, n_best long, count_sum long, pair long, times long")
    flagged = counts.join(F.broadcast(highest), F.expr(f"pair div {sizes[1]}") == F.col("a")).select("pair", "n", (F.col("n") == F.col("most")).alias("is_best"))
    return (
        parts.join(flagged, "pair", "left")
        .groupBy("row")
        .agg(
            *(F.first(c, ignorenulls=True).alias(c) for c in own if c != "groups_sha256"),
            F.sum(F.col("n_best") + F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("count_sum") + F.col("times") * F.coalesce("n", F.lit(0))).alias("count_sum"),
            F.first("groups_sha256", ignorenulls=True).alias("groups_sha256"),
        )
        .drop("row")
    )
