"""Pack tokenized documents into as few fixed-length sequences as possible.

Only a histogram of piece lengths leaves the executors. A linear program over
"configurations" (which lengths share a sequence) is solved on it by
multiplicative weights: a knapsack over the current prices of the lengths finds
each next configuration. The solution is rounded down to whole sequences, and
what is left is packed best-fit, still on the histogram. Pieces then take their
places by their rank among pieces of equal length.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocast.llm.texts import texts_of
from velocast.operators.ordering import number_rows
from velocast.session import run_folder

PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"
SLOTS = "length long, from_row long, to_row long, first_sequence long, offsets array<long>"

# The split pattern of byte-level tokenizers that take no pattern of their own.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """The printable stand-in of each byte in a byte-level vocabulary: itself, or the next character from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts for a tokenizer file of the ``tokenizers`` library.

    A plain byte-level vocabulary whose ids follow the order of its merges is run by
    ``tiktoken``, which gives the same ids several times faster. Texts that hold one
    of the tokenizer's special strings, and tokenizers of other kinds, go through
    ``tokenizers`` itself.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        spec = json.loads(self.tokenizer.to_str())
        special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special = re.compile("|".join(map(re.escape, special)) if special else r"(?!)")
        self.fast = self._ranked(spec, set(special))

    @staticmethod
    def _ranked(spec: dict, special: set[str]):
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        plain = split.get("type") == "ByteLevel" and not split.get("add_prefix_space") and split.get("use_regex", True)
        unused = ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        if spec.get("normalizer") or not plain or model.get("type") != "BPE" or any(model.get(k) for k in unused):
            return None
        vocabulary = model["vocab"]
        merged = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
        if any(vocabulary.get(token) != 256 + n for n, token in enumerate(merged)):
            return None
        import tiktoken

        byte_of = _byte_of_character()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in vocabulary.items() if t not in special}
        return tiktoken.Encoding("ranked", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if self.fast is None or self.special.search(text):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, length: int, end_id: int) -> DataFrame:
    """One row per piece: where it starts in its document's ids, its length and the CRC-32 of its ids."""
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_path)
        for batch in batches:
            rows, columns = [], ([], [], [], [])
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*encoder.encode(text.as_py()), end_id], "<u4")
                total = len(ids)
                bounds = [0, *range((total - 1) % length + 1, total + 1, length)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    for column, value in zip(columns, (piece, a, b - a, zlib.crc32(ids[a:b])), strict=True):
                        column.append(value)
            ids_column = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64())
            arrays = [ids_column, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
            yield pa.record_batch(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return texts_of(docs).mapInArrow(cut, schema)


def _priciest_filling(prices: np.ndarray, lengths: np.ndarray, size: int) -> tuple[int, ...]:
    """The multiset of lengths that fits into ``size`` and has the greatest total price (unbounded knapsack)."""
    best = np.zeros(size + 1)
    choice = np.full(size + 1, -1)
    for room in range(int(lengths[0]), size + 1):
        fitting = int(np.searchsorted(lengths, room, "right"))
        values = best[room - lengths[:fitting]] + prices[:fitting]
        k = int(values.argmax())
        best[room], choice[room] = values[k], k
    room, filling = size, []
    while room >= lengths[0] and choice[room] >= 0:
        filling.append(int(lengths[choice[room]]))
        room -= filling[-1]
    return tuple(sorted(filling, reverse=True))


def fractional_configurations(demand: dict[int, int], size: int, rounds: int = 400) -> dict[tuple[int, ...], float]:
    """Approximate solution of the configuration program: how many sequences use each configuration.

    Every round adds the configuration that is worth most at the current prices, in
    an amount that covers half of what its scarcest length still needs. A length's
    price grows with the share of its demand that is still open.
    """
    lengths = np.array(sorted(demand))
    wanted = np.array([demand[n] for n in lengths], float)
    left = wanted.copy()
    # A slight premium on long pieces keeps the short ones for filling gaps later on.
    large_first = lengths * (1 + 0.02 * lengths / size)
    chosen: Counter = Counter()
    for _ in range(rounds):
        open_share = left / wanted
        usable = left >= 1
        if not usable.any():
            break
        prices = np.where(usable, large_first * np.exp(open_share - open_share.max()), 0.0)
        filling = _priciest_filling(prices, lengths, size)
        parts = {int(np.searchsorted(lengths, n)): k for n, k in Counter(filling).items()}
        step = min(left[i] / k for i, k in parts.items())
        if step <= 0:
            break
        chosen[filling] += step
        for i, k in parts.items():
            left[i] -= k * step
    return dict(chosen)


def whole_configurations(demand: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """Configurations with whole multiplicities that use up the demand exactly.

    The fractional solution is rounded down; the rest is packed best-fit
    decreasing, repeating each filling as often as the remaining counts allow.
    """
    left = Counter({n: k for n, k in demand.items() if k})
    plan: Counter = Counter()

    def use(filling: tuple[int, ...], most: int) -> None:
        parts = Counter(filling)
        times = min(most, *(left[n] // k for n, k in parts.items()))
        if times > 0:
            plan[filling] += times
            for n, k in parts.items():
                left[n] -= k * times

    if left:
        fractional = fractional_configurations(dict(left), size)
        for filling, times in sorted(fractional.items(), key=lambda x: (size - sum(x[0]), -x[1], x[0])):
            use(filling, int(times))
    while left := +left:
        remaining = sorted(left, reverse=True)
        filling, room = [], size
        for n in remaining:
            take = min(left[n], room // n)
            filling += [n] * take
            room -= n * take
        use(tuple(filling), sum(left.values()))
    return sorted(plan.items())


def sequence_slots(demand: dict[int, int], size: int) -> list[tuple[int, int, int, int, list[int]]]:
    """Places for the pieces in order of length: rows ``SLOTS``.

    Pieces numbered from 0 by ascending length take, from ``from_row`` on, the
    offsets of ``first_sequence``, then those of the next sequence, and so on.
    """
    next_row = dict(zip(sorted(demand), accumulate([0, *(demand[n] for n in sorted(demand))]), strict=False))
    slots, sequence = [], 0
    for filling, times in whole_configurations(demand, size):
        places: dict[int, list[int]] = {}
        for n, end in zip(filling, accumulate(filling), strict=True):
            places.setdefault(n, []).append(end - n)
        for n, offsets in places.items():
            rows = times * len(offsets)
            slots.append((n, next_row[n], next_row[n] + rows, sequence, offsets))
            next_row[n] += rows
        sequence += times
    return slots


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 2) -> DataFrame:
    """Assign every document, tokenized and closed with ``end_id``, to sequences of at most ``length`` tokens.

    Documents longer than a sequence are cut into full pieces, the first of which
    takes the remainder. Returns ``doc_id``, ``piece`` (from 0), ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``. A null or empty text
    is one piece holding only the end id; repeated rows and null ids are packed
    like any other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "pieces")
    tokenized_pieces(docs, tokenizer_path, length, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    # At most ``length`` rows reach the driver, whatever the size of the corpus.
    demand = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = F.broadcast(spark.createDataFrame(sequence_slots(demand, length), SLOTS).withColumnRenamed("length", "slot_length"))
    numbered = number_rows(pieces, ["length", "doc_id", "piece", "ids_crc32"], "row").withColumn("row", F.col("row") - 1)
    placed = numbered.join(
        slots,
        (F.col("length") == F.col("slot_length")) & (F.col("row") >= F.col("from_row")) & (F.col("row") < F.col("to_row")),
    )
    nth = F.col("row") - F.col("from_row")
    per_sequence = F.size("offsets")
    return placed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / per_sequence)).cast("long").alias("sequence_id"),
        F.element_at("offsets", (nth % per_sequence + 1).cast("int")).alias("offset"),
    )
