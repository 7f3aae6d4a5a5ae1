"""Vectorised word splitting and hashing of Arrow text columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text hashed at a time, which bounds the memory of the power tables.
HASH_BLOCK_BYTES = 1 << 21

_rng = np.random.default_rng(0x5EED)
_BYTE_VALUES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_BLANKS = np.zeros(256, bool)
_BLANKS[[0x20, *range(0x09, 0x0E)]] = True

# Letters, digits and every byte of a non-ASCII character belong to a word.
_WORD_BREAKS = np.ones(256, bool)
_WORD_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), 95, *range(128, 256)]] = False


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the SplitMix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x = x ^ (x >> np.uint64(27))
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class Words:
    """Hashes of all words of some documents, in order.

    ``hashes`` has one value per word; the words of document i are
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        self.hashes = hashes
        self.bounds = bounds

    def owners(self) -> np.ndarray:
        """The document index of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and the offset where each text starts (one more at the end)."""
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


# Bytes that end a unit of each kind.
BREAKS = {"word": _BLANKS, "letters": _WORD_BREAKS, "marks": _BLANKS | ~_WORD_BREAKS}


def split_words(column: pa.Array, kind: str = "word", stem: int | None = None) -> Words:
    """Hash the units of one kind in each text, with A-Z in lower case.

    A "word" is a run without ASCII blanks, "letters" a run of letters, digits and
    non-ASCII characters, and "marks" a run of punctuation.
    """
    raw, offsets = text_buffer(column)
    if not len(raw):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    inside = ~BREAKS[kind][raw]
    first = np.empty(len(raw), bool)
    first[0] = True
    first[1:] = ~inside[:-1]
    text_starts = offsets[:-1][offsets[:-1] < len(raw)]
    first[text_starts] = True
    starts = np.flatnonzero(inside & first)
    last = np.empty(len(raw), bool)
    last[-1] = True
    last[:-1] = ~inside[1:]
    last[text_starts[text_starts > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    if stem:
        ends = np.minimum(ends, starts + stem)
    return Words(_hash_spans(raw, starts, ends), np.searchsorted(starts, offsets))


def _hash_spans(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + HASH_BLOCK_BYTES, "right")))
            base = starts[at]
            span = _BYTE_VALUES[_ASCII_LOWER[raw[base : ends[to - 1]]]]
            powers = np.full(len(span), _BASE)
            powers[0] = 1
            np.cumprod(powers, out=powers)
            span *= powers
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(span, dtype=np.uint64)])
            s, e = starts[at:to] - base, ends[at:to] - base
            # Multiplying by the power that is missing up to the block's end makes
            # equal words equal wherever they stand.
            out[at:to] = (sums[e] - sums[s]) * powers[len(span) - 1 - s]
            out[at:to] *= _inverse_power(len(span) - 1)
            at = to
    return mix(out)


def _inverse_power(n: int) -> np.uint64:
    """The inverse of the base to the power n, modulo 2**64."""
    return np.uint64(pow(int(_BASE), -int(n), 1 << 64))


def shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a document, and the bounds of each document's runs."""
    counts = np.maximum(np.diff(words.bounds) - size + 1, 0)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    with np.errstate(over="ignore"):
        runs = words.hashes[: len(words.hashes) - size + 1].copy()
        for k in range(1, size):
            runs = runs * _BASE + words.hashes[k : k + len(runs)]
    position = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], counts)
    return mix(runs[position]), bounds


def slices_by_bytes(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` has about ``most`` bytes in each (one text at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = text_buffer(batch.column(column))[1]
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def texts_of(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the text with nulls as empty, and the named columns; nothing else."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *more)
