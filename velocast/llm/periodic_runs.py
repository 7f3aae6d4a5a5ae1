"""Find stretches of words that repeat with a period, and cut them back to one period.

Words from synchronising sets mark the text at dyadic scales: a position belongs to the
set of a scale if the hash that starts there, or the one a scale further on, is the least
in between. That depends on the following words alone, so equal stretches are marked
alike. Two neighbouring marks with the same words after them propose their distance as a
period, and the stretch is extended word by word. Periods below the smallest scale are
found by comparing each word with the one a period later.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from velocast.llm.texts import BREAKS, mix, slices_by_bytes, text_buffer, texts_of

SMALLEST_SCALE = 4


class WordTable:
    """The words of some texts as a table of bytes, the text of each and equal numbers for equal words."""

    def __init__(self, column: pa.Array):
        raw, offsets = text_buffer(column)
        # A blank after each text keeps its last word apart from the next text.
        raw = np.insert(raw, offsets[1:], 0x20)
        inside = np.concatenate([[False], ~BREAKS["word"][raw]]).astype(np.int8)
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.bounds = np.searchsorted(starts, offsets + np.arange(len(offsets)))
        spans = np.stack([starts, ends], axis=1).astype(np.int64).ravel()
        if len(spans):
            words_and_gaps = pa.Array.from_buffers(pa.large_binary(), len(spans) - 1, [None, pa.py_buffer(spans), pa.py_buffer(raw)])
            self.words = words_and_gaps.take(pa.array(np.arange(0, len(spans), 2)))
        else:
            self.words = pa.array([], pa.large_binary())
        self.numbers = self.words.dictionary_encode().indices.to_numpy().astype(np.int64)


def _equal_stretches(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.diff(np.concatenate([[0], equal.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width + 1`` neighbouring values, for a width that is a power of two."""
    span = 1
    while span < width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:-1], values[1:])


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def _extended(words: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Widen the spans in which each word equals the one a period later as far as that holds.

    Every text has a number of its own at both ends, where each span stops.
    """
    reach = []
    for at, way in ((end, 1), (start - 1, -1)):
        at, going = at.copy(), np.arange(len(at))
        while len(going):
            places = at[going, None] + way * np.arange(step)
            later = np.clip(places + period[going, None], 0, len(words) - 1)
            differs = words[np.clip(places, 0, len(words) - 1)] != words[later]
            stopped = differs.any(axis=1)
            at[going] += way * np.where(stopped, differs.argmax(axis=1), step)
            going = going[~stopped]
        reach.append(at)
    return reach[1] + 1, reach[0]


def _proposed(marks: np.ndarray, context: np.ndarray, shortest: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks whose next one with the same context lies a period of the given range away, and that period."""
    order = np.argsort(context, kind="stable")
    ordered, context = marks[order], context[order]
    away = np.diff(ordered)
    found = np.flatnonzero((context[1:] == context[:-1]) & (away >= shortest) & (away < longest))
    return ordered[found], away[found]


def _merged(start: np.ndarray, period: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping spans of equal period as one."""
    order = np.lexsort((start, period))
    start, period = start[order], period[order]
    opens = np.append(True, (period[1:] != period[:-1]) | (start[1:] > start[:-1] + length))[: len(start)]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(start)) - 1
    return start[first], start[last] + length, period[first]


def find_runs(numbers: np.ndarray, bounds: np.ndarray, least_length: int = 24, least_exponent: int = 3) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in order; ``bounds`` are the bounds of the texts in ``numbers``.

    A run has at least ``least_length`` words and ``least_exponent`` (3 or more) periods, its
    period is its smallest, and it can't be extended.
    """
    sizes = np.diff(bounds)
    order = np.argsort(-sizes, kind="stable")
    # The longest texts come first, so that large scales look at the front only.
    firsts = np.concatenate([[1], np.cumsum(sizes[order] + 1) + 1])
    words = np.empty(firsts[-1], np.int64)
    words[firsts - 1] = -1 - np.arange(len(firsts))
    place = np.ones(len(words), bool)
    place[firsts - 1] = False
    source = np.repeat(bounds[:-1][order] - firsts[:-1], sizes[order]) + np.flatnonzero(place)
    words[place] = numbers[source]

    found = [np.zeros((0, 3), np.int64)]

    def keep(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> None:
        length = end - start + period
        long = length >= np.maximum(least_length, least_exponent * period)
        found.append(np.stack([start, length, period], axis=1)[long])

    for period in range(1, min(2 * SMALLEST_SCALE, len(words))):
        start, end = _equal_stretches(words[:-period] == words[period:])
        keep(start, end, np.full(len(start), period))

    scale = SMALLEST_SCALE
    names = mix(words.view(np.uint64))
    for width in (1, 2):
        names = _joined(names[:-width], names[width:])
    while (texts := int((sizes >= 2 * least_exponent * scale).sum())) and len(names) > 2 * scale:
        names = names[: firsts[texts]]
        least = _sliding_least(names, scale)
        marks = np.flatnonzero((least == names[: len(least)]) | (least == names[scale : scale + len(least)]))
        names = _joined(names[:-scale], names[scale:])
        # The words after a mark cover a period, so the next equal ones are exactly a period away.
        for shortest, longest in ((2 * scale, 3 * scale), (3 * scale, 4 * scale)):
            own = marks[marks < len(names) - (longest - 2 * scale)]
            context = _joined(names[own], names[own + longest - 2 * scale])
            start, period = _proposed(own, context, shortest, longest)
            if len(start):
                start, end, period = _merged(start, period, longest)
                start, end = _extended(words, start, end, period, scale)
                keep(start, end, period)
        scale *= 2

    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A stretch also has every multiple of its period.
    runs = runs[np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]]
    text = np.searchsorted(firsts, runs[:, 0], "right") - 1
    runs = np.column_stack([order[text], runs[:, 0] - firsts[text], runs[:, 1:]])
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs of repeated words, and its text with each run cut back to one period.

    Words are what stands between ASCII blanks. Returns ``doc_id``, ``runs`` (array of
    ``start``, the number of a word from 0, ``length`` and ``period``, by start and period)
    and ``text``: the words left, joined by single blanks. Null and empty texts, and those
    of blanks only, have no runs and an empty text. Repeated rows and null ids are kept.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start: long, length: long, period: long>>, text string"

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices_by_bytes(batches, "text"):
            table = WordTable(batch.column("text"))
            runs = find_runs(table.numbers, table.bounds)
            first = table.bounds[runs[:, 0]] + runs[:, 1]
            cut = np.zeros(len(table.words) + 1, np.int64)
            np.add.at(cut, first + runs[:, 3], 1)
            np.add.at(cut, first + runs[:, 2], -1)
            kept = np.cumsum(cut)[:-1] == 0
            ends = np.concatenate([[0], np.cumsum(kept)])[table.bounds]
            words = pa.LargeListArray.from_arrays(pa.array(ends), table.words.filter(pa.array(kept)).cast(pa.large_string()))
            spans = pa.StructArray.from_arrays([pa.array(runs[:, n]) for n in (1, 2, 3)], ["start", "length", "period"])
            own = np.searchsorted(runs[:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
            texts = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
            yield pa.record_batch([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(own), spans), texts], names=["doc_id", "runs", "text"])

    return texts_of(docs).mapInArrow(collapse, schema)
