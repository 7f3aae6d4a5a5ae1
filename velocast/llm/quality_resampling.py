"""Select documents that resemble labelled good ones, by importance resampling.

Two generative models over hashed n-grams are counted: one on good labelled documents
(the target) and one on all documents (the raw text). A document's importance weight
is the ratio of its probabilities under both. The documents with the largest weights,
after Gumbel noise, are a sample without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.texts import mix, shingle_hashes, slices_by_bytes, split_words, texts_of
from velocast.operators.ordering import number_rows

BUCKETS = 1 << 21
SLICES = 64
# Labelled documents that are used at most; half fit the target, half set the cut.
LABELLED_SAMPLE = 100_000
# Buckets count only where target and raw text differ by so many standard deviations.
DEVIATIONS = 5.0

UNUSED, TARGET, GOOD, BAD = range(4)


def hashed_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each text's words, word pairs, word stems and punctuation, and the text each belongs to."""
    words = split_words(column, "letters")
    parts = [
        (words.hashes, words.bounds),
        shingle_hashes(words, 2),
        *((w.hashes, w.bounds) for w in (split_words(column, "letters", stem=5), split_words(column, "marks"))),
    ]
    buckets = [(mix(h + np.uint64(n)) % np.uint64(BUCKETS)).astype(np.int64) for n, (h, _) in enumerate(parts)]
    owners = [np.repeat(np.arange(len(column)), np.diff(bounds)) for _, bounds in parts]
    return np.concatenate(buckets), np.concatenate(owners)


def feature_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all texts, and in those whose ``role`` is TARGET."""
    schema = "slice int, every binary, target binary"

    def packed(every: np.ndarray, target: np.ndarray, slices: list[int]) -> pa.RecordBatch:
        blobs = [pa.array([row.tobytes() for row in a], pa.binary()) for a in (every, target)]
        return pa.record_batch([pa.array(slices, pa.int32()), *blobs], names=["slice", "every", "target"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in slices_by_bytes(batches, "text"):
            buckets, owners = hashed_features(batch.column("text"))
            wanted = batch.column("role").to_numpy() == TARGET
            np.add.at(every, buckets, 1)
            np.add.at(target, buckets[wanted[owners]], 1)
        yield packed(every.reshape(SLICES, -1), target.reshape(SLICES, -1), list(range(SLICES)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for n, every, target in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums[n] = sums.get(n, 0) + np.stack([np.frombuffer(every, np.int64), np.frombuffer(target, np.int64)])
        if sums:
            both = np.stack(list(sums.values()))
            yield packed(both[:, 0], both[:, 1], list(sums))

    # The driver gets one array of fixed size, however large the corpus is.
    totals = texts.mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(add, schema).collect()
    every, target = np.zeros((SLICES, BUCKETS // SLICES)), np.zeros((SLICES, BUCKETS // SLICES))
    for row in totals:
        every[row["slice"]] += np.frombuffer(row["every"], np.int64)
        target[row["slice"]] += np.frombuffer(row["target"], np.int64)
    return every.ravel(), target.ravel()


def log_ratios(every: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log of target over raw probability for each bucket; 0 where counts don't tell them apart."""
    expected = every * target.sum() / max(1.0, every.sum())
    ratios = np.log((target + 0.5) / (expected + 0.5))
    ratios[np.abs(target - expected) < DEVIATIONS * np.sqrt(expected + 1)] = 0
    return ratios.astype(np.float32)


def labelled_sample(labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids with the role each plays; a document is good if all its labels say so."""
    good = (F.min("quality") == 1) & (F.max("toxic") == 0)
    draw = F.xxhash64("doc_id")
    known = labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id").agg(good.alias("good"))
    fits = F.pmod(F.shiftright(draw, 7), F.lit(2)) == 0
    role = F.when(fits, F.when(F.col("good"), TARGET).otherwise(UNUSED)).otherwise(F.when(F.col("good"), GOOD).otherwise(BAD))
    return known.orderBy(draw).limit(most).select("doc_id", role.alias("role"))


def best_cut(good: np.ndarray, bad: np.ndarray) -> float:
    """The weight that splits good from bad documents with the fewest errors on both sides."""
    if not len(good) or not len(bad):
        return -np.inf
    values = np.unique(np.concatenate([good, bad]))
    kept = 1 - np.searchsorted(np.sort(good), values, "right") / len(good)
    rejected = np.searchsorted(np.sort(bad), values, "right") / len(bad)
    at = int((kept + rejected).argmax())
    return float(values[at]) if kept[at] + rejected[at] > 1 else -np.inf


def resample(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_SAMPLE) -> DataFrame:
    """The selected rows of ``docs``, with their ``log_weight``.

    As many documents are drawn as have a weight above the cut that best separates
    good from bad labelled documents. Null and empty texts have weight 0, as does a
    text without telling words. Without labels of both kinds all documents stay.
    Repeated rows are drawn together.
    """
    spark = docs.sparkSession
    sample = labelled_sample(labels, labelled)
    roles = texts_of(docs).join(F.broadcast(sample), "doc_id", "left").select("text", F.coalesce("role", F.lit(UNUSED)).alias("role"))
    ratios = spark.sparkContext.broadcast(log_ratios(*feature_counts(roles)))

    @F.arrow_udf("double")
    def weight(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in slices_by_bytes(iter([pa.record_batch([column], names=["text"])]), "text"):
            buckets, owners = hashed_features(part.column("text"))
            out.append(np.bincount(owners, ratios.value[buckets], minlength=part.num_rows))
        return pa.array(np.concatenate(out), pa.float64())

    weighted = docs.withColumn("log_weight", weight(F.coalesce("text", F.lit(""))))
    keys = weighted.select("doc_id", "log_weight", _noisy(docs).alias("drawn")).checkpoint()
    judged = keys.join(F.broadcast(sample.filter(F.col("role").isin(GOOD, BAD))), "doc_id").select("role", "log_weight").toPandas()
    cut = best_cut(*(judged.loc[judged["role"] == role, "log_weight"].to_numpy() for role in (GOOD, BAD)))
    if cut == -np.inf:
        return weighted
    size = keys.filter(F.col("log_weight") > cut).count()
    last = number_rows(keys.select("drawn"), [F.desc("drawn")], "rank").filter(F.col("rank") == size).first()
    return weighted.filter(_noisy(docs) >= (last["drawn"] if last else float("inf")))


def _noisy(docs: DataFrame) -> Column:
    """The log-weight with Gumbel noise that follows from the document itself."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit("gumbel")), 11)
    return F.col("log_weight") - F.log(-F.log((draw + 0.5) / float(2**53)))
