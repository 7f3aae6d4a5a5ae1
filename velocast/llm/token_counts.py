"""Token counts of whole documents without tokenizing every document.

The pieces of a SentencePiece model never run across the start of a blank run, so a
text's count is the sum over its pre-tokens (a word with the blanks before it).
Each distinct pre-token of the corpus is tokenized once. The most frequent ones are
broadcast (a fixed number), and only the rarer words of each document are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.llm.texts import texts_of
from velocast.session import run_folder

# Pre-tokens whose counts every task gets; all others are joined.
BROADCAST_WORDS = 400_000
# Longer ones, such as texts without blanks, are always joined.
LONGEST_BROADCAST_WORD = 64
# Distinct pre-tokens, and characters of text, that a task counts before it passes its counts on.
HELD_WORDS = 500_000
HELD_CHARACTERS = 64 << 20

_PRE_TOKEN = re.compile(r" *[^ ]+| +")


def pre_tokens(text: str) -> list[str]:
    """The text cut before every run of blanks; joined, the parts give the text again.

    The model's own sign for a blank, U+2581, is a blank to it in texts too.
    """
    text = text.replace("▁", " ")
    first, *words = text.split(" ")
    if "" in words:
        return _PRE_TOKEN.findall(text)
    return [*([first] if first else []), *[" " + w for w in words]]


def _load_model(model_path: str):
    """The model, and whether it puts a blank before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    leading_blank = model.encode("a", out_type=str)[0].startswith("▁")
    crossing = re.compile("[^▁]▁|\n.|.\n")
    if any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())):
        raise ValueError(f"{model_path}: pieces run across blanks or line ends, so words can't be counted on their own")
    if model.encode(" a  b ", out_type=str) == model.encode("a b", out_type=str):
        raise ValueError(f"{model_path}: the model drops blanks, so words can't be counted on their own")
    return model, leading_blank


def count_words(docs: DataFrame) -> DataFrame:
    """Every distinct pre-token of the corpus with its number of occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        characters = 0
        for batch in batches:
            for text in batch.column("text"):
                text = text.as_py()
                seen.update(pre_tokens(text))
                characters += len(text)
                if len(seen) > HELD_WORDS or characters > HELD_CHARACTERS:
                    yield _counts(seen)
                    seen.clear()
                    characters = 0
        yield _counts(seen)

    def _counts(seen: Counter) -> pa.RecordBatch:
        return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_pieces(words: DataFrame, model_path: str) -> DataFrame:
    """Add ``pieces``, the number of pieces of each ``word``."""

    @F.pandas_udf("long")
    def pieces(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, _ = _load_model(model_path)
        # After a line end, which no piece runs across, the model adds no blank of its own.
        before = len(model.encode("\n"))
        for words in parts:
            encoded = model.encode(["\n" + w for w in words], num_threads=1)
            yield pd.Series([len(ids) - before for ids in encoded], dtype="int64")

    return words.withColumn("pieces", pieces("word"))


def _level(n: Column) -> Column:
    """A coarse scale of frequency, so that few levels cover any corpus."""
    return F.floor(F.log2(n) * 16)


def _broadcast_level(words: DataFrame) -> int:
    """The lowest level of frequency from which on at most ``BROADCAST_WORDS`` words remain."""
    levels = words.groupBy(_level(F.col("n")).alias("level")).count().orderBy(F.desc("level")).collect()
    total, lowest = 0, 1 << 20
    for row in levels:
        total += row["count"]
        if total > BROADCAST_WORDS:
            break
        lowest = row["level"]
    return lowest


def count_tokens(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text as the SentencePiece model at ``model_path`` counts them.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one row
    per input row. A null text counts as empty and has no tokens; repeated rows and
    null ids are kept; special strings inside texts are ordinary text.
    """
    spark = docs.sparkSession
    texts = texts_of(docs)
    if _load_model(model_path)[1]:
        texts = texts.withColumn("text", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise(""))
        added = 1
    else:
        added = 0
    folder = run_folder(spark, "words")
    word_pieces(count_words(texts), model_path).write.parquet(folder)
    words = spark.read.parquet(folder)
    short = words.filter(F.octet_length("word") <= LONGEST_BROADCAST_WORD)
    frequent = short.filter(_level(F.col("n")) >= _broadcast_level(short)).select("word", "pieces").toPandas()
    known = spark.sparkContext.broadcast(dict(zip(frequent["word"], frequent["pieces"].tolist(), strict=True)))
    id_field = docs.schema["doc_id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text with the tokens of its frequent words, then one for each rarer word."""
        get = known.value.get
        for batch in batches:
            rows, prints, sizes, copies, tokens, rare = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                text = text.as_py()
                data = text.encode()
                digest = int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)
                parts = pre_tokens(text)
                counts = list(map(get, parts))
                others: Counter = Counter()
                if None in counts:
                    others.update(p for p, n in zip(parts, counts, strict=True) if n is None)
                    counts = [n for n in counts if n is not None]
                rows += [row] * (1 + len(others))
                prints += [digest] * (1 + len(others))
                sizes += [len(data) - added if text else 0, *[0] * len(others)]
                copies += [1, *[0] * len(others)]
                tokens += [sum(counts), *others.values()]
                rare += [None, *others]
            longs = [pa.array(x, pa.int64()) for x in (prints, sizes, copies, tokens)]
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.record_batch([ids, *longs, pa.array(rare, pa.string())], names=names)

    names = ["doc_id", "print", "n_bytes", "copies", "n", "word"]
    parts = texts.mapInArrow(split, f"doc_id {id_field}, print long, n_bytes long, copies long, n long, word string")
    # Rows with the same id and text are counted together and then given back one by one.
    summed = (
        parts.join(words.select("word", "pieces"), "word", "left")
        .groupBy("doc_id", "print")
        .agg(
            F.sum(F.col("n") * F.coalesce("pieces", F.lit(1))).alias("n_tokens"),
            F.sum("n_bytes").alias("n_bytes"),
            F.sum("copies").alias("copies"),
        )
    )
    each = summed.select(
        "doc_id",
        F.expr("n_bytes div copies").alias("n_bytes"),
        F.expr("n_tokens div copies").alias("n_tokens"),
        F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"),
    )
    return each.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
