"""Prepare a text corpus for language-model training, one stored table after another.

Every stage takes (spark, documents, data_dir) and returns what goes on to the next
one. All but the last return the columns of ``documents``; the last returns the packed
token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm import line_chunks, near_duplicates, quality_resampling, sequence_packing, tile_overlap
from velocast.llm.queries import read_table, tokenizer_file
from velocast.session import run_folder


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents drawn as resembling good labelled ones."""
    return quality_resampling.resample(docs, read_table(spark, data_dir, "labels")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus out of the texts."""
    return line_chunks.remove_repeated_passages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the least id."""
    return near_duplicates.keep_first(docs, shingle=5, similarity=0.8)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold at least half of a benchmark item."""
    # Documents are told apart by id and text, as ids may be missing or repeated.
    key = F.xxhash64("doc_id", "text")
    leaks = tile_overlap.overlaps(docs.select(key.alias("doc_id"), "text"), read_table(spark, data_dir, "benchmark"), coverage=0.5)
    leaked = leaks.select(F.col("doc_id").alias("leaked_document")).distinct()
    return docs.join(leaked, key == leaked["leaked_document"], "left_anti")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokenized documents into training sequences."""
    return sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=2)


STAGES = [
    ("select_quality", select_quality),
    ("remove_repeated_lines", remove_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder, storing each one's result."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
