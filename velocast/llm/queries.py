"""The operators of this package applied to the tables of one folder, each as ``function(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.llm import (
    balanced_shards,
    cap_filters,
    credential_links,
    line_chunks,
    near_duplicates,
    ngram_model,
    periodic_runs,
    quality_resampling,
    sequence_packing,
    tile_overlap,
    token_alignment,
    token_counts,
    vector_search,
)
from velocast.sources.landing import table_path


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their sequence of at most 1024 tokens and their offset in it."""
    documents = read_table(spark, data_dir, "documents")
    return sequence_packing.pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), length=1024, end_id=2)


def token_counts_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 4096 tokens."""
    documents = read_table(spark, data_dir, "documents")
    return token_counts.count_tokens(documents, tokenizer_file("piece_bpe_32k.model"), limit=4096)


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts that keep copies together."""
    return balanced_shards.shard_documents(read_table(spark, data_dir, "documents"), shards=16)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, with weak candidates where the other parts of a credential stand close by."""
    return credential_links.scan_secrets(read_table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text cut free of passages that stand earlier in the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return line_chunks.remove_repeated_passages(documents).select("doc_id", "text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the least id of its group of near duplicates (five-word shingles, similarity 0.8)."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(documents, shingle=5, similarity=0.8).select("doc_id", "class_id")


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents drawn as resembling good labelled ones, with their importance weights."""
    documents, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    return quality_resampling.resample(documents, labels).select("doc_id", "log_weight")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, in any order of its passages."""
    documents, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return tile_overlap.overlaps(documents, benchmark, coverage=0.5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document under a model learnt from four fifths of them."""
    id_hash = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return ngram_model.score_documents(read_table(spark, data_dir, "documents"), held_out=id_hash % 5 == 1)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest(read_table(spark, data_dir, "embeddings"), neighbours=5, every=50)


def token_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how common the links between their ids are."""
    documents = read_table(spark, data_dir, "documents")
    return token_alignment.weigh_links(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of near copies of the same label (cosine 0.93) and their component."""
    return cap_filters.link_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.93)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs of words in number, the most repeated one, and digests of all and of the text without them.

    Of runs with equal exponents the first counts, then the shorter period. Without a run
    ``start``, ``length``, ``period`` and ``exponent_milli`` are null.
    """
    by_exponent = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r.alias("run")))
    written = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.array_max(by_exponent)["run"]
    return periodic_runs.collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(best[c].alias(c) for c in ("start", "length", "period")),
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(written, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
