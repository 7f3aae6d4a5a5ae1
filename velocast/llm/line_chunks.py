"""Remove passages that repeat across documents, found as content-defined chunks of lines.

A rolling hash over two neighbouring lines marks every place where one line follows
another. Marks that occur once in the corpus end a passage; those that recur form runs,
which are cut into chunks where the hash itself says so or where the next mark is more or
less common. All of that depends on the lines alone, so a passage gets the same chunks
wherever it stands and whatever stands before it. Copies of a chunk are compared byte by
byte, and the first one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import run_folder

# One border in so many lines comes from the rolling hash.
LINES_PER_CHUNK = 8
# The words of neighbouring copied chunks count together.
LEAST_WORDS = 50

DOCUMENT = ["key", "check"]


def _named(docs: DataFrame) -> DataFrame:
    """Each document's id, text and two hashes of both that name it."""
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("check"))


def _line_facts(line: Column) -> Column:
    blanks = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    return F.struct(F.xxhash64(line).alias("line"), (blanks + 1).alias("words"))


def _marks(lines: Column, least_words: int) -> Column:
    """For each line from the second on the hash of it and the one before; a line of ``least_words`` is marked alone."""

    def mark(this: Column, at: Column) -> Column:
        before = F.get(lines, at - 1)
        long = this["words"] >= least_words
        pair = F.when((at > 0) & (before["words"] < least_words), F.xxhash64(before["line"], this["line"]))
        return F.struct(
            F.when(long, this["line"]).otherwise(pair).alias("mark"),
            at.alias("at"),
            this["words"].alias("words"),
            F.when(~long, before["words"]).alias("words_before"),
        )

    return F.filter(F.transform(lines, mark), lambda m: m["mark"].isNotNull())


def repeated_chunks(docs: DataFrame, least_words: int) -> DataFrame:
    """Chunks of marks that occur more than once.

    ``first`` and ``last`` are the lines they cover (from 0). Chunks of one run share the
    line between them; it belongs to the earlier one, so the later one's own lines start
    at ``own_first``. ``words`` counts a chunk's own lines.
    """
    lines = docs.select("doc_id", *DOCUMENT, F.transform(F.split("text", "\n", -1), _line_facts).alias("lines"))
    marks = lines.select("doc_id", *DOCUMENT, F.explode(_marks(F.col("lines"), least_words)).alias("m")).select("doc_id", *DOCUMENT, "m.*")
    often = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    # Whole repeated rows are one document here.
    found = marks.join(often, "mark").dropDuplicates([*DOCUMENT, "at"])
    order = Window.partitionBy(*DOCUMENT).orderBy("at")
    alone = F.col("words_before").isNull()
    follows = F.coalesce((F.lag("at").over(order) == F.col("at") - 1) & ~alone & ~F.lag(alone).over(order), F.lit(False))
    border = ~follows | (F.col("times") != F.lag("times").over(order)) | (F.pmod("mark", F.lit(LINES_PER_CHUNK)) == 0)
    return (
        found.withColumns({"alone": alone, "follows": follows, "border": border.cast("int")})
        .withColumn("chunk", F.sum("border").over(order))
        .groupBy("doc_id", *DOCUMENT, "chunk")
        .agg(
            F.min(F.when(F.col("alone"), F.col("at")).otherwise(F.col("at") - 1)).alias("first"),
            F.min(F.when(F.col("alone") | F.col("follows"), F.col("at")).otherwise(F.col("at") - 1)).alias("own_first"),
            F.max("at").alias("last"),
            F.sum(F.col("words") + F.when(F.col("alone") | F.col("follows"), 0).otherwise(F.col("words_before"))).alias("words"),
            F.xxhash64(F.transform(F.array_sort(F.collect_list(F.struct("at", "mark"))), lambda x: x["mark"])).alias("chunk_hash"),
        )
    )


def copied_chunks(docs: DataFrame, least_words: int) -> DataFrame:
    """Chunks to remove (``copy`` true) and the first occurrences they repeat (``copy`` false).

    The first occurrence is the one in the document with the least id, at its least
    place. Neighbouring copies count as one passage, which needs ``least_words`` words.
    """
    chunks = repeated_chunks(docs, least_words)
    place = F.struct("doc_id", *DOCUMENT, "first")
    origins = chunks.groupBy("chunk_hash").agg(F.min(place).alias("origin"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    known = chunks.join(origins, "chunk_hash").withColumn("copy", ~place.eqNullSafe(F.col("origin")))
    order = Window.partitionBy(*DOCUMENT, "copy").orderBy("first")
    opens = F.coalesce(F.col("own_first") != F.lag("last").over(order) + 1, F.lit(True)).cast("int")
    passage = Window.partitionBy(*DOCUMENT, "copy", "passage")
    return (
        known.withColumn("opens", opens)
        .withColumn("passage", F.sum("opens").over(order))
        .withColumn("passage_words", F.sum("words").over(passage))
        .filter(~F.col("copy") | (F.col("passage_words") >= least_words))
        .select(*DOCUMENT, "first", "own_first", "last", "chunk_hash", "copy")
    )


def _same_bytes(docs: DataFrame, chunks: DataFrame) -> DataFrame:
    """The chunk hashes behind which all texts are equal."""
    places = chunks.groupBy(*DOCUMENT).agg(F.collect_list(F.struct("first", "last", "chunk_hash")).alias("places"))
    lines = F.split("text", "\n", -1)
    chunk_text = F.array_join(F.slice("lines", F.col("p.first") + 1, F.col("p.last") - F.col("p.first") + 1), "\n")
    return (
        docs.select(*DOCUMENT, "text")
        .join(places, DOCUMENT)
        .select(lines.alias("lines"), F.explode("places").alias("p"))
        .select("p.chunk_hash", chunk_text.alias("chunk_text"))
        .groupBy("chunk_hash")
        .agg(F.min("chunk_text").alias("least"), F.max("chunk_text").alias("most"))
        .filter("least = most")
        .select("chunk_hash")
    )


def _without(text: Column, removed: Column) -> Column:
    """The text without the given ranges of lines, which are in order and don't overlap."""
    lines = F.split(text, "\n", -1)
    ends = F.concat(F.transform(removed, lambda r: r["first"]), F.array(F.size(lines)))
    starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda r: r["last"] + 1))
    kept = F.transform(F.arrays_zip(starts.alias("start"), ends.alias("end")), lambda k: F.slice(lines, k["start"] + 1, k["end"] - k["start"]))
    return F.array_join(F.flatten(kept), "\n")


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Cut passages of ``least_words`` words or more out of every text but the first that has them.

    Returns the rows and columns of ``docs`` with shortened ``text``; a document that
    is all repetition keeps its row with an empty text. Null and empty texts stay as
    they are. Rows repeated whole are one document and all keep the same text. Short
    lines that recur alone, such as licence lines, stay.
    """
    named = _named(docs)
    folder = run_folder(docs.sparkSession, "chunks")
    copied_chunks(named.filter("text is not null"), least_words).write.parquet(folder)
    chunks = docs.sparkSession.read.parquet(folder)
    copies = chunks.filter("copy")
    concerned = chunks.join(copies.select("chunk_hash").distinct(), "chunk_hash", "left_semi")
    removed = (
        copies.join(_same_bytes(named, concerned), "chunk_hash", "left_semi")
        .groupBy(*DOCUMENT)
        .agg(F.array_sort(F.collect_list(F.struct(F.col("own_first").alias("first"), "last"))).alias("removed"))
    )
    # The caller's columns stay in one, apart from the names used here.
    whole = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("check"))
    old = F.col("row")["text"]
    text = F.when(F.col("removed").isNull(), old).otherwise(_without(old, F.col("removed")))
    return whole.join(removed, DOCUMENT, "left").select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
