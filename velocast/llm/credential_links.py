"""Find secrets in texts, linking the parts of credentials that come in several pieces.

Clear findings (assigned secrets, access key ids, long hexadecimal runs) are always
reported. Weak ones, which are harmless alone, are reported only where their
complements stand close by: a bare 40-character key near an access key id, and a
service address near both an access key id and a secret.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velocast.session import run_folder

# Kinds in the order in which findings at the same place are listed: pattern, the
# group whose length counts, and the least length. Shorter matches are dropped.
KINDS = {
    "assign": (
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "secret": (r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "endpoint": (r"https?://[A-Za-z0-9.-]+(?::[0-9]+)?[A-Za-z0-9/_.-]*", 0, 10),
}
CLEAR = ("assign", "access", "hex")

# Characters around an access key id in which its complements are looked for.
SCOPE = 200


def _matches(text: Column, pattern: str, group: int) -> Column:
    """For every match: characters since the last one, its length, and the length of ``group``."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length)
    return F.when(
        text.rlike(pattern), F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
    )


def find_parts(found: DataFrame) -> DataFrame:
    """All matches as rows ``key``, ``kind``, ``rank`` (of the kind), ``start`` and ``end`` in characters."""
    kinds = F.array(*(F.struct(F.lit(n).alias("rank"), F.lit(k).alias("kind"), F.lit(spec[2]).alias("least"), F.col(k).alias("all")) for n, (k, spec) in enumerate(KINDS.items())))
    each = (
        found.dropDuplicates(["key", "check"])
        .select("key", "check", F.explode(kinds).alias("k"))
        .select("key", "check", "k.rank", "k.kind", "k.least", F.posexplode("k.all").alias("nth", "m"))
        .filter(F.col("m.whole").isNotNull())
    )
    so_far = Window.partitionBy("key", "check", "rank").orderBy("nth")
    end = F.sum(F.col("m.gap") + F.col("m.whole")).over(so_far)
    return (
        each.withColumn("end", end)
        .filter(F.col("m.value") >= F.col("least"))
        .select("key", "check", "rank", "kind", (F.col("end") - F.col("m.whole")).alias("start"), "end")
    )


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The parts to report: all clear ones, and weak ones whose complements lie in the same scope."""
    document = ["key", "check"]
    # Overlapping surroundings of access key ids are one scope, so a part lies in one scope at most.
    order = Window.partitionBy(*document).orderBy("start", "end")
    access = parts.filter(F.col("kind") == "access")
    opens = F.coalesce(F.col("start") - F.lag("end").over(order) > 2 * scope, F.lit(True))
    scopes = (
        access.withColumn("scope", opens.cast("int"))
        .withColumn("scope", F.sum("scope").over(order))
        .groupBy(*document, "scope")
        .agg((F.min("start") - scope).alias("from"), (F.max("end") + scope).alias("to"))
    )
    # Both sides meet in bins of the text, so a long text is not compared part by part.
    width = 10 * scope
    bins = scopes.withColumn("bin", F.explode(F.sequence(F.expr(f"greatest(`from`, 0) div {width}"), F.expr(f"`to` div {width}"))))
    others = parts.filter(F.col("kind").isin("assign", "secret", "endpoint")).withColumn("bin", F.expr(f"start div {width}"))
    inside = others.join(bins, [*document, "bin"]).filter((F.col("start") >= F.col("from")) & (F.col("end") <= F.col("to")))
    with_secret = inside.filter(F.col("kind") != "endpoint").select(*document, "scope").distinct()
    columns = parts.columns
    secrets = inside.filter(F.col("kind") == "secret").select(columns)
    endpoints = inside.filter(F.col("kind") == "endpoint").join(with_secret, [*document, "scope"], "left_semi").select(columns)
    return parts.filter(F.col("kind").isin(*CLEAR)).unionByName(secrets).unionByName(endpoints)


def _span(part: Column) -> Column:
    return F.concat_ws(":", part["kind"], part["start"].cast("string"), part["end"].cast("string"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text, one row per input row.

    Returns ``doc_id``, the number of clear findings of each kind (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` (of the clear findings as
    ``kind:start:end`` joined by commas) and ``spans`` (all findings in that form, in
    order of their start). Places count characters; ends are exclusive. A null text
    counts as empty; a text without findings has zeros and an empty list; repeated
    rows are each reported.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = run_folder(spark, "secrets")
    docs.select(
        "doc_id",
        F.xxhash64("doc_id", text).alias("key"),
        F.hash(text).alias("check"),
        *(_matches(text, pattern, group).alias(kind) for kind, (pattern, group, _) in KINDS.items()),
    ).write.parquet(folder)
    found = spark.read.parquet(folder)
    some = F.coalesce(*(F.when(F.col(k).isNotNull(), True) for k in KINDS), F.lit(False))
    listed = F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind")))
    reported = (
        link_parts(find_parts(found.filter(some)))
        .groupBy("key", "check")
        .agg(listed.alias("parts"), *(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in CLEAR))
        .select(
            "key",
            "check",
            *(f"n_{k}" for k in CLEAR),
            F.array_join(F.transform(F.filter("parts", lambda s: s["kind"].isin(*CLEAR)), _span), ",").alias("clear"),
            F.array_join(F.transform("parts", _span), ",").alias("spans"),
        )
    )
    return found.select("doc_id", "key", "check").join(reported, ["key", "check"], "left").select(
        "doc_id",
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in CLEAR),
        F.sha2(F.coalesce("clear", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
