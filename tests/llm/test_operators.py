"""The corpus operators on small, made-up texts, against plain Python versions of what they compute."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velocast.llm import (
    balanced_shards,
    credential_links,
    line_chunks,
    near_duplicates,
    ngram_model,
    quality_resampling,
    sequence_packing,
    tile_overlap,
    token_counts,
    vector_search,
)

SCHEMA = "doc_id long, text string, key string, part int, n long, lang string"


def prose(seed: int, words: int) -> str:
    """Made-up words in a fixed random order."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 8))) for _ in range(words))


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "k", 1, 2, "en") for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


ODD = [
    (1, "one two three four five six"),
    (1, "one two three four five six"),
    (1, "another text under the same id"),
    (2, None),
    (None, "a text without an id, long enough for a shingle"),
    (None, None),
    (3, ""),
    (4, "\n\n \t\n"),
    (5, prose(5, 20_000)),
    (7, "▁ ▁a ▁ b▁▁c d▁"),
    (6, "  two  blanks \n é ß 漢字 <|endoftext|> </s> "),
]


def operators(tokenizers):
    labels = lambda s: s.createDataFrame([(1, 1, 0), (None, 1, 0), (3, None, 1)], "doc_id long, quality int, toxic int")
    items = lambda s: s.createDataFrame([(1, prose(5, 40)), (2, None), (3, "short")], "item_id long, text string")
    return {
        "tokens": lambda s, d: token_counts.count_tokens(d, f"{tokenizers}/piece_bpe_32k.model"),
        "quality": lambda s, d: quality_resampling.resample(d, labels(s)),
        "language model": lambda s, d: ngram_model.score_documents(d, F.coalesce(F.col("doc_id") == 1, F.lit(False))),
        "leaks": lambda s, d: tile_overlap.overlaps(d, items(s)),
        "packing": lambda s, d: sequence_packing.pack_documents(d, f"{tokenizers}/byte_bpe_50k.json"),
        "secrets": lambda s, d: credential_links.scan_secrets(d),
        "near duplicates": lambda s, d: near_duplicates.group_near_duplicates(d),
        "lines": lambda s, d: line_chunks.remove_repeated_passages(d),
        "shards": lambda s, d: balanced_shards.shard_documents(d, shards=4),
    }


def test_odd_rows_and_empty_tables(spark, tokenizers):
    docs = documents(spark, ODD)
    for name, operator in operators(tokenizers).items():
        rows = operator(spark, docs).collect()
        if name == "leaks":
            assert [(r["doc_id"], r["item_id"]) for r in rows] == [(5, 1)]
        elif name == "packing":
            assert sum(r["piece"] == 0 for r in rows) == len(ODD)
        else:
            assert len(rows) == len(ODD), name
        assert operator(spark, docs.limit(0)).count() == 0, name


def test_token_counts_match_the_library(spark, tokenizers):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    got = operators(tokenizers)["tokens"](spark, documents(spark, ODD)).collect()
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in ODD]
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted((key(r[:3]) for r in got)) == sorted(map(key, want))


def test_packed_pieces_rebuild_the_ids(spark, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    rows = sequence_packing.pack_documents(documents(spark, ODD), path, length=256).collect()
    model = Tokenizer.from_file(path)
    want = Counter()
    for i, text in ODD:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        head = (len(ids) - 1) % 256 + 1
        for a, b in zip([0, *range(head, len(ids), 256)], [*range(head, len(ids) + 1, 256)], strict=True):
            want[i, a, b - a, zlib.crc32(ids[a:b].tobytes())] += 1
    assert Counter((r["doc_id"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled[r["sequence_id"]]
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= 256


def test_packing_is_close_to_the_bound():
    draw = random.Random(3)
    demand = Counter(min(1024, int(draw.expovariate(1 / 300)) + 1) for _ in range(20_000))
    plan = sequence_packing.whole_configurations(dict(demand), 1024)
    used = Counter()
    for filling, times in plan:
        assert sum(filling) <= 1024
        for n in filling:
            used[n] += times
    assert used == demand
    assert sum(times for _, times in plan) <= 1.01 * sum(n * k for n, k in demand.items()) / 1024 + 1


def test_weak_secrets_need_their_complements(spark):
    # The credentials are made up for the test.
    key, access, url = "Ab3" * 13 + "x", "AKIA" + "Q7" * 8, "https://store.example.org/data"
    texts = {1: f"{access}\n{key} {url}", 2: f"nothing but {key} and {url}", 3: f"{access} {'word ' * 100}{key}"}
    got = {r["doc_id"]: r for r in credential_links.scan_secrets(documents(spark, texts)).collect()}
    assert got[1]["spans"] == "access:0:20,secret:21:61,endpoint:62:92"
    assert got[1]["base_sha256"] == hashlib.sha256(b"access:0:20").hexdigest()
    assert got[2]["spans"] == ""
    assert got[3]["spans"] == "access:0:20"


def test_near_duplicates_are_grouped(spark):
    base = prose(1, 200).split()
    changed = [*base[:100], "other", *base[101:]]
    texts = {1: " ".join(base), 2: " ".join(changed), 3: " ".join(base), 4: prose(2, 200), 5: " ".join(base[:100]) + prose(3, 100)}
    for i in range(10, 700):  # more copies than one task compares
        texts[i] = " ".join([*base, f"copy{i}"])
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(documents(spark, texts)).collect()}
    assert {i for i, c in got.items() if c == 1} == set(texts) - {4, 5}
    assert got[4] == 4 and got[5] == 5
    assert near_duplicates.keep_first(documents(spark, [*texts.items(), (1, texts[1])])).count() == 3


def test_copies_alike_only_through_their_original_are_grouped(spark):
    # Made up for the test: each copy changes two words, which leaves 0.81 of the shingles
    # in common with the original, but only about 0.66 with another copy.
    original = [f"w{i}" for i in range(100)]
    texts = {0: " ".join(original)}
    for n in range(1, 2001):
        words = list(original)
        for at in random.Random(n).sample(range(100), 2):
            words[at] = f"new{n}x{at}"
        texts[n] = " ".join(words)
    groups = near_duplicates.group_near_duplicates(documents(spark, texts)).collect()
    assert [r["doc_id"] for r in groups if r["class_id"] != 0] == []


def test_documents_left_apart_are_compared_with_all_around_them(spark):
    # The last text repeats shingles, and no link at all is known beforehand.
    base = prose(5, 100).split()
    texts = [" ".join(base), " ".join([*base, "more"]), " ".join([*base, "less"]), prose(6, 100), " ".join(base * 3)]
    coded = near_duplicates.sign_documents(documents(spark, dict(enumerate(texts))), 5).withColumn("node", F.col("doc_id").cast("string"))
    members = coded.select(F.lit(1).cast("long").alias("bucket"), F.lit(5).alias("n"), "node", "code")
    known = spark.createDataFrame([], "node string, root string")
    with_text = coded.select("node", "code", "doc_id").join(documents(spark, dict(enumerate(texts))).select("doc_id", "text"), "doc_id")
    links = near_duplicates.missed_links(members, known, with_text, 5, 0.8)
    assert {x for link in links.collect() for x in link} == {"0", "1", "2", "4"}


def test_signatures_estimate_probability_jaccard():
    a, b = prose(7, 300).split(), prose(8, 40).split()
    texts = pa.array([" ".join(a), " ".join(a[:250] + b)])
    hashes, counts, bounds = near_duplicates.weighted_shingles(texts, 5)
    signatures = near_duplicates.prob_min_hash(hashes, counts, bounds, registers=2048)
    sides = [x for s in (slice(*bounds[:2]), slice(*bounds[1:])) for x in (hashes[s], counts[s])]
    assert abs((signatures[0] == signatures[1]).mean() - near_duplicates.probability_jaccard(*sides)) < 0.05


def test_repeated_passages_are_cut_once(spark):
    long, parts = prose(11, 70), [prose(n, 20) for n in (12, 13, 14, 15)]
    own = {i: [prose(100 + i, 12), prose(200 + i, 9)] for i in range(6)}
    texts = {i: "\n".join([own[i][0], long, own[i][1]]) for i in (0, 1, 2)}
    texts |= {i: "\n".join([own[i][0], *parts, own[i][1]]) for i in (3, 4)}
    texts[5] = "\n".join([own[5][0], "All rights reserved.", own[5][1]])
    texts[6] = "All rights reserved."
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(documents(spark, texts)).collect()}
    for i, text in got.items():
        assert text == ("\n".join(own[i]) if i in (1, 2, 4) else texts[i])


def test_reordered_benchmark_passages_are_found(spark):
    item = prose(21, 40).split()
    moved = " ".join([*item[25:], "between", *item[:25]]).upper()
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    texts = {1: f"{prose(1, 50)} {moved}. {prose(2, 50)}", 2: prose(3, 100), 3: " ".join(item[:12]), 4: None}
    (row,) = tile_overlap.overlaps(documents(spark, texts), items).collect()
    assert (row["doc_id"], row["item_id"], row["coverage"]) == (1, 7, 1.0)
    assert [t["words"] for t in row["tiles"]] == [25, 15]


def test_quality_sample_leaves_bad_texts_out(spark):
    # "zork" stands for abuse in these made-up texts.
    good = {i: prose(i % 50, 60) + " " + prose(i, 20) for i in range(600)}
    bad = {i: prose(i % 50, 60) + " zork you zork " + prose(i, 20) for i in range(600, 800)}
    labels = spark.createDataFrame([(i, 1, int(i >= 600)) for i in range(0, 800, 2)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"] for r in quality_resampling.resample(documents(spark, good | bad), labels).collect()}
    assert len(kept & set(good)) > 570 and len(kept & set(bad)) < 20


def test_language_model_beats_single_words(spark):
    sentences = [prose(n, 12) for n in range(30)]
    texts = {i: " ".join(random.Random(i).choices(sentences, k=8)) for i in range(200)}
    rows = ngram_model.score_documents(documents(spark, texts), F.col("doc_id") % 5 == 1).collect()
    words = {i: [*re.split(" ", t.lower()), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for r in rows:
        own = words[r["doc_id"]]
        want = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r["n_tokens"], r["train_tokens"]) == (len(own), total)
        assert abs(r["base_score"] - want) < 1e-6
    held = [r for r in rows if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.5 * sum(r["base_score"] for r in held)


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(1500, 24)).astype("f4")
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [float("nan")] * 24), (5003, [None] * 24), (5050, [1.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in vector_search.nearest(table).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["vec_id"]
    unit = vectors / np.linalg.norm(vectors.astype("f8"), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(np.argsort(-near)[:5]) & set(got[q].values()))
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert vector_search.nearest(table.limit(0)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    vectors = np.random.default_rng(8).normal(size=(300, 24))
    vectors[1] = vectors[0] + 0.01
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1, vectors[1].tolist())] * 5
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = [r["vec_id"] for r in vector_search.nearest(table, every=1000).orderBy("rank").collect()]
    assert got[0] == 1 and len(got) == len(set(got)) == 5


def test_copies_share_a_shard_of_even_size(spark):
    texts = {i: prose(i % 40 if i < 200 else i, 10) for i in range(1003)}
    rows = balanced_shards.shard_documents(documents(spark, texts), shards=8).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) <= 2


def test_copies_stay_together_beside_a_text_with_a_third_of_the_rows(spark):
    texts = {i: "everywhere" if i % 3 == 0 else f"copied {i % 500}" if i % 3 == 1 else f"single {i}" for i in range(6000)}
    rows = balanced_shards.shard_documents(documents(spark, texts), shards=16).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == 6000 and set(sizes.values()) == {375}
    homes = {}
    for r in rows:
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert len(homes.pop("everywhere")) == 6
    assert [t for t, h in homes.items() if len(h) > 1] == []


def test_long_and_rare_words_are_joined(spark, tokenizers, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    monkeypatch.setattr(token_counts, "BROADCAST_WORDS", 3)
    texts = {i: prose(i % 7, 40) + " " + prose(i, 3) for i in range(30)} | {100: "nospaces" * 20_000, 101: "nospaces" * 20_000}
    model = SentencePieceProcessor(model_file=f"{tokenizers}/piece_bpe_32k.model")
    got = token_counts.count_tokens(documents(spark, texts), f"{tokenizers}/piece_bpe_32k.model").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in got} == {i: len(model.encode(t)) for i, t in texts.items()}


def test_groups_do_not_depend_on_how_links_are_dealt(spark):
    chain = [(f"c{n:03}", f"c{n + 1:03}") for n in range(60)]
    crowd = [(f"d{a:02}", f"d{b:02}") for a in range(30) for b in range(a + 1, 30)]
    links = spark.createDataFrame([*chain, *crowd], "a string, b string")
    expected = {f"c{n:03}": "c000" for n in range(61)} | {f"d{n:02}": "d00" for n in range(30)}
    for links_per_task in (100, 1 << 20):
        roots = near_duplicates.connected(links, links_per_task).collect()
        assert len(roots) == len(expected) and {r["node"]: r["root"] for r in roots} == expected
    # One link for each node is followed further, however many a crowd has.
    reduced = links.coalesce(1).mapInArrow(near_duplicates.least_members, "node string, root string")
    assert reduced.count() == len(expected)
