"""Tiles shared by texts and benchmark items, against a plain search for the longest common run."""

import random

from velocast.llm import tile_overlap

SCHEMA = "doc_id long, text string"


def covered(text: list[str], item: list[str], least: int = 5) -> int:
    """Words of the item under tiles, found by trying every pair of places again for each tile."""
    taken, used, total = [False] * len(text), [False] * len(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(text)):
            for b in range(len(item)):
                n = 0
                while a + n < len(text) and b + n < len(item) and text[a + n] == item[b + n] and not (taken[a + n] or used[b + n]):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return total
        taken[a : a + n] = used[b : b + n] = [True] * n
        total += n


def test_tiles_equal_a_plain_search(spark):
    draw = random.Random(4)
    phrase = lambda: draw.choices("abc", k=draw.randint(1, 3)) * draw.randint(1, 12)
    items = {i: [w for _ in range(4) for w in phrase()][:30] for i in range(12)}
    texts = {i: [w for _ in range(5) for w in phrase()] + ["a", "b"][: 1 + i % 2] * 60 + phrase() for i in range(12)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], SCHEMA)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["coverage"] for r in tile_overlap.overlaps(docs, benchmark, coverage=0.01).collect()}
    want = {(d, i): covered(t, item) / len(item) for d, t in texts.items() for i, item in items.items()}
    assert got == {pair: share for pair, share in want.items() if share}


def test_a_long_text_of_one_word_is_compared_in_little_memory(spark):
    # Made up for the test: 4 MB of one word, with the item's last words at its very end.
    docs = spark.createDataFrame([(1, "word " * 800_000 + "and then the end came")], SCHEMA)
    item = "word " * 150 + "and then the end came"
    (row,) = tile_overlap.overlaps(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert row["coverage"] == 1.0
