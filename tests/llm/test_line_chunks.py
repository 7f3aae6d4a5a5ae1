"""Removal of copied passages, against a plain search for shared runs of lines. All texts are made up."""

import random

import pytest
from test_operators import prose

from velocast.llm import line_chunks


def passages(lines, before):
    """Thirty passages of some lines, each in two texts; returns the texts and which lines are copies."""
    texts, copies = {}, {}
    draw = random.Random(lines)
    for n in range(30):
        passage = [prose(1000 * n + k, 60 // lines + draw.randint(3, 9)) for k in range(lines)]
        for side in (0, 1):
            i = 2 * n + side
            own = [prose(9_000_000 + 50 * i + k, 7) for k in range(6)]
            if before == "elsewhere" and side == 0:
                own[2] = f"heading {n}"  # stands before one copy, and as often in another text
                texts[1000 + n] = "\n".join([prose(8_000_000 + n, 8), own[2], prose(8_500_000 + n, 8)])
            if before == "everywhere":
                own[2], own[3] = ("", "- - -") if side else ("- - -", "")
            texts[i] = "\n".join([*own[:3], *passage, *own[3:]])
            copies[i] = set(passage)
    return texts, copies


@pytest.mark.parametrize("before", ["ordinary", "elsewhere", "everywhere"])
def test_copied_lines_go_whatever_stands_around_them(spark, before):
    for lines in (2, 5, 20):
        texts, copies = passages(lines, before)
        df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {r["doc_id"]: r["text"].split("\n") for r in line_chunks.remove_repeated_passages(df).collect()}
        left = 0
        for i, text in texts.items():
            if i % 2 == 0 or i >= 1000:
                assert "\n".join(got[i]) == text
            else:
                left += len(copies[i] & set(got[i]))
                assert [x for x in got[i] if x not in copies[i]] == [x for x in text.split("\n") if x not in copies[i]]
        assert left <= 0.1 * 30 * lines, (lines, left)


def test_part_of_a_longer_passage_goes_too(spark):
    passage = [prose(n, 12) for n in range(30)]
    rows = [(1, "\n".join(passage)), (2, "\n".join(["new", *passage, "end"])), (3, "\n".join(["other", *passage[8:24], "last"]))]
    got = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "new\nend", 3: "other\nlast"}


def test_callers_columns_come_back(spark):
    passage = "\n".join(prose(n, 30) for n in range(3))
    names = ["key", "check", "removed", "row", "mark", "first", "a.b"]
    schema = ", ".join(["doc_id long", "text string", *(f"`{n}` string" for n in names)])
    rows = [(i, f"own {i}\n{passage}", *(f"{n}{i}" for n in names)) for i in (1, 2)] + [(3, None, *names), (3, None, *names), (None, passage, *names)]
    got = line_chunks.remove_repeated_passages(spark.createDataFrame(rows, schema))
    assert got.columns == ["doc_id", "text", *names]
    kept = {(r["doc_id"], *r[2:]) for r in got.collect()}
    assert kept == {(r[0], *r[2:]) for r in rows} and got.count() == 5
