"""Token alignment against a plain Python version, on made-up texts."""

import hashlib
import os
from collections import Counter

import numpy as np
from test_operators import ODD, documents, prose

from velocast.llm import token_alignment


def aligned(text, sides):
    """Tokens of both sides by group, cut at byte offsets where both have an end."""
    (a, spelt_a), (b, spelt_b) = sides(text)
    if not text or any(b"".join(s) != (" " + text).encode() for s in (spelt_a, spelt_b)):
        return []
    tokens = [list(zip(ids, np.cumsum([len(x) for x in spelt]).tolist(), strict=True)) for ids, spelt in ((a, spelt_a), (b, spelt_b))]
    groups = []
    for cut in sorted({end for _, end in tokens[0]} & {end for _, end in tokens[1]}):
        own = []
        for side in tokens:
            inside = next((n for n, (_, end) in enumerate(side) if end > cut), len(side))
            own.append([i for i, _ in side[:inside]])
            del side[:inside]
        groups.append(tuple(own))
    return groups


def test_links_match_a_plain_version(spark):
    folder = os.environ["TOKENIZER_DIR"]
    paths = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    first, second = token_alignment.Aligner(*paths).sides

    def sides(text):
        found = []
        for side in (first, second):
            (ids,) = side.encode([text])
            found.append((list(ids), [side.bytes[int(i)].as_py() for i in ids]))
        return found

    texts = [*ODD, (7, "▁ lost"), (8, "=" * 700 + "12345678901234567890"), *((20 + n, prose(n % 5, 30) + " " + prose(n, 5)) for n in range(20))]
    groups = [(i, aligned(t or "", sides)) for i, t in texts]
    pairs = [Counter((a, b) for x, y in g for a in x for b in y) for _, g in groups]
    corpus = Counter(p for own in pairs for p in own)
    highest = {}
    for (a, _), n in corpus.items():
        highest[a] = max(n, highest.get(a, 0))
    want = Counter()
    for (i, found), own in zip(groups, pairs, strict=True):
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        tokens = [sum(len(g[side]) for g in found) for side in (0, 1)]
        best = sum(n for p, n in own.items() if corpus[p] == highest[p[0]])
        total = sum(n * corpus[p] for p, n in own.items())
        want[i, *tokens, len(found), sum(own.values()), best, total, hashlib.sha256(written.encode()).hexdigest() if found else ""] += 1

    docs = documents(spark, texts)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    for held in (token_alignment.BROADCAST_PAIRS, 20, 0):  # all pairs known to every task, a few, none
        rows = token_alignment.weigh_links(docs, *paths, broadcast_pairs=held).collect()
        assert Counter(tuple(r[c] for c in names) for r in rows) == want
    assert token_alignment.weigh_links(docs.limit(0), *paths).count() == 0
