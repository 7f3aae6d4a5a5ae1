"""Vector links against all pairs, on random vectors with planted copies."""

import numpy as np

from velocast.llm import cap_filters

SCHEMA = "vec_id long, label int, embedding array<float>, node string, key int, cap int"


def table(spark, rows):
    return spark.createDataFrame([(i, label, v, "n", 1, 2) for i, label, v in rows], SCHEMA)


def near(rng, vector, cosine):
    """A random vector with the given cosine to a unit vector."""
    side = rng.normal(size=len(vector))
    side -= side @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * side / np.linalg.norm(side)


def expected(rows, least):
    """Links and components from all pairs; only for rows that can be compared."""
    vectors = {i: np.array(v, "f4").astype(float) for i, _, v in rows}
    unit = np.stack([v / np.linalg.norm(v) for v in vectors.values()])
    labels = np.array([label for _, label, _ in rows])
    alike = (unit @ unit.T >= least) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(alike, False)
    root = np.arange(len(rows))
    while True:
        best = np.minimum(root, np.where(alike, root[None, :], len(rows)).min(axis=1))
        if (best == root).all():
            ids = list(vectors)
            return {i: (int(n), ids[r]) for i, n, r in zip(ids, alike.sum(axis=1), root, strict=True)}
        root = best


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = [v / np.linalg.norm(v) for v in rng.normal(size=(900, 32))]
    vectors = [(i, i % 3, v) for i, v in enumerate(base)]
    for n in range(300):
        i = int(rng.integers(900))
        vectors.append((1000 + n, i % 3 if n % 5 else (i + 1) % 3, near(rng, base[i], rng.uniform(0.9, 0.99))))
    # A crowd of near copies larger than a block, among them equal ones, and a chain.
    vectors += [(2000 + n, 1, near(rng, base[1], 0.985)) for n in range(1300)]
    vectors += [(4000 + n, 1, base[1] * (1 + n)) for n in range(30)]
    link = base[2]
    for n in range(12):
        link = near(rng, link, 0.95)
        vectors.append((5000 + n, 2, link))
    rows = [(i, label, v.astype("f4").tolist()) for i, label, v in vectors]
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in cap_filters.link_vectors(table(spark, rows)).collect()}
    want = expected(rows, 0.93)
    assert sum(n for n, _ in got.values()) >= 0.999 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert sum(got[i] != want[i] for i in want) <= 0.002 * len(want)


def test_odd_vectors(spark):
    one = [1.0, 2.0, 3.0]
    rows = [(1, 1, one), (1, 1, one), (2, 1, one), (3, 2, one), (4, None, one), (None, 1, one), (5, 1, None), (6, 1, [0.0] * 3)]
    rows += [(7, 1, [float("nan"), 1.0, 1.0]), (8, 1, [None, 1.0, 1.0]), (9, 1, []), (10, 1, [1.0]), (11, 1, [2.0, 4.0, 6.0]), (12, 1, [-1.0, -2.0, -3.0])]
    got = sorted((r["vec_id"] or 0, *r[1:]) for r in cap_filters.link_vectors(table(spark, rows)).collect())
    alone = [(i, 0, i, True) for i in (3, 4, 5, 6, 7, 8, 9, 10, 12)]
    assert got == sorted([(1, 2, 1, True)] * 2 + [(2, 2, 1, False), (11, 2, 1, False), (0, 0, None, True)] + alone)
    assert cap_filters.link_vectors(table(spark, rows[:0])).count() == 0
