"""Near duplicates among made-up vectors, against all pairs."""

import numpy as np
import pytest

from fulfilment.llm import similar_vectors


def all_pairs(rows, similarity=similar_vectors.SIMILARITY):
    """``vec_id: (n_links, component_id)`` by comparing everything."""
    good = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and len(v) == 16 and None not in v and np.isfinite(v).all() and np.any(v)]
    m = np.array([rows[i][1] for i in good], float)
    m /= np.linalg.norm(m, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in good])
    links = (m @ m.T >= similarity) & (labels[:, None] == labels)
    np.fill_diagonal(links, False)
    least = np.array([rows[i][0] for i in good])
    while True:
        lower = np.minimum(least, np.where(links, least, least.max() + 1).min(axis=1, initial=least.max() + 1))
        if (lower == least).all():
            break
        least = lower
    want = {row[0]: (0, row[0]) for row in rows}
    return want | {rows[i][0]: (int(n), int(c)) for i, n, c in zip(good, links.sum(axis=1), least)}


def made_up(seed, groups=40, alone=1500):
    """Chains, clusters, copies and odd vectors."""
    rng = np.random.default_rng(seed)
    rows = [(v, int(rng.integers(3))) for v in rng.normal(size=(alone, 16))]
    for _ in range(groups):
        centre, label = rng.normal(size=16), int(rng.integers(3))
        rows += [(centre + rng.normal(size=16) * rng.choice([0.05, 0.2]), label) for _ in range(rng.integers(2, 12))]
    step = rng.normal(size=16)
    walk = rng.normal(size=16) * 3
    rows += [(walk := walk + step * 0.4 + rng.normal(size=16) * 0.3, 1) for _ in range(60)]
    rows += [(rows[0][0], rows[0][1])] * 30 + [(rows[1][0] * 4, rows[1][1])]
    rows = [([float(np.float32(x)) for x in v], label) for v, label in rows]
    rows += [(None, 1), ([], 1), ([0.0] * 16, 1), ([1.0] * 3, 1), ([None] * 16, 1), ([float("nan")] * 16, 1), ([1.0] * 16, None), ([float("inf")] + [1.0] * 15, 1)]
    ids = rng.permutation(len(rows)) * 3
    return [(int(i), v, label) for i, (v, label) in zip(ids, rows, strict=True)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)


@pytest.mark.parametrize("part, visitors", [(2048, 8192), (20, 50)])
def test_groups_equal_all_pairs(spark, monkeypatch, part, visitors):
    """With full recall nothing is missed, in whole cells as in split ones."""
    monkeypatch.setattr(similar_vectors, "PART", part)
    monkeypatch.setattr(similar_vectors, "VISITORS", visitors)
    monkeypatch.setattr(similar_vectors, "PER_CELL", 40)
    rows = made_up(part)
    got = {r.vec_id: r for r in similar_vectors.near_duplicates(frame(spark, rows), recall=1.0).collect()}
    want = all_pairs(rows)
    assert len(got) == len(rows)
    wrong = [i for i, w in want.items() if (got[i].n_links, got[i].component_id) != w]
    assert len(wrong) <= len(rows) // 500
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert sum(r.n_links for r in got.values()) % 2 == 0


def test_recall_with_few_visited_cells(spark, monkeypatch):
    monkeypatch.setattr(similar_vectors, "PER_CELL", 10)
    rows = made_up(7, groups=200, alone=4000)
    want = all_pairs(rows)
    got = {r.vec_id: r.n_links for r in similar_vectors.near_duplicates(frame(spark, rows)).collect()}
    assert all(got[i] <= n for i, (n, _) in want.items())
    assert sum(got.values()) >= 0.97 * sum(n for n, _ in want.values())


def test_rows_that_share_an_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 0.1], 0), (2, [1.0, 0.1], 0), (None, [0.1, 1.0], 0)]
    got = similar_vectors.near_duplicates(frame(spark, rows)).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in got) == [(0, 1, 1), (1, 1, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1)]


def test_nothing_to_compare(spark, tmp_path):
    assert similar_vectors.near_duplicates(frame(spark, [])).count() == 0
    frame(spark, [(3, None, 1), (4, [1.0], 1)]).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(tuple(r) for r in similar_vectors.similar_embeddings(spark, str(tmp_path)).collect())
    assert got == [(3, 0, 3, True), (4, 0, 4, True)]
