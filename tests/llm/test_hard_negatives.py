"""Hard negatives among made-up vectors, against comparing everything."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fulfilment.llm import hard_negatives


def brute_force(rows, asks, positives, negatives):
    good = [
        (i, label, [math.floor(256 * x) for x in v])
        for i, v, label in rows
        if label is not None and v and len(v) == 8 and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for a, anchor in enumerate(good):
        if not asks(anchor[0]):
            continue
        scored = [(-sum(x * y for x, y in zip(anchor[2], v)), i, label) for b, (i, label, v) in enumerate(good) if b != a]
        close = sorted(x for x in scored if x[2] == anchor[1])[:positives]
        for score, positive, _ in close:
            window = sorted(x for x in scored if x[2] != anchor[1] and 30 * -score <= 100 * -x[0] <= 90 * -score)[:negatives]
            out += [(anchor[0], positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window, 1)]
    return sorted(out)


def made_up(seed, n=900):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 12] + rng.normal(size=8) * 0.5], int(rng.integers(4))) for i in range(n)]
    rows += [(n + i, rows[10][1], i % 4) for i in range(60)]  # ties across labels
    rows += [(2000, None, 1), (2010, [], 1), (2020, [1.0] * 3, 1), (2030, [None] * 8, 1), (2040, [float("nan")] * 8, 1), (2050, [0.0] * 8, 1), (2060, [1.0] * 8, None), (2070, [float("-inf")] * 8, 1)]
    return rows


def mined(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    return sorted(tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") % 10 == 0, **options).collect())


@pytest.mark.parametrize("block, anchors, strips", [(1024, 4096, 1), (16, 20, 3)])
def test_negatives_equal_brute_force(spark, monkeypatch, block, anchors, strips):
    """In one block and group of anchors as in many."""
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "STRIPS", strips)
    rows = made_up(block)
    got = mined(spark, rows)
    assert got == brute_force(rows, lambda i: i % 10 == 0, 5, 10)
    assert len(got) > 1000


def test_large_components_are_exact(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(size=8) * 50_000], i % 3) for i in range(80)]
    assert mined(spark, rows) == brute_force(rows, lambda i: i % 10 == 0, 5, 10)


def test_zone_maps_keep_far_blocks_out(monkeypatch):
    """Bounds hold for every row of a zone and leave out zones on the other side."""
    rng = np.random.default_rng(1)
    anchors = rng.integers(-99, 99, (20, 6))
    zones = [rng.integers(-9, 9, (50, 6)) + shift for shift in (-80, 0, 80)]
    low, high = (np.array([f(z, axis=0) for z in zones]) for f in (np.min, np.max))
    least, most = hard_negatives.bounds(anchors, low, high)
    for i, zone in enumerate(zones):
        found = anchors @ zone.T
        assert (least[:, i] <= found.min(axis=1)).all() and (found.max(axis=1) <= most[:, i]).all()
    assert (most.min(axis=1) < least.max(axis=1)).any()


def test_the_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), axis=-1).reshape(-1, dimensions)
        index = hard_negatives.hilbert_index(cells, bits)
        assert sorted(index) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_nothing_to_mine(spark, tmp_path):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0, 2.0], 1)]) == []
    spark.createDataFrame([(100, [1.0, 1.0], 1), (7, [1.0, 0.9], 0), (5, [1.0, 0.5], 2)], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = [tuple(r) for r in hard_negatives.embedding_negatives(spark, str(tmp_path)).collect()]
    assert got == [(100, 7, 1, 5, 256 * 256 + 256 * 230, 256 * 256 + 256 * 128)]
