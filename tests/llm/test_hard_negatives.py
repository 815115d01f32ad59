import math
import random

import numpy as np
from pyspark.sql import functions as F

from aerostat.llm import hard_negatives as mining


def test_scores_are_inner_products():
    rng = np.random.default_rng(0)
    for limit in (1, 2, 300, mining.COMPONENT_LIMIT):
        vectors, anchors = rng.integers(-limit, limit, (70, 24)), rng.integers(-limit, limit, (9, 24))
        assert (mining.inner_products(mining.bit_planes(vectors), mining.subset_sums(anchors)) == vectors @ anchors.T).all()


def slow(rows: list[tuple]) -> list[tuple]:
    """Every anchor against every row, sorted in full."""
    usable = {}
    for vec_id, vector, label in rows:
        if vec_id is None or label is None or vector is None or not all(
                x is not None and math.isfinite(x) and abs(256 * x) < mining.COMPONENT_LIMIT for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        usable[vec_id] = min(row, usable.get(vec_id, row))
    found = []
    for anchor in (i for i in usable if i % 10 == 0):
        label, vector = usable[anchor]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, l) for i, (l, v) in usable.items() if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            near = [(s, i) for s, i, l in scored if l != label and -30 * positive <= -100 * s <= -90 * positive][:10]
            found += [(anchor, positive_id, rank, i, -positive, -s) for rank, (s, i) in enumerate(near, 1)]
    return sorted(found)


def test_against_all_pairs(spark, monkeypatch):
    rng = random.Random(4)
    vector = lambda n=20: [rng.choice([rng.uniform(-1, 1), 0.25]) for _ in range(n)]
    # Made-up vectors: a label with a third of the rows, many copies, one label alone, and rows that can't be scored.
    rows = [(i, vector(), rng.choice([0, 0, 1, 2, 3])) for i in range(300)]
    rows += [(i, rows[5][1], rng.choice([0, 1])) for i in range(300, 380)]
    rows += [(390, vector(), 77), (400, vector(8), 0), (410, [], 1), (420, None, 1), (430, vector(), None), (440, [math.nan] * 20, 1),
             (450, [math.inf] * 20, 1), (460, [None] * 20, 1), (None, vector(), 1), (470, [1e30] * 20, 2), rows[10], (20, vector(), 0), (-10, vector(), 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, vector string").repartition(5)
    for anchors, vectors in ((2048, 16384), (7, 50)):
        monkeypatch.setattr(mining, "ANCHORS_PER_CELL", anchors)
        monkeypatch.setattr(mining, "VECTORS_PER_CELL", vectors)
        found = mining.hard_negatives(mining.whole_components(table), F.col("vec_id") % 10 == 0)
        assert sorted(map(tuple, found.collect())) == slow(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert mining.hard_negatives(mining.whole_components(none), F.lit(True)).count() == 0
