"""Mine hard negatives: other-label vectors nearly as close to an anchor as its positives are.

Every anchor is scored against every vector, exactly. Components are whole
numbers, split into bit planes of eight dimensions a byte. For each anchor and
group of eight dimensions, a table holds the sum of every subset of its
components; a candidate's byte looks its share up there, and the planes' sums
are shifted and added to the full inner product.

Anchors and vectors are dealt into cells of bounded size by hashes of their
ids, so no label and no id can crowd a task. Each cell keeps its best few rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostat.llm.common import written

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
# A negative's score in hundredths of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
ANCHORS_PER_CELL, VECTORS_PER_CELL = 2048, 16384
# Scores held at once: this many anchors times the vectors of a cell.
TILE = 128
# Larger components could overflow a score of 64 bits.
COMPONENT_LIMIT = 1 << 22


def whole_components(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, label, vector`` with every component x as ``floor(SCALE * x)``, for the rows that can be scored.

    Rows without an id, a label or a vector are left out, as are those with a
    component that is null, not finite, or ``COMPONENT_LIMIT`` or more after
    scaling. Of several rows with one id, the one with the smallest label,
    then vector, counts.
    """
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < COMPONENT_LIMIT, F.lit(False)))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False)))
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform(scaled, lambda x: x.cast("int")).alias("vector"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` components, a multiple of eight; shorter ones end in zeros."""
    sizes = pc.list_value_length(vectors).to_numpy().astype(np.int64)
    flat = pc.list_flatten(vectors).to_numpy().astype(np.int64)
    matrix = np.zeros((len(sizes), width), np.int64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    matrix[row, np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return matrix


def bit_planes(matrix: np.ndarray) -> np.ndarray:
    """``planes, groups, rows``: for each bit, the sign's first, and each eight dimensions, one byte a row."""
    bits = int(np.abs(matrix).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits(matrix >> bit & 1, axis=1).T for bit in range(bits - 1, -1, -1)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``groups, 256, anchors``: for each eight dimensions and each byte, the sum of the components whose bits are set."""
    groups = anchors.reshape(len(anchors), -1, 8)
    sums = np.zeros((groups.shape[1], 1, len(anchors)), np.int64)
    for i in range(7, -1, -1):  # the first dimension has the highest bit
        sums = np.concatenate([sums, sums + groups[:, :, i].T[:, None, :]], axis=1)
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """``vectors, anchors``: exact inner products, looked up plane by plane."""
    largest = int(np.abs(sums).max(initial=0)) * sums.shape[0] << planes.shape[0]
    sums = sums.astype(np.int32) if largest < 1 << 31 else sums
    total = np.zeros((planes.shape[2], sums.shape[2]), sums.dtype)
    for at, plane in enumerate(planes):
        total <<= 1
        for group, index in enumerate(plane):
            share = sums[group].take(index, axis=0)
            if at:
                total += share
            else:  # the sign's plane counts negative
                total -= share
    return total


def _best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest allowed scores, the first places winning ties."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        found = scores[at]
        at = at[found >= np.partition(found, len(found) - count)[len(found) - count]]
    return at[np.argsort(-scores[at].astype(np.int64), kind="stable")][:count]


def _tiles(anchors: pa.Table, vectors: pa.Table):
    """The scores of up to ``TILE`` anchors at a time, with the place of the first."""
    width = 8 * max(1, -(-max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (anchors, vectors)) // 8))
    planes, rows = bit_planes(_matrix(vectors["vector"], width)), _matrix(anchors["vector"], width)
    for start in range(0, len(rows), TILE):
        yield start, np.ascontiguousarray(inner_products(planes, subset_sums(rows[start:start + TILE])).T)


def _cells(anchors: DataFrame, vectors: DataFrame, *also: str):
    """Both sides grouped so that every anchor meets every vector once; with ``also``, only those equal in these columns."""
    across = max(1, -(-anchors.count() // ANCHORS_PER_CELL))
    down = max(1, -(-vectors.count() // VECTORS_PER_CELL))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        # New aliases, since both sides may be read from one table.
        return rows.select(*(F.col(c).alias(c) for c in rows.columns), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    keys = [*also, "across", "down"]
    return (dealt(anchors, "across", across, "down", down).groupBy(*keys).cogroup(
        dealt(vectors, "down", down, "across", across).groupBy(*keys)))


def _ranked(score: str, other: str, *keys: str) -> Column:
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))


def closest_positives(anchors: DataFrame, vectors: DataFrame, count: int = POSITIVES) -> DataFrame:
    """``anchor_id, positive_id, positive_score``: the ``count`` best other rows with the anchor's label."""
    def best(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(vectors):
            vectors = vectors.sort_by("vec_id")
            ids, own = vectors["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            for start, scores in _tiles(anchors, vectors):
                for anchor, row in zip(own[start:], scores):
                    at = _best(row, ids != anchor, count)
                    found.append((np.full(len(at), anchor), ids[at], row[at].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["anchor_id", "positive_id", "positive_score"])

    rows = _cells(anchors, vectors, "label").applyInArrow(best, "anchor_id long, positive_id long, positive_score long")
    return rows.withColumn("place", _ranked("positive_score", "positive_id", "anchor_id")).filter(F.col("place") <= count).drop("place")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor and each of its positives.

    ``vectors`` comes from :func:`whole_components`; ``is_anchor`` picks the
    anchors among its rows. Negatives have another label and score between the
    two percentages of the positive's score. Higher scores come first, ties by
    the smaller id. Anchors alone with their label, and positives without a
    negative in range, have no row. Vectors of unequal length are compared as
    if the shorter one ended in zeros.
    """
    vectors = written(vectors, "vectors")
    anchors = vectors.filter(is_anchor)
    pairs = written(closest_positives(anchors, vectors, positives), "positives")
    ranges = pairs.groupBy("anchor_id").agg(F.array_sort(F.collect_set("positive_score")).alias("positive_scores"))
    asked = anchors.join(ranges, anchors["vec_id"] == ranges["anchor_id"]).drop("anchor_id")

    def within(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(anchors) and len(vectors):
            vectors = vectors.sort_by("vec_id")
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            own, own_labels, wanted = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(), anchors["positive_scores"].to_pylist()
            for start, scores in _tiles(anchors, vectors):
                for anchor, label, positive_scores, row in zip(own[start:], own_labels[start:], wanted[start:], scores):
                    other, hundredfold = labels != label, 100 * row.astype(np.int64)
                    for score in positive_scores:
                        at = _best(row, other & (hundredfold >= least_percent * score) & (hundredfold <= most_percent * score), negatives)
                        found.append((np.full(len(at), anchor), np.full(len(at), score), ids[at], row[at].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    rows = _cells(asked, vectors).applyInArrow(within, "anchor_id long, positive_score long, negative_id long, negative_score long")
    ranked = rows.withColumn("rank", _ranked("negative_score", "negative_id", "anchor_id", "positive_score")).filter(F.col("rank") <= negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
