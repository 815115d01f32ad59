"""Find stretches of a text that repeat themselves word for word, such as a phrase written over and over.

A run is a stretch of words in which every word equals the one ``period``
words further on, at least twice as long as its period, and as long as it can
get. Runs are found in an enhanced suffix array, without a suffix tree: where
two suffixes a distance ``d`` apart share exactly ``d`` words, a square ends
that goes on no further. The suffixes of each LCP interval's smaller part are
asked whether the suffix ``d`` words before or behind lies in the other part.
Every square is then rotated to the left as far as it goes, and squares that
come to cover the same stretch are one run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostat.llm.common import slices

MIN_WORDS = 12
SLICE_BYTES = 2 << 20
# Suffixes asked at once.
STEP = 1 << 20

RUN_TYPE = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def _ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: every suffix's rank by its first ``2 ** k`` symbols, until no two suffixes are equal.

    A rank is the place of the first of all equal suffixes. The last symbol must occur once.
    """
    def placed(suffixes: np.ndarray, keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``suffixes`` by key, the rank of each, and which of them still equal another. ``first``: the place of each one's group."""
        order = np.argsort(keys, kind="stable")
        suffixes, keys, first = suffixes[order], keys[order], first[order]
        new_group = np.r_[True, first[1:] != first[:-1]]
        new_key = np.r_[True, keys[1:] != keys[:-1]]
        at = np.arange(len(keys))
        rank = first + np.maximum.accumulate(np.where(new_key, at, 0)) - np.maximum.accumulate(np.where(new_group, at, 0))
        return suffixes, rank, ~(new_key & np.r_[new_key[1:], True])

    n = len(symbols)
    suffixes, rank, equal = placed(np.arange(n), symbols.astype(np.int64), np.zeros(n, np.int64))
    levels = [np.empty(n, np.int32 if n < 1 << 31 else np.int64)]
    levels[0][suffixes] = rank
    while equal.any():
        suffixes, rank = suffixes[equal], rank[equal]
        behind = levels[-1][np.minimum(suffixes + (1 << (len(levels) - 1)), n - 1)]
        suffixes, rank, equal = placed(suffixes, rank * n + behind, rank)
        levels.append(levels[-1].copy())
        levels[-1][suffixes] = rank
    return levels


def _common(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many symbols two different places have in common, from each on or before each."""
    total = np.zeros(len(left), np.int64)
    sign, n = (-1, len(levels[0])) if backwards else (1, len(levels[0]))
    for k in range(len(levels) - 1, -1, -1):
        shift = total + (1 << k) if backwards else total
        a, b = left + sign * shift, right + sign * shift
        inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < n)
        same = levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)]
        total += np.where(inside & same, 1 << k, 0)
    return total


def _intervals(lcp: list[int]) -> tuple[list[int], list[int]]:
    """For every place, the first one of the suffixes on its left, and the last one on its right, that share ``lcp`` symbols."""
    first, last = [0] * len(lcp), [len(lcp) - 1] * len(lcp)
    open_: list[int] = []
    for at, depth in enumerate(lcp):
        while open_ and lcp[open_[-1]] > depth:
            last[open_.pop()] = at - 1
        first[at] = open_[-1] if open_ else 0
        open_.append(at)
    return first, last


def _squares(levels: list[np.ndarray], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Start and period of every square that its next symbol doesn't continue, from the period ``least`` on."""
    inverse = levels[-1]
    n = len(inverse)
    order = np.empty(n, np.int64)
    order[inverse] = np.arange(n)
    deep = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    common = _common(levels, order[deep - 1], order[deep])
    deep, common = deep[common >= least], common[common >= least]
    if not len(deep):
        return
    # Intervals of this depth lie within stretches of neighbouring places; a zero keeps the stretches apart.
    gap = np.flatnonzero(np.diff(deep, prepend=-1) > 1)
    place, depth = np.insert(deep, gap, deep[gap] - 1), np.insert(common, gap, 0)
    first, last = (np.array(x) for x in _intervals(depth.tolist()))
    inner = np.flatnonzero(depth)
    low, middle, high, depth = place[first[inner]], place[inner], place[last[inner]], depth[inner]
    left_smaller = middle - low <= high - middle + 1
    begin = np.where(left_smaller, low, middle)
    size = np.where(left_smaller, middle - low, high - middle + 1)
    other_low, other_high = np.where(left_smaller, middle, low), np.where(left_smaller, high, middle - 1)
    before = np.cumsum(size) - size
    total = int(size.sum())
    for start in range(0, total, STEP):
        at = np.arange(start, min(start + STEP, total))
        node = np.searchsorted(before, at, "right") - 1
        suffix, d = order[begin[node] + at - before[node]], depth[node]
        for square, partner in ((suffix, suffix + d), (suffix - d, suffix - d)):
            inside = (partner >= 0) & (partner < n)
            rank = inverse[np.where(inside, partner, 0)]
            found = inside & (rank >= other_low[node]) & (rank <= other_high[node])
            yield square[found], d[found]


def find_runs(symbols: np.ndarray, min_length: int = MIN_WORDS) -> np.ndarray:
    """``start, length, period`` of every run of at least ``min_length`` symbols, by start, then period.

    The last symbol must occur once. ``symbols`` may hold several texts if each ends with a symbol of its own.
    """
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    levels = _ranks(symbols)
    # A run also has squares of its period's multiples. Those from this length on still tell the period of a run that is long enough.
    found = list(_squares(levels, min_length // 6 + 1))
    start = np.concatenate([s for s, _ in found] or [np.zeros(0, np.int64)])
    period = np.concatenate([p for _, p in found] or [np.zeros(0, np.int64)])
    end = start + 2 * period
    start = start - _common(levels, start, start + period, backwards=True)
    whole = end - start >= min_length
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((end, start))
    start, end, period = start[order], end[order], period[order]
    opens = np.flatnonzero(np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)])
    if not len(opens):
        return np.zeros((0, 3), np.int64)
    runs = np.stack([start[opens], (end - start)[opens], np.gcd.reduceat(period, opens)], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _symbols(texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """The words of every text, one number for each word and text end, and where the texts start."""
    words = [text.split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    distinct = len(codes.dictionary) + 1
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    starts = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.zeros(len(owner), np.int64)
    inner = np.ones(len(owner), bool)
    inner[starts + sizes] = False
    symbols[inner] = codes.indices.to_numpy().astype(np.int64) + 1
    return words, owner * distinct + symbols, starts


def with_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with ``runs``, every word run of ``text``, and ``collapsed``, the text with one period left of each.

    Words are runs of characters other than ASCII white space, numbered from
    zero. ``runs`` is ordered by start, then period. ``collapsed`` joins the
    words left by single blanks; a word goes if any run holds it behind its
    first period. A null or empty text has no runs and collapses to the empty
    text. Rows are judged one by one, so repeated rows and ids get the same
    result each. Input columns named ``runs`` or ``collapsed`` are replaced.
    """
    kept = [f for f in documents.schema if f.name.lower() not in ("runs", "collapsed")]
    schema = T.StructType([*kept, T.StructField("runs", RUN_TYPE), T.StructField("collapsed", T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words, symbols, starts = _symbols([text or b"" for text in part["text"].cast(pa.binary()).to_pylist()])
                found = find_runs(symbols, min_words)
                gone = np.zeros(len(symbols) + 1, np.int64)
                np.add.at(gone, found[:, 0] + found[:, 2], 1)
                np.add.at(gone, found[:, 0] + found[:, 1], -1)
                gone = np.cumsum(gone) > 0
                owner = np.searchsorted(starts, found[:, 0], "right") - 1
                runs: list[list[dict]] = [[] for _ in words]
                for row, (start, length, period) in zip(owner.tolist(), found.tolist()):
                    runs[row].append({"start": start - int(starts[row]), "length": length, "period": period})
                left = [b" ".join([w for w, g in zip(text, gone[at:at + len(text)].tolist()) if not g] if runs[row] else text).decode()
                        for row, (text, at) in enumerate(zip(words, starts.tolist()))]
                yield pa.record_batch([*(part[f.name] for f in kept), pa.array(runs, pa.list_(pa.struct(
                    [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), pa.array(left, pa.string())], schema.names)

    return documents.mapInArrow(find, schema)


def run_digest(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document the number of runs, the longest one, and SHA-256 digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the shortest
    period. ``exponent_milli`` is how many thousandths of its period a run lasts.
    """
    found = with_runs(documents.select("doc_id", "text"), min_words)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("doc_id", "runs", "collapsed", longest.alias("longest")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
