"""Score texts for toxicity with a small recurrent network over overlapping windows of words.

Each word enters as what labelled texts say of it and of its character
sequences: how much more often toxic texts hold them than others. A
bidirectional gated recurrent network reads a window of words, attention pools
its states, and the pooled state gives the window's score. A text is as toxic
as its worst window. Training and scoring are numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostat.llm.common import slices
from aerostat.sources.tables import read_table

WINDOW, STRIDE = 128, 96
HIDDEN, INPUT, BUCKETS, GRAM = 8, 3, 1 << 16, 5
THRESHOLD = 0.7
# Training reads at most this many labelled texts of either class, and about this many characters of them together.
SAMPLE_PER_CLASS, SAMPLE_CHARS = 2000, 12_000_000
# What a word says counts in full only if many more texts than this hold it.
DOUBT = 10
STEPS, BATCH, RATE = 300, 64, 0.02
# Bytes of text handled at a time, and windows read side by side, to bound a task's memory.
SLICE_BYTES, BLOCK = 2 << 20, 1024

Weights = dict[str, np.ndarray]


@dataclass
class Words:
    """The words of some texts: each text's windows as rows of positions in a list of distinct words."""

    buckets: np.ndarray  # by distinct word
    grams: np.ndarray  # buckets of all character sequences, word by word
    n_grams: np.ndarray  # by distinct word
    windows: np.ndarray  # distinct words by window and place, -1 after the end
    text: np.ndarray  # by window


def _stretches(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All positions ``start[i]`` to ``start[i] + length[i] - 1``, one stretch after the other."""
    return np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)


def _hashed(values: np.ndarray) -> np.ndarray:
    """Buckets 1 to ``BUCKETS - 1`` for 64-bit numbers."""
    mixed = (values ^ (values >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % np.uint64(BUCKETS - 1)).astype(np.int64) + 1


def read_words(texts: pa.Array) -> Words:
    """Cut texts into words and overlapping windows; a text without words has one empty window."""
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(split)
    flat = pc.list_flatten(split)
    full = pc.not_equal(flat, pa.scalar("", flat.type))
    encoded = flat.filter(full).dictionary_encode()
    per_text = np.bincount(owner.filter(full).to_numpy(), minlength=len(texts))
    spelled = [f"^{w}$" for w in encoded.dictionary.to_pylist()]
    length = np.fromiter(map(len, spelled), np.int64, len(spelled))
    letters = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32).astype(np.uint64)
    start = np.cumsum(length) - length
    # A rolling polynomial over the letters gives every sequence of GRAM letters, and the whole word.
    code = np.zeros(len(letters), np.uint64)
    for k in range(GRAM):
        code = code * np.uint64(1_000_003) + np.r_[letters[k:], np.zeros(min(k, len(letters)), np.uint64)]
    n_grams = np.maximum(1, length - GRAM + 1)
    grams = _hashed(code[_stretches(start, n_grams)])
    # Short words share their one sequence with the next word's letters; they count by their own letters only.
    short = length < GRAM
    weighted = letters * (np.uint64(31) ** ((np.arange(len(letters)) - np.repeat(start, length)) % 12).astype(np.uint64))
    buckets = _hashed(np.add.reduceat(weighted, start) if len(start) else np.zeros(0, np.uint64))
    grams[(np.cumsum(n_grams) - n_grams)[short]] = buckets[short]
    n_windows = np.maximum(1, -(-(per_text - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(texts)), n_windows)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = nth[:, None] * STRIDE + np.arange(WINDOW)
    inside = at < per_text[text][:, None]
    codes = np.r_[encoded.indices.to_numpy().astype(np.int64), -1]
    position = np.where(inside, at + (np.cumsum(per_text) - per_text)[text][:, None], len(codes) - 1)
    return Words(buckets, grams, n_grams, codes[position], text)


def toxic_share(words: Words, labels: np.ndarray) -> Weights:
    """By bucket of words and of character sequences: the log of the toxic share of the texts that hold it, over that of all."""
    window, place = np.nonzero(words.windows >= 0)
    n = len(labels)
    pairs = np.divmod(np.unique(words.windows[window, place] * n + words.text[window]), n)
    base, owner = labels.mean(), np.repeat(np.arange(len(words.n_grams)), words.n_grams)
    texts = np.bincount(pairs[0], minlength=len(words.n_grams))
    toxic = np.bincount(pairs[0], weights=labels[pairs[1]], minlength=len(words.n_grams))

    def lift(buckets: np.ndarray, of: np.ndarray) -> np.ndarray:
        held, bad = (np.bincount(buckets, weights=n[of], minlength=BUCKETS) for n in (texts, toxic))
        return np.log((bad + DOUBT * base) / ((held + DOUBT) * base)).astype(np.float32)

    return {"word": lift(words.buckets, np.arange(len(texts))), "gram": lift(words.grams, owner)}


def _vectors(share: Weights, words: Words) -> np.ndarray:
    """Each distinct word's input: its own share, and the mean and highest of its character sequences'."""
    if not len(words.buckets):
        return np.zeros((0, INPUT), np.float32)
    grams, start = share["gram"][words.grams], np.cumsum(words.n_grams) - words.n_grams
    return np.stack([share["word"][words.buckets], np.add.reduceat(grams, start) / words.n_grams,
                     np.maximum.reduceat(grams, start)], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read_direction(inputs: np.ndarray, filled: np.ndarray, recurrent: np.ndarray, keep: list | None) -> np.ndarray:
    """States by place for windows of gate inputs (place, window, 3 x HIDDEN), read in the order given."""
    state = np.zeros((inputs.shape[1], HIDDEN), np.float32)
    states = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
    for t, gates in enumerate(inputs):
        own = state @ recurrent
        update_reset = _sigmoid(gates[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        update, reset = update_reset[:, :HIDDEN] * filled[t], update_reset[:, HIDDEN:]
        new = np.tanh(gates[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        if keep is not None:
            keep.append((state, update_reset[:, :HIDDEN], reset, new, own[:, 2 * HIDDEN:]))
        state = state + update * (new - state)
        states[t] = state
    return states


def _forward(weights: Weights, gates: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """The logit of every window. ``gates``: the gate inputs of each distinct word for both directions, then zeros."""
    inputs, filled = gates[windows.T], (windows.T >= 0).astype(np.float32)[:, :, None]
    steps = {"forth": [], "back": []} if keep is not None else {"forth": None, "back": None}
    forth = _read_direction(inputs[:, :, :3 * HIDDEN], filled, weights["forth"], steps["forth"])
    back = _read_direction(inputs[::-1, :, 3 * HIDDEN:], filled[::-1], weights["back"], steps["back"])[::-1]
    states = np.concatenate([forth, back], axis=2)
    energy = np.where(filled[:, :, 0] > 0, states @ weights["attention"], -30)
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", share, states)
    if keep is not None:
        keep.update(steps, filled=filled, states=states, share=share, pooled=pooled)
    return pooled @ weights["out"] + weights["bias"][0]


def _gates(weights: Weights, vectors: np.ndarray) -> np.ndarray:
    return np.vstack([vectors @ weights["input"] + weights["offset"], np.zeros((1, 6 * HIDDEN), np.float32)])


def window_logits(weights: Weights, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The logit of every window, some windows at a time."""
    gates = _gates(weights, vectors)
    return np.concatenate([_forward(weights, gates, windows[i:i + BLOCK]) for i in range(0, len(windows), BLOCK)])


def _back_direction(kept: list, d_states: np.ndarray, filled: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the gate inputs and of the recurrent weights, in the order in which ``kept`` was read."""
    d_inputs, d_recurrent = np.zeros((*d_states.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(recurrent)
    d_state = np.zeros_like(d_states[0])
    for t in range(len(kept) - 1, -1, -1):
        state, update, reset, new, own = kept[t]
        d_state = d_state + d_states[t]
        d_new = d_state * update * filled[t] * (1 - new * new)
        d_update = d_state * (new - state) * filled[t] * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        d_inputs[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_recurrent += state.T @ d_own
        d_state = d_state * (1 - update * filled[t]) + d_own @ recurrent.T
    return d_inputs, d_recurrent


def gradients(weights: Weights, vectors: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[float, Weights]:
    """Mean log loss of some windows under 0/1 ``labels``, and its gradient by weight."""
    kept: dict = {}
    logits = _forward(weights, _gates(weights, vectors), windows, kept)
    score = _sigmoid(logits)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    d_logit = ((score - labels) / len(windows)).astype(np.float32)
    share, states = kept["share"], kept["states"]
    d_pooled = d_logit[:, None] * weights["out"]
    d_share = np.einsum("bh,tbh->tb", d_pooled, states)
    d_energy = share * (d_share - (share * d_share).sum(axis=0)) * kept["filled"][:, :, 0]
    d_states = share[:, :, None] * d_pooled + d_energy[:, :, None] * weights["attention"]
    forth, d_forth = _back_direction(kept["forth"], d_states[:, :, :HIDDEN], kept["filled"], weights["forth"])
    back, d_back = _back_direction(kept["back"], d_states[::-1, :, HIDDEN:], kept["filled"][::-1], weights["back"])
    d_inputs = np.concatenate([forth, back[::-1]], axis=2).reshape(-1, 6 * HIDDEN)
    given = np.vstack([vectors, np.zeros((1, INPUT), np.float32)])[windows.T.ravel()]
    return loss, {
        "input": given.T @ d_inputs, "offset": d_inputs.sum(axis=0), "forth": d_forth, "back": d_back,
        "attention": np.einsum("tb,tbh->h", d_energy, states), "out": kept["pooled"].T @ d_logit,
        "bias": np.array([d_logit.sum()], np.float32)}


def initial_weights(seed: int = 0) -> Weights:
    """Small random weights."""
    rng = np.random.default_rng(seed)
    shapes = {"input": (INPUT, 6 * HIDDEN), "offset": 6 * HIDDEN, "forth": (HIDDEN, 3 * HIDDEN), "back": (HIDDEN, 3 * HIDDEN),
              "attention": 2 * HIDDEN, "out": 2 * HIDDEN, "bias": 1}
    return {k: (rng.standard_normal(v) * (0 if k in ("offset", "bias") else 0.3)).astype(np.float32) for k, v in shapes.items()}


def train(texts: pa.Array, labels: np.ndarray, steps: int = STEPS, seed: int = 0) -> Weights:
    """Fit the network to texts with 0/1 labels.

    The texts form two halves. Each half's words are described by the labels
    of the other half, as no text to be scored later has a say in its own
    description. A step takes texts of both classes from one half, and
    learns from each one's worst window as the network sees it then. A quarter
    of a step's texts are toxic: as rare as real ones, they would be missed;
    half would condemn too many others.
    """
    weights, rng = initial_weights(seed), np.random.default_rng(seed)
    classes = [rng.permutation(np.flatnonzero(labels == c)) for c in (0, 1)]
    if min(map(len, classes)) < 2:
        # One class alone teaches nothing: every text gets the same low score.
        weights["out"][:], weights["bias"][:] = 0, -3
        return weights | {"word": np.zeros(BUCKETS, np.float32), "gram": np.zeros(BUCKETS, np.float32)}
    halves = [np.concatenate([c[k::2] for c in classes]) for k in (0, 1)]
    read = [read_words(texts.take(pa.array(half))) for half in halves]
    shares = [toxic_share(words, labels[half]) for words, half in zip(read, halves)]
    vectors = [_vectors(shares[1 - k], read[k]) for k in (0, 1)]
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, steps + 1):
        k = step % 2
        own = labels[halves[k]]
        chosen = np.concatenate([rng.choice(np.flatnonzero(own == c), n) for c, n in ((0, 3 * BATCH // 4), (1, BATCH // 4))])
        rows = [np.flatnonzero(read[k].text == t) for t in chosen]
        windows = read[k].windows[np.concatenate(rows)]
        logits = np.split(window_logits(weights, vectors[k], windows), np.cumsum([len(r) for r in rows])[:-1])
        worst = read[k].windows[[r[np.argmax(z)] for r, z in zip(rows, logits)]]
        _, slopes = gradients(weights, vectors[k], worst, own[chosen])
        rate = RATE * (1 - step / (steps + 1))
        for name, slope in slopes.items():
            mean, square = moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            weights[name] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return weights | toxic_share(read_words(texts), labels)


def score_texts(weights: Weights, texts: pa.Array) -> np.ndarray:
    """The toxicity of every text (0 to 1), that of its worst window."""
    words, worst = read_words(texts), np.full(len(texts), -np.inf)
    np.maximum.at(worst, words.text, window_logits(weights, _vectors(weights, words), words.windows))
    return _sigmoid(worst)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never used for training: a third, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def labelled_sample(documents: DataFrame, labels: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """A bounded sample of labelled texts for training, without the held-out ones.

    Labels are drawn by a hash of the id, and their texts taken whole, long
    ones too, until a class has ``SAMPLE_CHARS`` characters. Each class that
    has labelled texts gets two of them at least, whatever their length.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(~held_out(F.col("doc_id")))
    drawn = [known.filter(F.col("toxic") == c).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_PER_CLASS)
             for c in (0, 1)]
    known_texts = documents.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(drawn[0].union(drawn[1])), "doc_id")
    room, taken, chosen = [SAMPLE_CHARS] * 2, [0, 0], []
    for doc_id, toxic, size in known_texts.select("doc_id", "toxic", F.length("text")).orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if taken[toxic] < 2 or size <= room[toxic]:
            room[toxic] -= size
            taken[toxic] += 1
            chosen.append(doc_id)
    few = documents.sparkSession.createDataFrame([(i,) for i in chosen], T.StructType([documents.schema["doc_id"]]))
    table = known_texts.join(F.broadcast(few), "doc_id", "left_semi").orderBy("doc_id").toArrow().combine_chunks()
    texts = table["text"].combine_chunks() if len(table) else pa.array([], pa.string())
    return texts, table["toxic"].to_numpy().astype(np.float32)


def score(documents: DataFrame, weights: Weights) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1), the score of the worst of all windows of ``text``.

    Null texts and texts without words get the score of an empty window. An
    input column ``toxicity`` is replaced. Rows are scored one by one.
    """
    kept = [f for f in documents.schema if f.name.lower() != "toxicity"]
    schema = T.StructType([*kept, T.StructField("toxicity", T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = pa.array(score_texts(weights, part["text"]))
                yield pa.record_batch([*(part[f.name] for f in kept), found], schema.names)

    return documents.mapInArrow(scored, schema)


def without_toxic(documents: DataFrame, weights: Weights, threshold: float = THRESHOLD) -> DataFrame:
    """``documents`` but those whose toxicity reaches ``threshold``."""
    return score(documents, weights).filter(F.col("toxicity") < threshold).select(*documents.columns)


def trained_on(spark: SparkSession, data_dir: str) -> Weights:
    """The network fitted to the labelled documents of a data folder."""
    return train(*labelled_sample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, whether its label was held out, and the resulting prediction."""
    scored = score(read_table(spark, data_dir, "documents").select("doc_id", "text"), trained_on(spark, data_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"))
