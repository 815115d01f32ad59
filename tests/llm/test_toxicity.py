import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from aerostat.llm import toxicity


def invented_texts(n: int, seed: int) -> tuple[list[str], np.ndarray]:
    """Made-up texts of random syllables; the bad ones hold invented swear words, or any word that starts with "grumb"."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(["ta", "ri", "mo", "ne", "ku", "sol", "ver"], k=rng.randrange(1, 4)))
    texts, labels = [], np.zeros(n, np.float32)
    for i in range(n):
        words = [word() for _ in range(rng.randrange(5, 400))]
        if rng.random() < 0.25:
            labels[i] = 1
            for _ in range(2 + len(words) // 40):
                words.insert(rng.randrange(len(words)), rng.choice(["zarkit", "blorfus", "grumb" + word()]))
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def weights():
    texts, labels = invented_texts(600, 1)
    return toxicity.train(pa.array(texts), labels, steps=120)


def test_held_out_accuracy(weights):
    texts, labels = invented_texts(400, 2)
    found = toxicity.score_texts(weights, pa.array(texts)) >= toxicity.THRESHOLD
    assert (found == (labels == 1)).mean() > 0.95


def test_gradients_equal_differences():
    texts, labels = invented_texts(8, 3)
    words = toxicity.read_words(pa.array(texts))
    vectors = toxicity._vectors(toxicity.toxic_share(words, labels), words).astype(np.float64)
    start = {k: v.astype(np.float64) for k, v in toxicity.initial_weights().items()}
    windows, target = words.windows[:6], np.array([1, 0, 1, 0, 1, 0])
    _, slopes = toxicity.gradients(start, vectors, windows, target)
    for name, slope in slopes.items():
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        loss = []
        for step in (1e-4, -1e-4):
            moved = {k: v.copy() for k, v in start.items()}
            moved[name][at] += step
            loss.append(toxicity.gradients(moved, vectors, windows, target)[0])
        assert (loss[0] - loss[1]) / 2e-4 == pytest.approx(slope[at], rel=0.01, abs=1e-6)


def test_windows_cover_all_words():
    texts = [None, "", " \n ", "One", " ".join(f"w{i}" for i in range(1000)), "x " * toxicity.WINDOW]
    words = toxicity.read_words(pa.array(texts))
    per_text = [words.windows[words.text == i] for i in range(len(texts))]
    assert [len({*w.ravel().tolist()} - {-1}) for w in per_text] == [0, 0, 0, 1, 1000, 1]
    assert [len(w) for w in per_text] == [1, 1, 1, 1, 11, 1]
    long = per_text[4]
    assert (long[0][toxicity.STRIDE:] == long[1][:toxicity.WINDOW - toxicity.STRIDE]).all()


def test_worst_window_counts_wherever_it_stands(weights):
    plain = " ".join(["tari", "mone", "kusol"] * 900)
    bad = plain + " zarkit blorfus grumbta zarkit " + plain
    clean, toxic = toxicity.score_texts(weights, pa.array([plain, bad]))
    assert clean < toxicity.THRESHOLD <= toxic


def test_score_keeps_rows_and_columns(spark, weights):
    rows = [(1, "zarkit blorfus zarkit grumbmo", "x"), (2, None, None), (2, None, None), (None, "tari mone", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, Toxicity string")
    found = toxicity.score(documents, weights)
    assert found.columns == ["doc_id", "text", "toxicity"] and found.count() == 4
    assert found.filter("toxicity IS NULL OR toxicity NOT BETWEEN 0 AND 1").count() == 0
    assert toxicity.score(documents.limit(0), weights).count() == 0


def test_long_texts_are_learnt_from(spark, monkeypatch):
    # Made-up labelled texts, all of them long.
    texts, labels = invented_texts(60, 5)
    rows = [(i, t * 30) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, (100, None)], "doc_id long, text string")
    known = spark.createDataFrame([*[(i, int(c)) for i, c in enumerate(labels)], (100, 1), (200, 1)], "doc_id long, toxic int")
    sample, classes = toxicity.labelled_sample(documents, known)
    used = {i for i in range(60) if zlib.crc32(str(i).encode()) % 3 != 1}
    assert sorted(sample.to_pylist()) == sorted(t for i, t in rows if i in used) and set(classes) == {0, 1}
    monkeypatch.setattr(toxicity, "SAMPLE_CHARS", 10)
    assert sorted(toxicity.labelled_sample(documents, known)[1].tolist()) == [0, 0, 1, 1]


def test_report_never_learns_held_out_labels(spark, tmp_path):
    # Made-up texts. Turning the held-out labels round must change nothing.
    texts, labels = invented_texts(90, 6)
    reports = []
    for name in ("as-given", "turned"):
        known = [(i, 1 - int(c) if name == "turned" and zlib.crc32(str(i).encode()) % 3 == 1 else int(c)) for i, c in enumerate(labels)]
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(known, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
        reports.append(sorted(map(tuple, toxicity.toxicity_report(spark, f"{tmp_path}/{name}").collect())))
    assert reports[0] == reports[1] and len(reports[0]) == 90
    assert all(held == (zlib.crc32(str(i).encode()) % 3 == 1) and predicted == (score >= 0.7) for i, held, score, predicted in reports[0])


def test_one_class_gives_low_scores():
    weights = toxicity.train(pa.array(["a b", "c"]), np.zeros(2, np.float32))
    assert (toxicity.score_texts(weights, pa.array(["a", None])) < toxicity.THRESHOLD).all()
