import hashlib
import random

import numpy as np

from aerostat.llm.repeats import find_runs, run_digest, with_runs


def slow_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(min_length, 2 * period):
                found.setdefault((start, end + period - start), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def random_words(rng: random.Random) -> list[int]:
    """Made-up words of a small vocabulary, half of the time with a phrase repeated to the end."""
    words = [rng.randint(1, rng.choice([1, 2, 3, 5, 12])) for _ in range(rng.randrange(60))]
    if words and rng.random() < 0.5:
        at = rng.randrange(len(words))
        period = rng.randint(1, len(words) - at)
        words = [words[i] if i < at else words[at + (i - at) % period] for i in range(len(words))]
    return words


def test_runs_against_every_period():
    rng = random.Random(1)
    for _ in range(2000):
        words, least = random_words(rng), rng.choice([2, 6, 12, 12, 12, 20, 30])
        assert [tuple(r) for r in find_runs(np.array([*words, 0]), least).tolist()] == slow_runs(words, least)


def test_long_texts_of_few_words():
    assert find_runs(np.array([1] * 200_000 + [0])).tolist() == [[0, 200_000, 1]]
    assert find_runs(np.array([1, 2, 3] * 50_000 + [0])).tolist() == [[0, 150_000, 3]]


def expected(doc_id: int | None, text: str | None) -> tuple:
    words = (text or "").encode().split()
    runs = slow_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()),
            digest(b" ".join(w for i, w in enumerate(words) if i not in gone)))


def test_digest_of_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"wörd{w}" for w in random_words(rng))) for i in range(300)]
    rows += [(None, "la " * 30), (7, "la " * 30), (7, "la " * 30), (1000, None), (1001, ""), (1002, " \n\t "), (1003, "a b c " * 12),
             (1004, "a b " * 6 + "c d e f " * 3), (1005, "x" * 100_000), (1006, "a\x0bb\x0c" * 9), (1007, "a\x1cb " * 12 + "a\x1cb")]
    found = run_digest(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string").repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == sorted((expected(*r) for r in rows), key=str)


def test_other_columns_and_no_rows(spark):
    rows = spark.createDataFrame([(1, "go on " * 8, "x", 5)], "doc_id int, text string, Runs string, extra int")
    found = with_runs(rows)
    assert found.columns == ["doc_id", "text", "extra", "runs", "collapsed"]
    assert found.first()["runs"][0].asDict() == {"start": 0, "length": 16, "period": 2} and found.first()["collapsed"] == "go on"
    assert with_runs(rows.limit(0)).count() == 0
