import hashlib
import random

import numpy as np

from aerostat.llm import passage_dedup
from aerostat.llm.suffix_groups import suffix_array


def test_suffix_array():
    rng = random.Random(0)
    for _ in range(2000):
        text = [rng.randrange(1, rng.choice([2, 3, 5, 30])) for _ in range(rng.randrange(40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array([1] * 5000 + [0])[0] == 5000
    assert suffix_array([]) == []


def slow(rows: list[tuple[int, str | None]]) -> list[tuple]:
    """Every string of 50 bytes looked up in all documents with a smaller id."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    found = []
    for i, text in texts:
        if i is None:
            found.append((i, len(text), 0, 0, hashlib.sha256(text).hexdigest()))
            continue
        earlier = [t for j, t in texts if j is not None and j < i]
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if any(text[at:at + 50] in t for t in earlier):
                gone[at:at + 50] = b"\1" * 50
        spans = sum(1 for at in range(len(text)) if gone[at] and not (at and gone[at - 1]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        found.append((i, len(text), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(found, key=str)


def made_up_rows() -> list[tuple[int | None, str | None]]:
    """Random texts that share passages of 40 to 200 characters, whole copies, long runs of one letter and odd rows."""
    rng = random.Random(8)
    passages = ["".join(rng.choices("abcdeé ", k=rng.randrange(40, 200))) for _ in range(12)]
    rows = []
    for i in rng.sample(range(1000), 50):
        parts = [rng.choice(passages)[rng.randrange(20):] if rng.random() < 0.5 else "".join(rng.choices("xyzü \n", k=rng.randrange(90)))
                 for _ in range(rng.randrange(8))]
        rows.append((i, "".join(parts)))
    return rows + [(2000, rows[3][1]), (2001, rows[3][1]), (2002, "a" * 300), (2003, "a" * 700), (2004, None), (2005, ""), (2006, "b" * 49),
                   (2007, "b" * 50), (2008, "b" * 50), (None, rows[3][1]), (2002, "a" * 300), (2003, "c" * 60)]


def test_against_lookup(spark, tmp_path):
    rows = made_up_rows()
    for n in (1, 5):
        path = f"{tmp_path}/{n}"
        spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string").repartition(n).write.parquet(
            f"{path}/documents.parquet")
        assert sorted(map(tuple, passage_dedup.repeated_passage_report(spark, path).collect()), key=str) == slow(rows)


def test_passage_in_many_documents(spark, tmp_path, monkeypatch):
    # A made-up passage between other letters in each document. No suffix array may take in pieces of most documents.
    rng, compare = random.Random(3), passage_dedup.first_holders
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = letters(90)
    rows = [(i, letters(40) + passage + letters(40)) for i in range(120)]

    def bounded(pieces: list[bytes], holders: list[int]) -> list[list[int]]:
        assert len(pieces) < len(rows) // 2
        return compare(pieces, holders)

    monkeypatch.setattr(passage_dedup, "PIECES_PER_GROUP", 20)
    monkeypatch.setattr(passage_dedup, "first_holders", bounded)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, passage_dedup.repeated_passage_report(spark, str(tmp_path)).collect()), key=str) == slow(rows)


def test_crowded_anchors_need_few_rows(spark, tmp_path, monkeypatch):
    # The same kind of made-up passage: a piece's strings with one answer are one row, and both ways to look them up agree.
    rng, judged, counts = random.Random(4), passage_dedup._judged, []
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    passage = letters(90)
    rows = [(i, letters(40) + passage + letters(40)) for i in range(60)]

    def counting(pieces):
        found = judged(pieces)
        counts.append(found.count() / found.select("piece_hash").distinct().count())
        return found

    monkeypatch.setattr(passage_dedup, "PIECES_PER_GROUP", 20)
    monkeypatch.setattr(passage_dedup, "_judged", counting)
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for most in (passage_dedup.PIECES_PER_TASK, 30):
        monkeypatch.setattr(passage_dedup, "PIECES_PER_TASK", most)
        assert sorted(map(tuple, passage_dedup.repeated_passage_report(spark, str(tmp_path)).collect()), key=str) == slow(rows)
    assert counts[0] < 0.75 * counts[1]


def test_only_frequent_anchors_are_judged_apart(spark, monkeypatch):
    # Made-up passages in a few documents: their pieces are compared where they meet, without a table of distinct pieces.
    judged, counts = passage_dedup._judged, []

    def counting(pieces):
        counts.append(pieces.count())
        return judged(pieces)

    monkeypatch.setattr(passage_dedup, "_judged", counting)
    documents = spark.createDataFrame([(i, f"{i} " * 20 + "a passage that three documents have in common, word for word, to its end") for i in range(3)],
                                      "doc_id long, text string")
    assert [len(r.spans) for r in passage_dedup.without_repeated_passages(documents).orderBy("doc_id").collect()] == [0, 1, 1]
    assert counts == [0]


def test_anchors_across_blocks(monkeypatch):
    rng = random.Random(5)
    texts = [bytes(rng.choices(b"abcdefgh", k=rng.choice([0, 10, 49, 50, 51, 90, 700]))) for _ in range(60)]
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    whole = passage_dedup._anchors(data, ends)
    first, last, _, middle, text = whole
    starts = [(int(t), int(at)) for a, b, t in zip(first, last, text) for at in range(a, b + 1)]
    assert starts == [(i, ends[i] - len(t) + at) for i, t in enumerate(texts) for at in range(len(t) - 49)]
    assert (first + 26 >= middle).all() and (last <= middle).all()
    monkeypatch.setattr(passage_dedup, "BLOCK", 100)
    assert all((a == b).all() for a, b in zip(whole, passage_dedup._anchors(data, ends)))


def test_no_documents(spark):
    assert passage_dedup.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
