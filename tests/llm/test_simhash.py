import random
from collections import defaultdict

import numpy as np
import xxhash

from aerostat.llm import simhash
from aerostat.llm.components import component_roots


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(nodes, linked) -> dict:
    """The smallest node reachable from each node, by brute force over all pairs."""
    root = {n: n for n in nodes}
    for a in nodes:
        for b in nodes:
            if linked(a, b) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return root


def near_fingerprints(n: int) -> list[int]:
    """Made-up fingerprints in chains and clusters, so that many lie within a few bits."""
    rng = random.Random(5)
    found = [0, (1 << 64) - 1]
    while len(found) < n:
        found.append(rng.choice(found) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4)))
                     if rng.random() < 0.7 else rng.getrandbits(64))
    return sorted(set(found))


def test_fingerprints():
    rng = random.Random(1)
    texts = [None, "", " \n", "One", "one two", "A B C", "É b c d"] + [
        " ".join(rng.choices(["the", "The", "ÉT", "x y", "b"], k=rng.randrange(1, 90))) for _ in range(60)]
    assert [simhash.fingerprint(None if t is None else t.encode()) for t in texts] == list(map(slow_fingerprint, texts))


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(map(str, range(1000)))
    monkeypatch.setattr(simhash, "BLOCK", 64)
    assert simhash.fingerprint(text.encode()) == slow_fingerprint(text)


def test_tiles_link_what_all_pairs_link(monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 32)
    values = near_fingerprints(400)
    links = set(zip(*(x.tolist() for x in simhash.tile_links(np.array(values, np.uint64)))))
    assert len(links) < len(values)
    want = groups_of(values, lambda a, b: (a ^ b).bit_count() <= 2)
    assert groups_of(values, lambda a, b: (a, b) in links or (b, a) in links) == want


def test_links_over_buckets_and_parts(spark, monkeypatch):
    for name, size in (("BUCKET", 16), ("PART", 20), ("TILE", 8)):
        monkeypatch.setattr(simhash, name, size)
    signed = np.array(near_fingerprints(500), np.uint64).view(np.int64).tolist()
    distinct = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    roots = {r.node: r.root for r in component_roots(simhash.fingerprint_links(distinct)).collect()}
    want = groups_of(signed, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert {v: roots.get(v, v) for v in signed} == want


def test_components_of_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(200, 100), (100, 200), (5, 5), (300, 301), (301, 302), (302, 300)]
    roots = component_roots(spark.createDataFrame(edges, "node long, other long"))
    found = dict(map(tuple, roots.collect()))
    assert found == {**{i: 0 for i in range(1, 61)}, 200: 100, 301: 300, 302: 300}
    assert component_roots(spark.createDataFrame([], "node long, other long")).count() == 0


def test_documents(spark):
    # Made-up texts: copies, a text without words, a null text, a repeated row and a document without an id.
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long), (3, long.upper()), (9, long + " tail"), (7, ""), (8, None), (2, "other words here"), (2, "other words here"),
            (None, long)]
    groups = simhash.near_duplicate_groups(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, root int"))
    bits = {r: slow_fingerprint(r[1]) for r in rows}
    want = defaultdict(list)
    for a in rows:
        want[a[0]].append(min(b[0] for b in rows if b[0] is not None and (bits[a] ^ bits[b]).bit_count() <= 2))
    got = defaultdict(list)
    for r in groups.collect():
        got[r.doc_id].append(r.component_id)
    assert got == want
    assert simhash.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
