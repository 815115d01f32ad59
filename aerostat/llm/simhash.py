"""Near-duplicate documents by SimHash: fingerprints within a few bits of each other are linked."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.common import sized_for_join, written
from aerostat.llm.components import component_roots
from aerostat.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints compared at a time in numpy, aimed at for a bucket, and dealt to one task at most.
TILE, BUCKET, PART = 512, 1024, 4096
# Shingles hashed at a time, which bounds the memory that a very long text takes.
BLOCK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text, over its word shingles with repeats.

    A-Z count as a-z. A text of fewer words is one shingle; one without words
    (or null) has the fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):
        block = words[start:min(start + BLOCK, n) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(block[i:] for i in range(min(shingle_words, len(words))))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed 64-bit number) of every document."""
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), shingle_words) for text in batch["text"]), np.uint64, len(batch))
            yield pa.record_batch([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return (documents.select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(hashed, f"doc_id {id_type}, fingerprint long"))


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``roots`` after joining the groups of the positions ``a`` and ``b``; a group's root is its first position."""
    while (apart := roots[a] != roots[b]).any():
        a, b = a[apart], b[apart]
        low, high = np.minimum(roots[a], roots[b]), np.maximum(roots[a], roots[b])
        np.minimum.at(roots, high, low)
        while (further := roots[roots] != roots).any():
            roots[further] = roots[roots[further]]
    return roots


def tile_links(fingerprints: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same fingerprints as all pairs within ``max_bits`` do: one for each that isn't a root.

    The distinct fingerprints are ordered by their number of set bits and cut
    into tiles. Each pair of tiles is compared bit by bit, but for those whose
    numbers of set bits lie more than ``max_bits`` apart.
    """
    order = np.argsort(np.bitwise_count(fingerprints), kind="stable")
    sorted_ = fingerprints[order]
    ones = np.bitwise_count(sorted_).astype(np.int64)
    n = len(sorted_)
    roots = np.arange(n)
    for i in range(0, n, TILE):
        left = sorted_[i:i + TILE]
        for j in range(i, n, TILE):
            if ones[j] - ones[i + len(left) - 1] > max_bits:
                break
            a, b = np.nonzero(np.bitwise_count(left[:, None] ^ sorted_[None, j:j + TILE]) <= max_bits)
            upper = a + i < b + j
            roots = _merge(roots, a[upper] + i, b[upper] + j)
    linked = np.flatnonzero(roots != np.arange(n))
    return sorted_[linked], sorted_[roots[linked]]


def _bands(fingerprint_: Column, max_bits: int, key_bits: int) -> Column:
    """The leading ``key_bits`` of each of ``max_bits + 1`` equal bands; close fingerprints agree in one band at least."""
    width = 64 // (max_bits + 1)
    return F.array(*(F.struct(
        F.lit(band).alias("band"),
        F.shiftrightunsigned(F.shiftleft(fingerprint_, band * width), 64 - key_bits).alias("key") if key_bits
        else F.lit(0).cast("long").alias("key")) for band in range(max_bits + 1)))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``node, other``: links that connect the distinct ``fingerprint`` rows as all pairs within ``max_bits`` do.

    Fingerprints meet in buckets that share the first bits of a band. The
    number of these bits follows the table's size, so buckets stay small. A
    bucket of more than ``PART`` fingerprints is cut into parts, and each pair
    of its parts is a group of its own.
    """
    width = 64 // (max_bits + 1)
    key_bits = min(width, max(0, (distinct.count() // BUCKET).bit_length()))
    banded = distinct.select("fingerprint", F.explode(_bands(F.col("fingerprint"), max_bits, key_bits)).alias("b"))
    banded = banded.select("fingerprint", "b.band", "b.key")
    large = written(banded.groupBy("band", "key").count().filter(F.col("count") > PART)
                    .select("band", "key", F.ceil(F.col("count") / PART).cast("int").alias("parts")), "large-buckets")
    parts = F.coalesce(F.col("parts"), F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = (banded.join(sized_for_join(large, row_bytes=32), ["band", "key"], "left")
             .select("fingerprint", "band", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("with"))
             .select("fingerprint", "band", "key", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high")))

    def linked(group: pd.DataFrame) -> pd.DataFrame:
        node, other = tile_links(group["fingerprint"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame({"node": node.view(np.int64), "other": other.view(np.int64)})

    return dealt.groupBy("band", "key", "low", "high").applyInPandas(linked, "node long, other long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that a document reaches over
    links, its own included. Texts without words share the fingerprint zero
    and are linked like others. Null ids never name a group that has another
    id. Repeated rows come back as often as they occur.
    """
    hashed = written(with_fingerprint(documents, shingle_words), "fingerprints")
    distinct = written(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = component_roots(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each group of near duplicates, that with the smallest id.

    Rows without an id stay, and so do all rows that repeat the id that stays.
    """
    groups = near_duplicate_groups(documents)
    copies = written(groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct(), "near-duplicates")
    return documents.join(sized_for_join(copies, row_bytes=16), "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash (16 hexadecimal digits) and its group of near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
