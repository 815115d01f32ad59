"""Remove passages that an earlier document already holds, byte by byte.

Every string of ``MIN_BYTES`` bytes is filed under its smallest hashed
sequence of ``ANCHOR`` bytes, so equal strings meet wherever they stand.
Neighbouring strings under one anchor travel as one piece of text, once.
Anchors found at a single place are left out, equal pieces are merged, and
suffix arrays over the rest tell which strings a smaller document id has too.
Anchors at very many places take a longer way, on which no group has them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostat.llm.common import sized_for_join, slices, text_or_empty, written
from aerostat.llm.suffix_groups import suffix_array
from aerostat.sources.tables import read_table

MIN_BYTES, ANCHOR = 50, 24
# Bytes of a string beside its anchor, and how many of them stand before it at least in the left half of a piece.
FREE = MIN_BYTES - ANCHOR
HALF = FREE // 2
SLICE_BYTES = 2 << 20
# Strings whose anchors are found at once; their places take 16 bits.
BLOCK = 1 << 15
# The filter that finds shared anchors again has a bit for each four bytes of text, within these bounds. Once it is full,
# more pieces are compared, with the same result. That of frequent anchors has one bit for 2 ** COARSER of these.
MIN_FILTER_BITS, MAX_FILTER_BITS, COARSER = 28, 30, 4
# Text whose anchors are counted in one group.
COUNTED_BYTES = 32 << 20
# Anchors at more places are frequent. Of these, distinct pieces compared by one suffix array, on average; anchors with more
# are handled string by string.
PIECES_PER_GROUP = 500
# Distinct pieces of one anchor whose strings a task looks up at once, in some 150 MB. Those of anchors with more are spread.
PIECES_PER_TASK = 50_000


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of strings with one anchor: first and last start, the anchor's hash and place, and the text's number.

    ``ends``: where each text ends in ``data``.
    """
    found = []
    for start in range(0, len(data) - MIN_BYTES + 1, BLOCK):  # blocks stay in the processor's cache
        part = data[start:start + BLOCK + MIN_BYTES - 1]
        eight = np.ndarray(len(part) - 7, "<u8", part, 0, (1,)) * np.uint64(0x9E3779B97F4A7C15)
        eight ^= eight >> np.uint64(32)
        keys = eight[:-16] * np.uint64(0xBF58476D1CE4E5B9) + eight[8:-8]
        keys ^= keys >> np.uint64(29)
        keys *= np.uint64(0x94D049BB133111EB)
        keys += eight[16:]
        keys ^= keys >> np.uint64(32)
        keys *= np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
        # The place in the low bits makes the first one of equals the lowest.
        lowest, width = keys & ~np.uint64(0xFFFF) | np.arange(len(keys), dtype=np.uint64), 1
        while width < FREE + 1:
            step = min(width, FREE + 1 - width)
            lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
        last = np.r_[np.flatnonzero(lowest[1:] != lowest[:-1]), len(lowest) - 1]
        at = (lowest[last] & np.uint64(0xFFFF)).astype(np.int64)
        found.append((last + start, keys[at], at + start))
    last, anchor, middle = (np.concatenate(c) for c in zip(*found))
    whole = np.r_[middle[1:] != middle[:-1], True]  # a stretch may go on in the next block
    last, anchor, middle = last[whole], anchor[whole], middle[whole]
    first = np.r_[0, last[:-1] + 1]
    # Stretches are shorter than the gap between the strings of two texts, so each has strings of one text at most.
    starts = np.r_[0, ends[:-1]]
    long = np.flatnonzero(ends - starts >= MIN_BYTES)
    final = ends[long] - MIN_BYTES
    near = np.searchsorted(final, first)
    inside = near < len(long)
    last, anchor, middle, first, near = last[inside], anchor[inside], middle[inside], first[inside], near[inside]
    first, last = np.maximum(first, starts[long[near]]), np.minimum(last, final[near])
    held = first <= last
    return first[held], last[held], anchor[held], middle[held], long[near[held]]


def _flat(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each text ends."""
    texts = part["text"].to_pylist()
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


class Anchors(NamedTuple):
    """Filters, by the low ``bits`` bits of an anchor: anchors found twice or more, and the frequent ones among them."""

    bits: int
    shared: np.ndarray
    frequent: np.ndarray
    pieces: int  # places of the shared anchors that are not frequent

    def chosen(self, anchor: np.ndarray, frequent: bool) -> np.ndarray:
        place = (anchor & np.uint64((1 << self.bits) - 1)).astype(np.int64)
        shared = np.flatnonzero((self.shared[place >> 3] >> (place & 7)) & 1)
        place = place[shared] >> COARSER
        return shared[(self.frequent[place >> 3] >> (place & 7)) & 1 == frequent]


def _shared_anchors(texts: DataFrame) -> Anchors:
    """Counts all anchors, which travel as packed numbers of five bytes."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_FILTER_BITS, max(MIN_FILTER_BITS, size.bit_length() - 2))
    bucket_bits = min(16, max(5, (size // COUNTED_BYTES).bit_length()))
    shift = bits - bucket_bits
    low, many = np.uint64((1 << 40) - 1), PIECES_PER_GROUP

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, ends = _flat(part)
                if len(data) < MIN_BYTES:
                    continue
                found = _anchors(data, ends)[2] & low
                bucket = ((found & np.uint64((1 << bits) - 1)) >> np.uint64(shift)).astype(np.uint16)
                order = np.argsort(bucket, kind="stable")
                cuts = np.r_[0, np.cumsum(np.bincount(bucket, minlength=1 << bucket_bits))]
                raw = found[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
                filled = np.flatnonzero(cuts[1:] > cuts[:-1])
                packed = [raw[5 * a:5 * b] for a, b in zip(cuts[filled].tolist(), cuts[filled + 1].tolist())]
                yield pa.record_batch([pa.array(filled), pa.array(packed, pa.binary())], ["bucket", "anchors"])

    def counted(group: pa.Table) -> pa.Table:
        packed = np.frombuffer(b"".join(group["anchors"].to_pylist()), np.uint8).reshape(-1, 5)
        anchors = np.zeros((len(packed), 8), np.uint8)
        anchors[:, :5] = packed
        anchors = np.sort(anchors.view("<u8").ravel())
        begin = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        times = np.diff(np.r_[begin, len(anchors)])
        place = (anchors[begin] & np.uint64((1 << shift) - 1)).astype(np.int64)
        shared, frequent = np.zeros(1 << shift, np.uint8), np.zeros(1 << (shift - COARSER), np.uint8)
        shared[place[times > 1]] = 1
        frequent[place[times > many] >> COARSER] = 1
        filters = [pa.array([np.packbits(f, bitorder="little").tobytes()], pa.binary()) for f in (shared, frequent)]
        return pa.table([group["bucket"][:1], *filters, pa.array([times[(times > 1) & (times <= many)].sum()], pa.int64())],
                        ["bucket", "shared", "frequent", "pieces"])

    parts = texts.mapInArrow(listed, "bucket long, anchors binary").groupBy("bucket").applyInArrow(
        counted, "bucket long, shared binary, frequent binary, pieces long").toArrow()
    shared = np.zeros((1 << bucket_bits, 1 << (shift - 3)), np.uint8)
    frequent = np.zeros((1 << bucket_bits, 1 << (shift - COARSER - 3)), np.uint8)
    for bucket, one, other in zip(*(parts[c].to_pylist() for c in ("bucket", "shared", "frequent"))):
        shared[bucket], frequent[bucket] = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    return Anchors(bits, shared.ravel(), frequent.ravel(), sum(parts["pieces"].to_pylist()))


def _settled(df: DataFrame, name: str) -> DataFrame:
    """``written``, after which Spark deletes the shuffle files of the write at once: the table replaces them."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return written(df, name)
    finally:
        conf.set(setting, before)


def _pieces(texts: DataFrame, anchors: Anchors, frequent: bool) -> DataFrame:
    """``doc_id, text_hash, at, anchor, piece``: where the pieces with a shared anchor, frequent or not, start, and their bytes.

    A piece is a byte that tells how many bytes stand before its anchor, then
    these, then those behind it. The anchor itself is left out.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                data, ends = _flat(part)
                if len(data) < MIN_BYTES:
                    continue
                found = _anchors(data, ends)
                chosen = anchors.chosen(found[2], frequent)
                first, last, anchor, middle, row = (c[chosen] for c in found)
                raw = data.tobytes()
                before = [bytes((n,)) for n in range(FREE + 1)]
                pieces = [before[m - a] + raw[a:m] + raw[m + ANCHOR:b]
                          for a, m, b in zip(first.tolist(), middle.tolist(), (last + MIN_BYTES).tolist())]
                yield pa.record_batch(
                    [part["doc_id"].take(pa.array(row)), part["text_hash"].take(pa.array(row)),
                     pa.array(first - np.r_[0, ends][row]), pa.array(anchor.view(np.int64)), pa.array(pieces, pa.binary())],
                    ["doc_id", "text_hash", "at", "anchor", "piece"])

    return texts.mapInArrow(cut, "doc_id long, text_hash long, at long, anchor long, piece binary")


def first_holders(pieces: list[tuple[list[int], int]], holders: list[int]) -> list[list[int]]:
    """For each string in each piece, the smallest holder of a piece that has it. Pieces are symbols above 1 and the length of a string."""
    text, widths, owner = [], [], []
    for n, (symbols, width) in enumerate(pieces):
        text += symbols
        text.append(1)
        strings = len(symbols) - width + 1
        widths += [width] * strings + [0] * width
        owner += [n] * (len(symbols) + 1)
    text.append(0)
    widths.append(0)
    raw = np.array(text, np.uint32).tobytes()
    lowest, run, before = {}, [], None
    for suffix in suffix_array(text):
        if not widths[suffix]:
            continue
        here = raw[4 * suffix:4 * (suffix + widths[suffix])]
        if here != before:
            low = min((holders[owner[s]] for s in run), default=None)
            lowest.update(dict.fromkeys(run, low))
            run, before = [], here
        run.append(suffix)
    lowest.update(dict.fromkeys(run, min((holders[owner[s]] for s in run), default=None)))
    found, start = [], 0
    for symbols, width in pieces:
        found.append([lowest[s] for s in range(start, start + len(symbols) - width + 1)])
        start += len(symbols) + 1
    return found


def _halves(piece: bytes) -> Iterator[tuple[int, bytes, bytes, bytes, int]]:
    """The strings of a piece in two halves, each with the bytes that all its strings have beside the anchor.

    Yields the first string, these shared bytes, those before and behind them,
    and the length of a string that has one symbol for anchor and shared bytes.
    """
    middle, text = piece[0], piece[1:]
    strings = len(text) - FREE + 1
    if middle >= HALF:
        last = min(strings - 1, middle - HALF)
        yield 0, b"<" + text[middle - HALF:middle], text[:middle - HALF], text[middle:last + FREE], FREE - HALF + 1
    first = max(0, middle - HALF + 1)
    if first < strings:
        behind = middle + FREE - HALF + 1
        yield first, b">" + text[middle:behind], text[first:middle], text[behind:], HALF


def _compared(anchors: list[int], pieces: list[bytes], holders: list[int]) -> list[tuple[int, int, int, int]]:
    """Stretches of strings in distinct pieces: the piece's number, first and last string, and the smallest holder of a piece with them."""
    rows = []
    # Equal strings have equal bytes around their anchor too, so only halves that agree in these are compared.
    alike: dict[tuple[int, bytes], dict[tuple[bytes, bytes], list[tuple[int, int, int]]]] = {}
    for i, anchor in enumerate(anchors):
        for first, shared, before, behind, width in _halves(pieces[i]):
            alike.setdefault((anchor, shared), {}).setdefault((before, behind), []).append((i, first, width))
    compared, lowest, members = [], [], []
    for symbol, halves in enumerate(alike.values(), 258):
        for (before, behind), held in halves.items():
            low, width = min(holders[i] for i, _, _ in held), held[0][2]
            if len(halves) == 1:
                strings = len(before) + len(behind) + 2 - width
                rows += [(i, first, first + strings - 1, low) for i, first, _ in held]
            else:
                compared.append(([b + 2 for b in before] + [symbol] + [b + 2 for b in behind], width))
                lowest.append(low)
                members.append(held)
    for held, found in zip(members, first_holders(compared, lowest)):
        start = 0
        for at in range(1, len(found) + 1):
            if at == len(found) or found[at] != found[start]:
                rows += [(i, first + start, first + at - 1, found[start]) for i, first, _ in held]
                start = at
    return rows


def _earlier(group: pa.Table) -> pa.Table:
    """``doc_id, text_hash, start, end``: where strings stand that a smaller document in the group has too."""
    doc, text, at, anchor = (group[c].to_numpy() for c in ("doc_id", "text_hash", "at", "anchor"))
    piece = group["piece"].combine_chunks().dictionary_encode()
    piece = piece.combine_chunks() if isinstance(piece, pa.ChunkedArray) else piece
    code = piece.indices.to_numpy()
    order = np.lexsort((doc, code, anchor))
    doc, text, at, anchor, code = doc[order], text[order], at[order], anchor[order], code[order]
    new = np.r_[True, anchor[1:] != anchor[:-1]]
    begin = np.flatnonzero(new | np.r_[True, code[1:] != code[:-1]])  # of each distinct piece; its smallest document comes first
    times = np.diff(np.r_[begin, len(doc)])
    under = np.cumsum(new[begin]) - 1
    several = np.bincount(under)[under] > 1
    # A piece alone under its anchor shares its strings with its own copies only.
    alone = np.flatnonzero(~several & (times > 1))
    size = pc.binary_length(piece.dictionary).to_numpy()[code[begin[alone]]]
    found = [np.stack([alone, np.zeros_like(alone), size - 1 - FREE, doc[begin[alone]]])]
    several = np.flatnonzero(several)
    if len(several):
        first = begin[several]
        rows = np.array(_compared(anchor[first].tolist(), piece.dictionary.take(pa.array(code[first])).to_pylist(), doc[first].tolist()), np.int64).T
        found.append(np.concatenate([several[rows[:1]], rows[1:]]))
    which, first, last, holder = np.concatenate(found, axis=1)
    copies = times[which]
    row = np.repeat(np.arange(len(which)), copies)
    place = np.arange(len(row)) + np.repeat(begin[which] - np.cumsum(copies) + copies, copies)
    later = holder[row] < doc[place]
    row, place = row[later], place[later]
    return pa.table([doc[place], text[place], at[place] + first[row], at[place] + last[row] + MIN_BYTES], ["doc_id", "text_hash", "start", "end"])


def _string_by_string(group: pa.Table) -> pa.Table:
    """``_judged`` for the pieces of one anchor: each string is looked up among all, in fixed-size arrays."""
    group = group.take(np.argsort(-group["holder"].to_numpy(), kind="stable")).combine_chunks()
    piece = pa.concat_arrays(group["piece"].chunks)
    hashes, holder = group["piece_hash"].to_numpy(), group["holder"].to_numpy()
    begin, data = np.frombuffer(piece.buffers()[1], np.int32)[:len(piece) + 1].astype(np.int64), np.frombuffer(piece.buffers()[2], np.uint8)
    strings = np.diff(begin) - FREE
    row = np.repeat(np.arange(len(piece)), strings)
    at = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    keys = np.empty((len(row), FREE + 1), np.uint8)
    keys[:, :FREE] = np.lib.stride_tricks.sliding_window_view(data, FREE)[begin[row] + 1 + at]
    keys[:, FREE] = data[begin[row]] - at  # bytes before the anchor
    code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(FREE + 1), len(row), [None, pa.py_buffer(keys)]).dictionary_encode().indices.to_numpy()
    lowest = np.zeros(code.max() + 1, np.int64)
    lowest[code] = holder[row]  # the smallest holder comes last and stays
    low = lowest[code]
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (low[1:] != low[:-1])])
    last = np.r_[first[1:], len(row)] - 1
    return pa.table([hashes[row[first]], at[first], at[last], low[first]], ["piece_hash", "first", "last", "holder"])


def _judged(pieces: DataFrame) -> DataFrame:
    """``piece_hash, first, last, holder``: stretches of strings in a distinct piece, and the smallest document with them."""
    distinct = _settled(pieces.groupBy("anchor", "piece").agg(F.min("doc_id").alias("holder")), "distinct-pieces")
    groups = max(1, distinct.count() // PIECES_PER_GROUP)
    kind = T.StructType([T.StructField(n, T.LongType()) for n in ("piece_hash", "first", "last", "holder")])

    def judge(group: pa.Table) -> pa.Table:
        hashes = group["piece_hash"].to_pylist()
        rows = _compared(*(group[c].to_pylist() for c in ("anchor", "piece", "holder")))
        return pa.table([pa.array(c, pa.int64()) for c in zip(*((hashes[i], *row) for i, *row in rows))], kind.names)

    hashed = distinct.withColumn("piece_hash", F.xxhash64("anchor", "piece")).withColumn("group", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    # A passage in many documents has other text around it in each, so a single anchor can have a piece of every document.
    crowded = _settled(hashed.groupBy("anchor").count().filter(F.col("count") > PIECES_PER_GROUP), "crowded-anchors")
    some, most = (sized_for_join(crowded.filter(c).select("anchor"), row_bytes=16) for c in (
        F.col("count") <= PIECES_PER_TASK, F.col("count") > PIECES_PER_TASK))
    crowded = sized_for_join(crowded.select("anchor"), row_bytes=16)
    together = hashed.join(some, "anchor", "left_semi").groupBy("anchor").applyInArrow(_string_by_string, kind)
    before = F.conv(F.hex(F.substring("piece", 1, 1)), 16, 10).cast("int")
    strings = hashed.join(most, "anchor", "left_semi").select(
        "anchor", "piece_hash", "holder", "piece", before.alias("before"), F.explode(F.sequence(F.lit(0), F.octet_length("piece") - 1 - FREE)).alias("at")).select(
        "anchor", "piece_hash", "holder", F.col("at").cast("long").alias("at"), (F.col("before") - F.col("at")).alias("before"),
        F.substring("piece", F.col("at") + 2, F.lit(FREE)).alias("string"))
    lowest = F.min("holder").over(Window.partitionBy("anchor", "before", "string"))
    single = strings.select("piece_hash", F.col("at").alias("first"), F.col("at").alias("last"), lowest.alias("holder"))
    return hashed.join(crowded, "anchor", "left_anti").groupBy("group").applyInArrow(judge, kind).unionByName(together).unionByName(single)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, spans``: ascending, disjoint byte ranges covered by strings that a smaller ``doc_id`` has too.

    ``text_hash`` tells apart the texts of a repeated id. Documents without an
    id or without repeated passages have no row.
    """
    text = text_or_empty(F.col("text"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"),
                             F.xxhash64(text).alias("text_hash")).filter("doc_id IS NOT NULL")
    anchors = _shared_anchors(texts)
    groups = max(1, anchors.pieces // (32 * PIECES_PER_GROUP))
    found = _pieces(texts, anchors, frequent=False).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInArrow(
        _earlier, "doc_id long, text_hash long, start long, end long")
    # The places of a frequent anchor can be too many for one group, so its pieces are judged once for all their copies.
    frequent = _settled(_pieces(texts, anchors, frequent=True), "frequent-pieces")
    places = frequent.select("doc_id", "text_hash", "at", F.xxhash64("anchor", "piece").alias("piece_hash"))
    # Each place meets one row with all that is known of its piece. They are written first, as Spark spreads the places of a
    # piece over several tasks only in a join of plain tables.
    verdicts = _settled(_judged(frequent).groupBy("piece_hash").agg(
        F.min("holder").alias("lowest"), F.collect_list(F.struct("first", "last", "holder")).alias("stretches")), "judged-pieces")
    earlier = F.filter("stretches", lambda s: s["holder"] < F.col("doc_id"))
    copies = places.join(verdicts, "piece_hash").filter(F.col("lowest") < F.col("doc_id")).select("doc_id", "text_hash", F.transform(
        earlier, lambda s: F.struct((F.col("at") + s["first"]).alias("start"), (F.col("at") + s["last"] + MIN_BYTES).alias("end"))).alias("spans"))
    spans = found.select("doc_id", "text_hash", F.array(F.struct("start", "end")).alias("spans")).unionByName(copies).groupBy(
        "doc_id", "text_hash").agg(F.array_sort(F.flatten(F.collect_set("spans"))).alias("spans"))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch["spans"]
            start, end = (a.to_numpy() for a in held.flatten().flatten())
            sizes = pc.list_value_length(held).to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            shift = row << 32  # sets each row's places apart
            reached = np.maximum.accumulate(end + shift)
            new = np.flatnonzero(np.r_[True, ((start + shift)[1:] > reached[:-1]) | (row[1:] != row[:-1])])
            final = np.r_[new[1:], len(row)] - 1
            joined = pa.StructArray.from_arrays([pa.array(start[new]), pa.array((reached - shift)[final])], ["start", "end"])
            offsets = np.r_[0, np.cumsum(np.bincount(row[new], minlength=len(sizes)))].astype(np.int32)
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.ListArray.from_arrays(pa.array(offsets), joined)], batch.schema.names)

    return spans.mapInArrow(merged, spans.schema)


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with ``kept``, the bytes of ``text`` left after removing repeated passages, and the removed ``spans``.

    A string of ``MIN_BYTES`` bytes counts as repeated if it also starts in a
    document with a smaller id. ``kept`` is binary, as cuts may part a
    character. A null text counts as empty. ``spans`` is empty where nothing
    was removed. Input columns named ``kept`` or ``spans`` are replaced.
    """
    spans = _settled(repeated_passages(documents), "repeated-passages").withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    rows = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document"))
    text = text_or_empty(F.col("document.text"))
    joined = rows.join(spans, (F.col("document.doc_id") == F.col("found_id")) & (F.xxhash64(text) == F.col("found_hash")), "left")
    none = F.array().cast(spans.schema["spans"].dataType)
    raw = joined.select("document", F.coalesce("spans", none).alias("spans"), text.cast("binary").alias("raw"))

    def between(i: F.Column) -> F.Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get("spans", i - 1)["end"])
        end = F.coalesce(F.get("spans", i)["start"], F.octet_length("raw"))
        return F.hex(F.substring("raw", (start + 1).cast("int"), (end - start).cast("int")))

    stretches = F.transform(F.sequence(F.lit(0), F.size("spans")), between)
    kept = F.when(F.size("spans") == 0, F.col("raw")).otherwise(F.unhex(F.array_join(stretches, "")))
    others = [F.col("document")[c].alias(c) for c in documents.columns if c.lower() not in ("kept", "spans")]
    return raw.select(*others, kept.alias("kept"), "spans")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its bytes, those in repeated passages, the number of such passages, and the SHA-256 of the rest."""
    cleaned = without_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cleaned.select(
        "doc_id", F.octet_length(text_or_empty(F.col("text"))).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
