"""Encode texts to SentencePiece ids and back, with numpy over whole batches of words.

Byte-pair merges never cross from a letter to a following blank, so a text is
the sequence of its words, each with the blanks before it. Every distinct word
of a batch is encoded once. All words are merged together, in rounds over flat
symbol arrays.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostat.llm.common import slices
from aerostat.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
NEVER = np.iinfo(np.int32).max
# Text (or four times the ids) handled at a time, to bound a task's memory; a longer text is handled alone.
SLICE_BYTES = 2 << 20


@dataclass
class PieceTable:
    """A byte-pair model as arrays. Symbols are the pieces by id, then the characters without a piece."""

    text: list[bytes]  # what each id decodes to
    byte_ids: np.ndarray  # the id of each byte value
    symbol_of: np.ndarray  # by code point: its piece, or the first free symbol plus the code point
    n_pieces: int
    pairs: np.ndarray  # left symbol << 32 | right symbol, ascending
    merged: np.ndarray  # the piece that each pair makes
    rank: np.ndarray  # by piece: place in the order of merges; equal scores share a rank
    by_pair: dict[int, int]  # ``pairs`` and ``merged`` for single lookups

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece and its rank for each pair of symbols; rank ``NEVER`` where they don't merge."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        piece = self.merged[at]
        return piece, np.where(self.pairs[at] == key, self.rank[piece], NEVER)


def load_pieces(model_file: str) -> PieceTable:
    """Read a SentencePiece model: byte-pair type, byte fallback, texts taken as they are but for a blank in front."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    if model.normalize(" a  é ") != f"{BLANK}{BLANK}a{BLANK}{BLANK}é{BLANK}":
        raise ValueError(f"{model_file} changes texts before encoding them, which is not supported")
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(n)]
    ids = {name: i for i, name in enumerate(names) if not special[i]}
    if any(BLANK in name.lstrip(BLANK) or name.startswith(BLANK * 2) and name.strip(BLANK) for name in ids):
        raise ValueError(f"{model_file} has pieces of several words, which is not supported")
    symbol_of = np.arange(n, n + 0x110000, dtype=np.int32)
    for name, i in ids.items():
        if len(name) == 1:
            symbol_of[ord(name)] = i
    symbol_of[ord(" ")] = symbol_of[ord(BLANK)]
    symbol = lambda part: int(symbol_of[ord(part)]) if len(part) == 1 else ids.get(part)
    pairs = {}
    for name, i in ids.items():
        for cut in range(1, len(name)):
            left, right = symbol(name[:cut]), symbol(name[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = i
    keys = np.array(sorted(pairs), np.int64)
    _, rank = np.unique([-model.get_score(i) for i in range(n)], return_inverse=True)
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    text = [b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
            else name.replace(BLANK, " ").encode() for i, name in enumerate(names)]
    for value, i in enumerate(byte_ids):
        text[i] = bytes([value])
    return PieceTable(text, byte_ids, symbol_of, n, keys, np.array([pairs[k] for k in keys.tolist()], np.int32),
                      rank.astype(np.int32), pairs)


def _merge_in_order(table: PieceTable, symbols: list[int]) -> list[int]:
    """One word's symbols after all merges, made one at a time: best rank first, then leftmost."""
    merged, n = table.by_pair, len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting: list[tuple[int, int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < n and (piece := merged.get(symbols[i] << 32 | symbols[j])) is not None:
            heapq.heappush(waiting, (int(table.rank[piece]), i, j, symbols[i], symbols[j]))

    for i in range(n - 1):
        offer(i, i + 1)
    while waiting:
        _, i, j, left, right = heapq.heappop(waiting)
        if symbols[i] != left or symbols[j] != right or after[i] != j:
            continue
        symbols[i], symbols[j] = merged[left << 32 | right], -1
        after[i] = after[j]
        if after[j] < n:
            before[after[j]] = i
        offer(before[i], i)
        offer(i, after[i])
    return [s for s in symbols if s >= 0]


def merge_words(table: PieceTable, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge the symbols of many words (of at least one symbol each); returns the symbols left and their number by word.

    A round finds each word's lowest pair rank and merges all its pairs of
    that rank from the left. This equals one merge at a time, unless a merge
    makes a new pair of the same or a lower rank: such words are done over,
    one merge at a time.
    """
    start = np.cumsum(lengths) - lengths
    word = np.repeat(np.arange(len(lengths)), lengths)
    current = symbols.copy()
    redo = np.zeros(len(lengths), bool)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    piece, rank = np.zeros(len(current), np.int32), np.full(len(current), NEVER, np.int32)
    near = np.flatnonzero(word[1:] == word[:-1])
    piece[near], rank[near] = table.lookup(current[near], current[near + 1])
    while len(current):
        first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        size = np.diff(np.r_[first, len(current)])
        lowest = np.minimum.reduceat(rank, first)
        best = np.repeat(lowest, size)
        merging = (rank == best) & (rank != NEVER)
        # Of pairs that overlap in a row, every other one merges.
        run = np.flatnonzero(merging & ~np.r_[False, merging[:-1]])
        at = np.flatnonzero(merging)
        at = at[(at - run[np.searchsorted(run, at, "right") - 1]) % 2 == 0]
        current[at] = piece[at]
        keep = np.ones(len(current), bool)
        keep[at + 1] = False
        finished = np.repeat(lowest == NEVER, size)
        if finished.any():
            done.append((word[finished], current[finished]))
            keep &= ~finished
        changed = np.zeros(len(current), bool)
        changed[at] = True
        current, word, piece, rank, best, changed = (x[keep] for x in (current, word, piece, rank, best, changed))
        fresh = np.flatnonzero(changed | np.r_[changed[1:], False])
        rank[fresh] = NEVER
        fresh = fresh[fresh + 1 < len(word)]
        fresh = fresh[word[fresh] == word[fresh + 1]]
        piece[fresh], rank[fresh] = table.lookup(current[fresh], current[fresh + 1])
        early = fresh[rank[fresh] <= best[fresh]]
        if len(early):
            redo[word[early]] = True
            keep = ~redo[word]
            current, word, piece, rank = (x[keep] for x in (current, word, piece, rank))
    for i in np.flatnonzero(redo):
        left = _merge_in_order(table, symbols[start[i]:start[i] + lengths[i]].tolist())
        done.append((np.full(len(left), i), np.array(left, np.int32)))
    words, found = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64), np.zeros(0, np.int32))
    return found[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(lengths))


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all stretches ``starts[i] : starts[i] + lengths[i]``, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def _as_ids(table: PieceTable, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids for symbols, where a character without a piece becomes its UTF-8 bytes."""
    foreign = np.flatnonzero(symbols >= table.n_pieces)
    if not len(foreign):
        return symbols, counts
    codes, at = np.unique(symbols[foreign] - table.n_pieces, return_inverse=True)
    spelled = [table.byte_ids[np.frombuffer(chr(c).encode(), np.uint8)] for c in codes]
    sizes = np.array([len(s) for s in spelled])
    length = np.ones(len(symbols), np.int64)
    length[foreign] = sizes[at]
    start = np.arange(len(symbols))
    start[foreign] = len(symbols) + (np.cumsum(sizes) - sizes)[at]
    word_of = np.repeat(np.arange(len(counts)), counts)
    ids = np.concatenate([symbols, *spelled])[_spread(start, length)]
    return ids, np.bincount(word_of, weights=length, minlength=len(counts)).astype(np.int64)


def encode_texts(table: PieceTable, texts: pa.Array) -> pa.Array:
    """The ids of every text, as a list array; null and empty texts have none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.replace_substring(texts, BLANK, " ")
    front, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(front, texts, none))
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if ends[-1] == ends[0]:
        return pa.ListArray.from_arrays(pa.array(np.zeros(len(texts) + 1, np.int32)), pa.array([], pa.int32()))
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    blank = data == ord(" ")
    opens = blank & ~np.r_[False, blank[:-1]]
    opens[ends[:-1][np.diff(ends) > 0]] = True
    starts = np.flatnonzero(opens)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.r_[starts, len(data)].astype(np.int64)),
                                             pa.py_buffer(data)).dictionary_encode()
    distinct = words.dictionary.to_pylist()
    characters = np.frombuffer("".join(distinct).encode("utf-32-le"), np.uint32)
    symbols, counts = merge_words(table, table.symbol_of[characters], np.fromiter(map(len, distinct), np.int64, len(distinct)))
    ids, counts = _as_ids(table, symbols, counts)
    code = words.indices.to_numpy()
    ids = ids[_spread((np.cumsum(counts) - counts)[code], counts[code])]
    before = np.r_[0, np.cumsum(counts[code])]
    offsets = before[np.searchsorted(starts, ends)]
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids, pa.int32()))


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


def decode_ids(table: PieceTable, ids: pa.Array) -> pa.Array:
    """The text of every list of ids; null and empty lists give the empty text. Broken UTF-8 becomes U+FFFD by byte."""
    codecs.register_error("replace-each-byte", _each_byte)
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = pc.list_flatten(ids).to_numpy()
    length = np.fromiter(map(len, table.text), np.int64, len(table.text))
    data = np.frombuffer(b"".join(table.text), np.uint8)[_spread((np.cumsum(length) - length)[flat], length[flat])]
    before = np.r_[0, np.cumsum(length[flat])]
    ends = before[np.r_[0, np.cumsum(sizes)]]
    raw = data.tobytes()
    # The blank put in front of the text goes; a blank spelled as a byte is the text's own.
    first = np.zeros(len(sizes), np.int64)
    filled = np.flatnonzero(sizes)
    opening = flat[(np.cumsum(sizes) - sizes)[filled]]
    blanks = np.fromiter((t.startswith(b" ") for t in table.text), bool, len(table.text))
    blanks[table.byte_ids[ord(" ")]] = False
    first[filled] = blanks[opening]
    return pa.array([raw[a + skip:b].decode("utf-8", "replace-each-byte")
                     for a, b, skip in zip(ends[:-1].tolist(), ends[1:].tolist(), first.tolist())], pa.string())


def _converted(documents: DataFrame, *steps: tuple[str, str, T.DataType, Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``documents`` with a column for each step (source, target, type, function), in one pass over slices of the batches."""
    targets = {target.lower() for _, target, _, _ in steps}
    kept = [f for f in documents.schema if f.name.lower() not in targets]
    schema = T.StructType([*kept, *(T.StructField(target, kind) for _, target, kind, _ in steps)])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, steps[0][0], SLICE_BYTES):
                columns = {name: part[name] for name in batch.schema.names}
                for source, target, _, convert in steps:
                    columns[target] = convert(columns[source])
                yield pa.record_batch([columns[name] for name in schema.names], schema.names)

    return documents.mapInArrow(convert_batches, schema)


def _encoding(table: PieceTable) -> tuple:
    return "text", "ids", T.ArrayType(T.IntegerType()), lambda texts: encode_texts(table, texts)


def _decoding(table: PieceTable) -> tuple:
    return "ids", "decoded", T.StringType(), lambda ids: decode_ids(table, ids)


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """``documents`` with ``ids``, the SentencePiece ids of ``text`` without begin and end; none for a null text."""
    return _converted(documents, _encoding(load_pieces(model_file)))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` stand for; empty for null."""
    return _converted(encoded, _decoding(load_pieces(model_file)))


def encoding_digest(documents: DataFrame, model_file: str, keep_ids: bool = False) -> DataFrame:
    """Per document the number of ids and SHA-256 digests of the ids and of the decoded text; on demand also the ids."""
    table = load_pieces(model_file)
    coded = _converted(documents.select("doc_id", "text"), _encoding(table), _decoding(table))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), *(["ids"] if keep_ids else []))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``encoding_digest`` of every document, with the model in the folder that ``TOKENIZER_DIR`` names."""
    return encoding_digest(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
