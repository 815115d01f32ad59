import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from aerostat.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def table():
    return pieces.load_pieces(MODEL)


def odd_texts() -> list[str | None]:
    """Made-up texts: blanks in every place, bytes without a piece, long runs, mixed scripts and random letters."""
    rng = random.Random(7)
    texts = [None, "", " ", "  ", "a", " a", "a ", "  a  b  ", "\n", "\t x\n\n y", "\x00", "<s> </s> <unk> <0x0A>",
             "▁", "a▁b ▁▁c", "naïve café é ﬁ x", "日本語 text 🙂🙂 🏳️‍🌈", "x" * 5000, " " * 3001 + "end",
             "=" * 777 + "a" * 1234, "12345 6 7,890.12", "the " * 500]
    letters = ["a", "e", "h", "t", "n", "i", "o", "r", "s", " ", " ", "  ", "\n", "é", "ß", "1", "-", ".", "▁", "語", "🙂"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(3000)]
    texts += ["".join(rng.choices("aehtnr", k=rng.randrange(60))) for _ in range(3000)]
    return texts


def test_equals_library(table, library):
    texts = odd_texts()
    found = pieces.encode_texts(table, pa.array(texts))
    want = [library.encode(t or "") for t in texts]
    assert found.to_pylist() == want
    assert pieces.decode_ids(table, found).to_pylist() == [library.decode(ids) for ids in want]


def test_decodes_any_ids(table, library):
    rng = random.Random(3)
    lists = [[rng.randrange(3, 600 if rng.random() < 0.7 else 32000) for _ in range(rng.randrange(12))] for _ in range(3000)]
    lists += [[1, 5000, 2], [1, 2], [259, 260], [35, 300]]
    assert pieces.decode_ids(table, pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [library.decode(x) for x in lists]


def test_columns_and_empty_tables(spark, library):
    rows = [(1, "a b", "x"), (2, None, None), (2, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    coded = pieces.decode(pieces.encode(documents, MODEL), MODEL)
    assert coded.columns == ["doc_id", "text", "ids", "decoded"]
    assert sorted(map(tuple, coded.select("doc_id", "ids", "decoded").collect())) == [
        (1, library.encode("a b"), "a b"), (2, [], ""), (2, [], "")]
    assert pieces.encoding_digest(documents.limit(0), MODEL).count() == 0
