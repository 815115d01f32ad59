import hashlib
import os

import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from aerostat.llm import pieces
from tests.llm.test_toxicity import invented_texts

QUESTION = "How many litres of water does the old mill use before noon?"
SHARED = "The same closing line on every page."


def test_whole_pipeline(spark, tmp_path):
    # Made-up documents: invented swear words, copies, a benchmark question, a line that twelve documents share, and odd rows.
    texts, labels = invented_texts(400, 11)
    documents = dict(enumerate(texts))
    clean = [i for i in documents if not labels[i]]
    sharing, copied, leaking = clean[:12], clean[20:23], clean[30]
    for i in sharing:
        documents[i] += "\n  " + SHARED.upper()
    documents |= {1000 + i: documents[i] for i in copied} | {2000: None, 2001: ""}
    documents[leaking] += " " + QUESTION
    spark.createDataFrame([(i, t, "xx") for i, t in documents.items()], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    kept = set(found)
    toxic = {i for i in range(400) if labels[i]}
    assert leaking not in kept and len(kept & toxic) <= 0.05 * len(toxic)
    assert all(len({i, 1000 + i} & kept) == 1 for i in copied)
    assert len(kept & {2000, 2001}) == 1  # two texts without words are copies
    expected = set(clean) - {leaking, *copied}
    assert len(expected - kept) <= 0.02 * len(expected)

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    for i in kept:
        text = (documents[i] or "").removesuffix("\n  " + SHARED.upper())
        ids = library.encode(text)
        assert list(found[i].ids) == ids and found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_stages_return_the_columns_of_documents(spark, tmp_path):
    # Made-up rows without words, ids or labels: every stage but the last gives back what it got.
    documents = spark.createDataFrame([(1, "one line", 3), (2, None, 4), (3, "another line", None)], "doc_id long, text string, Place int")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, str(tmp_path)).columns == documents.columns, name
        assert stage(spark, documents.filter(F.lit(False)), str(tmp_path)).count() == 0, name
