import os
import re
from collections import Counter

from aerostat.llm import line_rules

WORD = r"[^\x20\x09-\x0D]+"


def slow_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(WORD, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_and_labels(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{data_dir}/labels.parquet").collect()}
    found = line_rules.line_quality_report(spark, data_dir).collect()
    assert len(found) == len(documents)
    for r in found:
        assert tuple(r)[1:6] == slow_counts(documents[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.base_failed or r.doc_id not in quality or r.kept == (quality[r.doc_id] == 1)


def test_ordinary_lines_stay(spark):
    # Made-up lines with headings, emphasis, dialogue and code, then a very long one.
    lines = ["## Introduction", "### More", "**Note**", "C++ is fast.", "He said what?!", "if a && b:", "x ** 2 == y", "Stop!!!", "- a point",
             "| a | b", "word, " * 200_000 + "end."]
    found = line_rules.clean_lines(spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")).first()
    assert found.text.split("\n") == lines


def test_lines_and_odd_rows(spark):
    # Made-up texts with one failing line for each rule, then nulls, blanks and repeated rows.
    good = "A plain sentence, as people write them."
    bad = ["Home | News | About", "Log in", "© 2020 by us", "We use cookies to serve you.", "buy&&& now*** here$$$", " ".join(["word"] * 30)]
    rows = [(1, "\n".join([good, *bad, good]), True), (2, None, True), (3, " \n\t", True), (3, " \n\t", True), (None, good, True)]
    found = line_rules.clean_lines(spark.createDataFrame(rows, "doc_id long, text string, Kept boolean"))
    assert found.columns.count("kept") == 1 and "Kept" not in found.columns
    result = sorted(((r.doc_id, r.text, r.n_words, r.n_dup_lines, r.kept) for r in found.collect()), key=str)
    assert result == sorted([(1, f"{good}\n{good}", result[0][2], 1, False), (2, "", 0, 0, False), (3, " \n\t", 0, 0, False),
                             (3, " \n\t", 0, 0, False), (None, good, 7, 0, False)], key=str)
    assert line_rules.clean_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
