"""Clean texts line by line, then reject documents that lose too much.

Lines fail for their punctuation, for being navigation, or for boilerplate
phrases. What a document loses to these rules decides whether it stays, next
to basic checks on its length and repetition.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.common import SPACE, text_or_empty, words
from aerostat.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_LOST_PERCENT = 30
# A line of this many words has some sentence mark, unless it is a list of keywords.
UNMARKED_WORDS = 25

WORD = "[^\\x20\\x09-\\x0D]+"
SYMBOL = "[#*$%&|<>]"
# Runs of marks behind a word that no sentence needs, such as "now&&&" and "here$$$". Headings, emphasis and operators have none.
MARK_RUN = "[\\p{L}\\p{N}.,][#*$%&|<>=~^_+]{3,}"
SENTENCE_MARK = "[.,;:!?\\u2026\\u3002\\uFF0C\\uFF01\\uFF1F\\u061F\\u0964]"
SEPARATOR = "\\s[|/\\u00BB\\u203A>\\u2022\\u00B7]+(?!\\S)"
MENU = ("(?i)^\\s*(home|menu|search|log ?in|log ?out|sign ?(in|up)|register|contact( us)?|about( us)?|next|previous|"
        "back to top|read more|share( this)?|print|skip to (main )?content)\\s*$")
# Phrases of licences, notices and consent banners, in lower case.
BOILERPLATE = (
    "all rights reserved", "licensed under", "released under the", "terms of use", "terms of service", "terms and conditions",
    "privacy policy", "cookie policy", "uses cookies", "use cookies", "enable javascript", "lorem ipsum", "subscribe to our",
    "copyright (c)", "\u00a9",
)


def fails_punctuation(line: Column) -> Column:
    """Marks in runs on a quarter of the words, or many words without any sentence mark."""
    n_words, runs = F.regexp_count(line, F.lit(WORD)), F.regexp_count(line, F.lit(MARK_RUN))
    return (runs > 0) & (runs * 4 >= n_words) | ~line.rlike(SENTENCE_MARK) & (n_words >= UNMARKED_WORDS)


def is_navigation(line: Column) -> Column:
    """Items set apart by separators, or a menu entry alone on its line."""
    separators = F.regexp_count(line, F.lit(SEPARATOR))
    return (separators > 1) & (separators * 5 >= F.regexp_count(line, F.lit(WORD))) | line.rlike(MENU)


def is_boilerplate(line: Column) -> Column:
    """A line with one of the ``BOILERPLATE`` phrases, in any case."""
    found = lambda lowered: reduce(or_, (lowered.contains(phrase) for phrase in BOILERPLATE))
    return F.exists(F.array(F.lower(line)), found)  # the one-element array keeps Spark from lower-casing for every phrase


def fails_rules(line: Column) -> Column:
    """Whether a line fails any of the three rules."""
    return fails_punctuation(line) | is_navigation(line) | is_boilerplate(line)


def window_hashes(words_: Column) -> Column:
    """A hash for every three words in a row."""
    return F.when(F.size(words_) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words_) - 3),
        lambda i: F.xxhash64(F.get(words_, i), F.get(words_, i + 1), F.get(words_, i + 2))))


def in_order(windows: Column) -> Column:
    """The windows and their places, with equal windows side by side; null if no window repeats."""
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(placed))


def repeated_places(ordered: Column) -> Column:
    """Where the windows stand that equal another one."""
    same = lambda window, i: window["hash"] == F.get(ordered, i)["hash"]
    return F.transform(F.filter(ordered, lambda w, i: same(w, i + 1) | same(w, i - 1)), lambda w: w["at"])


def clean_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with ``text`` reduced to the lines that pass the rules, and what the checks found.

    Adds ``n_words``, ``word_chars`` (characters of words), ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words
    in three-word windows that occur twice or more), ``lost_chars`` (characters
    of words on failed lines), ``base_failed`` and ``kept``; input columns of
    these names are replaced. All but ``text`` describe the text as it was.
    A document is kept unless it is short or repetitive (``base_failed``), or
    loses more than ``MAX_LOST_PERCENT`` of its characters. A null text counts
    as empty, so it is not kept. Rows are judged one by one: repeated rows
    come back as they are, and an empty table gives an empty table.
    """
    text = text_or_empty(F.col("document.text"))
    split = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document")).select(
        "document", words(text).alias("words"), F.split(text, "\n", -1).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("symbols"))
    judged = split.select(
        "document", "symbols", F.size("words").alias("size"), F.length(F.array_join("words", "")).alias("chars"),
        window_hashes(F.col("words")).alias("windows"),
        F.transform("lines", lambda line: F.struct(
            line.alias("text"), line.rlike(WORD).alias("full"), fails_rules(line).alias("failed"))).alias("lines"))
    ordered = judged.withColumn("windows", in_order(F.col("windows")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        repeated_places(F.col("windows")), lambda at: F.array(at, at + 1, at + 2)))))
    full = F.transform(F.filter("lines", lambda line: line["full"]), lambda line: line["text"])
    texts = lambda failed: F.transform(F.filter("lines", lambda line: line["failed"] == failed), lambda line: line["text"])
    counted = ordered.select(
        "document", F.col("size").alias("n_words"), F.col("chars").alias("word_chars"), F.col("symbols").alias("n_symbols"),
        (F.size(full) - F.size(F.array_distinct(full))).alias("n_dup_lines"),
        F.when(F.col("windows").isNull(), 0).otherwise(covered).alias("n_repeat_words"),
        F.length(F.regexp_replace(F.array_join(texts(True), ""), SPACE + "+", "")).alias("lost_chars"),
        F.array_join(texts(False), "\n").alias("text"))
    numbers = counted.columns[1:-1]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    lost_too_much = 100 * F.col("lost_chars") > MAX_LOST_PERCENT * F.col("word_chars")
    added = {*numbers, "base_failed", "kept"}
    original = [F.col("text") if c == "text" else F.col("document")[c].alias(c)
                for c in documents.columns if c.lower() not in added]
    return counted.select(*original, *(F.col(c).cast("long").alias(c) for c in numbers),
                          base_failed.alias("base_failed"), (~base_failed & ~lost_too_much).alias("kept"))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, and whether it is kept."""
    return clean_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars")
