"""Find benchmark questions in documents, also those asked again with other numbers, names or units.

Texts become templates: numbers, names and units give way to typed
placeholders. Documents and benchmark items meet on hashes of windows, as
written and as templates. A copy may fill in any numbers and units, as equal
ones in a question often mean different things, but one name of the item
stands for one name of the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.common import sized_for_join, text_or_empty, words, written
from aerostat.sources.tables import read_table

WINDOW_WORDS = 5
MIN_SHARE = 0.8
# Items shorter than a window are looked for as a whole, if they have at least this many words.
PHRASE_WORDS = 3

# The end of a word inside a sentence, with a capitalised word to follow. \x01 marks that word until other marks are gone.
BEFORE_NAME = "[^\\s.!?:]\\s(?=\\p{Lu})"
# Other capitalised words open a sentence or a quotation and may be names or not. \x02 marks them.
BEFORE_OPENER = "(?<!\\S)[^\\p{L}\\p{N}\\s\\x01]*(?=\\p{Lu})"
NAME, OPENER = "\\x01\\S*", "\\x02\\S*"
# Blanks beside the plain ones, such as the non-breaking space between a number and its unit.
OTHER_BLANK = "[\\p{Z}\\u0085&&[^ ]]"
OTHER_MARKS = "[^\\p{L}\\p{N}\\p{M}\\s\\x01\\x02]+"
NUMBER = "\\p{N}+"
DIGIT_WORD = "one|two|three|four|five|six|seven|eight|nine"
NUMBER_WORD = (f"(?<!\\S)[\\x01\\x02]?(?:(?:twenty|thirty|forty|fifty|sixty|seventy|eighty|ninety)(?:{DIGIT_WORD})?|{DIGIT_WORD}|zero|ten|eleven|"
               "twelve|thirteen|fourteen|fifteen|sixteen|seventeen|eighteen|nineteen|hundred|thousand|million|billion)(?!\\S)")
UNIT = ("#n\\s(mm|cm|m|km|inch|inches|ft|feet|yards?|miles?|metres?|meters?|kilometres?|kilometers?|mg|g|kg|tons?|tonnes?|oz|"
        "lbs?|grams?|kilograms?|ml|l|litres?|liters?|gallons?|ms|s|seconds?|min|minutes?|h|hours?|days?|weeks?|months?|"
        "years?|percent|degrees?|cents?|dollars?|euros?|pounds?|usd|eur|gbp|kmh|mph|w|kw|kwh|v|hz)(?!\\S)")


def _plain(text: Column) -> Column:
    """Lower-case words without punctuation, where \\x01 opens a name and \\x02 another capitalised word."""
    only_ascii = F.octet_length(text) == F.length(text)
    text = F.when(only_ascii, text).otherwise(F.regexp_replace(text, OTHER_BLANK, " "))
    marked = F.regexp_replace(F.regexp_replace(text, BEFORE_NAME, "$0\u0001"), BEFORE_OPENER, "$0\u0002")
    return F.lower(F.regexp_replace(marked, OTHER_MARKS, ""))


def _template(plain: Column) -> Column:
    """``_plain`` text with the placeholders #p (name), #n (number) and #u (unit); it has the same number of words.

    Capitalised words that may be names keep their \\x02.
    """
    numbers = F.regexp_replace(F.regexp_replace(F.regexp_replace(plain, NUMBER_WORD, "#n"), NAME, "#p"), NUMBER, "#n")
    return F.regexp_replace(numbers, UNIT, "#n #u")


def template_windows(texts: DataFrame, key: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``key, at, window, said, names, literal`` for each of a window's three hashes, some of which may be equal.

    The hashes are those of the window's words, of its template, and of the
    template in which words that open a sentence count as names too. ``at`` is
    the window's place and ``said`` its words; ``names`` has null for words
    that can be no names, and ``literal`` tells whether the last template still
    holds a word. A text shorter than a window has none.
    """
    plain = texts.select(key, _plain(text_or_empty(F.col("text"))).alias("plain"))
    typed = plain.select(key, "plain", _template(F.col("plain")).alias("typed"))
    split = typed.select(key, words(F.translate("plain", "\u0001\u0002", "")).alias("said"), words(F.translate("typed", "\u0002", "")).alias("inner"),
                         words(F.regexp_replace("typed", OPENER, "#p")).alias("template"))
    last = F.size("template") - window_words
    places = F.when(last >= 0, F.sequence(F.lit(0), last))
    part = lambda column: F.slice(column, F.col("at") + 1, F.lit(window_words))
    # A row for each form of a text first: one short hash expression then serves all three.
    forms = split.select(key, "said", "template", F.explode(F.array("said", "inner", "template")).alias("form"))
    windows = forms.select(key, "said", "template", "form", F.explode(places).alias("at"))
    found = windows.withColumn("window", F.xxhash64(*(F.get("form", F.col("at") + k) for k in range(window_words))))
    return found.select(key, "at", "window", part("said").alias("said"), part("template").alias("template")).select(
        key, "at", "window", "said", F.transform("template", lambda word, k: F.when(word == "#p", F.get("said", k))).alias("names"),
        F.exists("template", lambda word: ~word.contains("#")).alias("literal"))


def _prevailing(pairs: Column) -> Column:
    """For each name of the item, the word that stands for it at most places; of equally frequent ones, the first."""
    def entry(name: Column) -> Column:
        own = F.filter(pairs, lambda x: x["item"] == name)
        votes = F.transform(own, lambda x: F.struct(
            F.size(F.filter(own, lambda y: y["document"] == x["document"])).alias("n"), (-x["place"]).alias("first"), x["document"].alias("document")))
        return F.struct(name.alias("key"), F.array_max(votes)["document"].alias("value"))

    return F.map_from_entries(F.transform(F.array_distinct(F.transform(pairs, lambda x: x["item"])), entry))


def _phrases(documents: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame | None:
    """``doc_id, item_id`` where a document holds all words of an item shorter than a window; None without such items."""
    said = lambda texts, key: texts.select(key, words(F.translate(_plain(text_or_empty(F.col("text"))), "\u0001\u0002", "")).alias("said"))
    short = written(said(benchmark, "item_id").filter(F.size("said").between(PHRASE_WORDS, window_words - 1)).select(
        "item_id", F.size("said").alias("size"), F.array_join("said", " ").alias("phrase")), "short-items")
    sizes = sorted(row[0] for row in short.select("size").distinct().collect())
    if not sizes:
        return None
    held = said(documents, "doc_id").select("doc_id", "said", F.explode(F.array(*map(F.lit, sizes))).alias("size"))
    last = F.size("said") - F.col("size")
    windows = held.select("doc_id", "size", F.explode(F.when(last >= 0, F.transform(
        F.sequence(F.lit(0), last), lambda at: F.array_join(F.slice("said", at + 1, F.col("size")), " ")))).alias("phrase"))
    return windows.join(sized_for_join(short, row_bytes=80), ["size", "phrase"]).select("doc_id", "item_id").distinct()


def find_leaks(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
               min_share: float = MIN_SHARE) -> DataFrame:
    """``doc_id, item_id, share, reworded`` of every document that holds a benchmark item.

    ``share`` is the part of the item's windows found in the document, at least
    ``min_share``; ``reworded`` tells whether some are found only with other
    numbers, names or units. Windows with the item's own words always count.
    Others count unless they contradict what mostly stands for a name, or no
    window beside them has more than placeholders. Windows that stand at the
    same distance in both texts are judged together, so two copies with other
    values don't contradict each other. An item shorter than a window must
    be there with all its words as they are; one or two words ask no question,
    so such items match nothing. Rows without an id or text match nothing
    either. Rows that repeat an id count as one text.
    """
    benchmark = benchmark.select("item_id", "text").filter("item_id IS NOT NULL").dropDuplicates(["item_id"])
    phrases = _phrases(documents.filter("doc_id IS NOT NULL"), benchmark, window_words)
    items = written(template_windows(benchmark, "item_id", window_words).dropDuplicates(["item_id", "at", "window"]).withColumnRenamed("said", "asked"), "benchmark-windows")
    own = template_windows(documents.select("doc_id", "text").filter("doc_id IS NOT NULL"), "doc_id", window_words)
    # Only the hashes go to every executor; the few windows that they let through then meet the items.
    known = sized_for_join(written(items.select("window").distinct(), "window-hashes"), row_bytes=16)
    met = own.select("doc_id", F.col("at").alias("doc_at"), "window", "said").join(known, "window", "left_semi").join(items, "window")
    pairs = F.filter(F.transform("names", lambda name, k: F.struct(
        (F.col("at") + k).alias("place"), name.alias("item"), F.get("said", k).alias("document"))), lambda x: x["item"].isNotNull())
    aligned = met.select("doc_id", "item_id", (F.col("doc_at") - F.col("at")).alias("distance"), "literal", F.struct(
        "at", (F.col("said") == F.col("asked")).alias("verbatim"), pairs.alias("pairs")).alias("met"))
    stretches = aligned.groupBy("doc_id", "item_id", "distance").agg(F.collect_set("met").alias("met"), F.max("literal").alias("literal"))
    named = stretches.withColumn("pairs", F.array_distinct(F.flatten("met.pairs"))).withColumn("prevailing", _prevailing(F.col("pairs")))
    fits = lambda x: F.forall(x["pairs"], lambda pair: F.col("prevailing")[pair["item"]] == pair["document"])
    places = lambda rule: F.transform(F.filter("met", rule), lambda x: x["at"])
    distinct = lambda column: F.size(F.array_distinct(F.flatten(F.collect_set(column))))
    found = named.select("doc_id", "item_id", places(lambda x: x["verbatim"]).alias("verbatim"),
                         places(lambda x: x["verbatim"] | (F.col("literal") & fits(x))).alias("places"))
    counted = found.groupBy("doc_id", "item_id").agg(distinct("places").alias("n_found"), distinct("verbatim").alias("n_verbatim"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("at").alias("n_windows"))
    leaks = (counted.join(sizes, "item_id").withColumn("share", F.col("n_found") / F.col("n_windows")).filter(F.col("share") >= min_share)
             .select("doc_id", "item_id", "share", (F.col("n_found") > F.col("n_verbatim")).alias("reworded")))
    return leaks if phrases is None else leaks.unionByName(phrases.select("*", F.lit(1.0).alias("share"), F.lit(False).alias("reworded")))


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` but those that hold a benchmark item; rows without an id stay."""
    leaks = written(find_leaks(documents, benchmark).select("doc_id").distinct(), "leaking-documents")
    return documents.join(sized_for_join(leaks, row_bytes=16), "doc_id", "left_anti").select(*documents.columns)


def benchmark_leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with each benchmark item that it holds, verbatim or with other values."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
