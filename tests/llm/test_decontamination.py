import os
from collections import Counter

from aerostat.llm import decontamination

QUESTION = "Alice has 12 apples and Bob has 15 apples. How many apples do Alice and Bob have in total after 3 days?"


def leaks(spark, rows: list, items: list) -> dict:
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string, at int"),
                                       spark.createDataFrame(items, "item_id long, text string, at int"))
    return {(r.doc_id, r.item_id): r.reworded for r in found.collect()}


def test_reworded_questions(spark):
    # Made-up questions: copied, with other values, with contradicting values, and in part.
    asked = lambda a, b, c, d: (f"Intro words. {a} has 7 apples and {b} has 9 apples. How many apples do {c} and {d} "
                                "have in total after 4 days? More words follow.")
    rows = [(1, "Some text. " + QUESTION.lower().replace("alice", "Alice").replace("bob", "Bob"), 0), (2, "So, Carol said: " + QUESTION, 0),
            (3, asked("Then Carol", "Dave", "Carol", "Dave"), 0), (4, asked("Then Carol", "Dave", "Erin", "Frank"), 0),
            (5, "How many apples do Alice and Bob have?", 0), (6, None, 0), (6, None, 0), (None, QUESTION, 0), (7, "", 0)]
    items = [(1, "Here " + QUESTION, 0), (1, "Here " + QUESTION, 0), (2, "too short", 0), (3, None, 0), (None, QUESTION, 0)]
    assert leaks(spark, rows, items) == {(1, 1): False, (2, 1): False, (3, 1): True}
    assert leaks(spark, rows, []) == leaks(spark, [], items) == {}


def test_edited_and_coinciding_numbers(spark):
    # Made-up questions. Of two equal numbers one is edited; different numbers become equal; equal ones become different.
    item = ("a baker sells 5 loaves each morning and keeps the rest for guests who arrive late. the shop closes after 5 days "
            "and opens again when the flour from the old mill has come. how many loaves did the baker sell before the shop was closed?")
    short = "a farmer with 12 hens and 15 ducks buys 12 more geese at the market. how many birds are there now?"
    rows = [(1, item.replace("5 days", "6 days"), 0), (2, short.replace("12", "9").replace("15", "9"), 0),
            (3, short.replace("12 more", "4 more"), 0), (4, "1 2 3 4 5 6 7 8 9", 0), (5, "SOME OTHER WORDS IN CAPITALS ARE NO COPY", 0)]
    items = [(1, item, 0), (2, short, 0), (3, "11 12 13 14 15 16 17", 0), (4, "WHICH OF THESE TOWNS IS THE LARGEST", 0)]
    assert leaks(spark, rows, items) == {(1, 1): True, (2, 2): True, (3, 2): True}


def test_names_that_open_sentences_and_number_words(spark):
    # Made-up questions, asked again with other names and numbers; the last one mixes up its names.
    asked = "{} has {} apples. {} has {} apples. How many apples do they have in total after {} days?"
    again = "{0} buys {2} pens. {1} buys {3} pens. {0} gives all pens to {1}. {1} sells them. How many pens has {0} now?"
    rows = [(1, asked.format("Carol", 7, "Dave", 9, 4), 0), (2, asked.format("Carol", "seven", "Dave", "Twenty-one", "four"), 0),
            (3, "Try this: " + again.format("Erin", "Frank", 3, 8), 0), (4, "Carol has no apples. How many days are left?", 0),
            (5, "Carol buys 3 pens. Dave buys 8 pens. Erin gives all pens to Frank. Grace sells them. How many pens has Heidi now?", 0)]
    items = [(1, asked.format("Alice", 12, "Bob", 15, 3), 0), (2, again.format("Alice", "Bob", "five", "twelve"), 0)]
    assert leaks(spark, rows, items) == {(1, 1): True, (2, 1): True, (3, 2): True}


def test_short_items_and_other_blanks(spark):
    # Made-up texts: short questions are found as a whole, and any blank may stand between two words.
    blanks = "\u00a0\u1680\u2000\u2003\u2009\u200a\u2028\u202f\u205f\u3000\u0085"
    long = "a field of 12 km is ploughed by Anna before the rain comes"
    rows = [(1, "Asked: What is photosynthesis? It is", 0), (2, "what is light, and photosynthesis", 0), (3, "why is the sky blue", 0), (4, "yes it is", 0),
            (30, "word " * 300_000 + long, 0)] + [(10 + i, "Well, " + long.replace(" ", blank), 0) for i, blank in enumerate(blanks)]
    items = [(1, "What is photosynthesis?", 0), (2, "Is the sky blue?", 0), (3, "yes", 0), (4, long.replace("12", "15").replace("Anna", "Otto"), 0)]
    assert leaks(spark, rows, items) == {(1, 1): False, (3, 2): False, (30, 4): True, **{(10 + i, 4): True for i in range(len(blanks))}}


def test_finds_what_word_windows_find(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    windows = lambda text: [tuple((text or "").split()[i:i + 5]) for i in range(len((text or "").split()) - 4)]
    read = lambda name: [tuple(r)[:2] for r in spark.read.parquet(f"{data_dir}/{name}.parquet").collect()]
    items = {i: windows(text) for i, text in read("benchmark")}
    want = set()
    for doc_id, text in read("documents"):
        own = set(windows(text))
        want |= {(doc_id, i) for i, w in items.items() if w and sum(x in own for x in w) >= 0.8 * len(w)}
    found = Counter((r.doc_id, r.item_id) for r in decontamination.benchmark_leak_report(spark, data_dir).collect())
    assert set(found) == want and set(found.values()) == {1}


def test_leaking_documents_go(spark):
    documents = spark.createDataFrame([(1, "So " + QUESTION, "x"), (2, "clean", "y"), (None, "none", "z")], "doc_id long, text string, lang string")
    left = decontamination.without_leaks(documents, spark.createDataFrame([(1, "Here " + QUESTION)], "item_id long, text string"))
    assert left.columns == documents.columns and sorted(r.lang for r in left.collect()) == ["y", "z"]
