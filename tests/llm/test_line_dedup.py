import os

from aerostat.llm import line_dedup
from tests.oracle import assert_same, duck


def test_equals_sql(spark):
    for name in ("odd", "sf0.01"):
        data_dir = f"{os.environ['TEST_DATA_DIR']}/{name}"
        assert_same(line_dedup.repeated_line_report(spark, data_dir), duck(data_dir), line_dedup.REPEATED_LINES_SQL)


def test_odd_rows(spark):
    # Made-up documents: a line in many forms, repeated rows, nulls, blank lines and clashing column names.
    rows = [(i, f"own {i}\n {'MENU' if i % 2 else 'menu'}\t\n\n", 9) for i in range(4)]
    rows += [(4, "menu\nmenu\nÄ", 9), (4, "menu\nmenu\nÄ", 9), (5, None, 9), (None, "menu\r\nx", 9), (6, "menu", 9), (7, "ä", 9), (8, "", 9)]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, N_lines int"), 4)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    want = [(i, f"own {i}\n\n", 4, 1) for i in range(4)]
    want += [(4, "Ä", 3, 2), (4, "Ä", 3, 2), (5, "", 1, 0), (None, "x", 2, 1), (6, "", 1, 1), (7, "ä", 1, 0), (8, "", 1, 0)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_repeated_rows_count_once(spark):
    rows = [(1, "same line")] * 20
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert len(found) == 20 and {r.text for r in found} == {"same line"}
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
