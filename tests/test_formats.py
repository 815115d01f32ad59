import datetime as dt
import json
from collections import Counter

import pytest

from aerostat.functions.json import usable
from aerostat.plans.formats import fields_of, response_field_changes
from aerostat.sources import tables
from tests.oracle import rows_of, spark_rows


def test_fields_of_a_body():
    body = '{"a": {"b.c": 1, "": null}, "list": [1, 2.0, 1e3, [true], {"x": "7"}, NaN], "a": -0, "empty": [], "o": {}}'
    assert fields_of(body) == {
        ("a", "object"), ("a.b.c", "integer"), ("a.", "null"), ("list", "array"), ("list[]", "integer"), ("list[]", "fraction"),
        ("list[]", "array"), ("list[][]", "boolean"), ("list[]", "object"), ("list[].x", "string"), ("a", "integer"), ("empty", "array"), ("o", "object")}
    assert fields_of("{}") == set()


def walk(value, path=""):
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from walk(inner, f"{path}.{name}" if path else name)
    if isinstance(value, list):
        for inner in value:
            yield from walk(inner, f"{path}[]")
    if path:
        yield path, {dict: "object", list: "array", str: "string", bool: "boolean", int: "integer", float: "fraction", type(None): "null"}[type(value)]


@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_changes_by_day(spark, request, which):
    data_dir, counts = request.getfixturevalue(which), Counter()
    responses = tables.responses(spark, data_dir)
    for endpoint in ("weather", "air"):
        for at, body in responses.filter(usable(f"{endpoint}_status", f"{endpoint}_body")).select("polled_at", f"{endpoint}_body").collect():
            counts.update((at.date(), endpoint, *field) for field in set(walk(json.loads(body))))
    expected = []
    for (day, endpoint, field, kind), bodies in counts.items():
        known = {t for d, e, f, t in counts if (e, f) == (endpoint, field) and d < day}
        expected.append((day, endpoint, field, kind, bodies, None if kind in known else "retyped" if known else "new"))
    assert spark_rows(response_field_changes(spark, data_dir)) == rows_of(expected)


def test_first_day_and_retyped_field(spark, tmp_path):
    # Responses made up for the test: a field turns into text on the second day.
    rows = [(1, dt.datetime(2026, 6, 1, 12), 200, '{"a": 1}', 500, "{}"), (2, dt.datetime(2026, 6, 2, 12), 200, '{"a": "1"}', None, None),
            (3, dt.datetime(2026, 6, 3, 12), 200, '{"a": "1", "b": 2.5}', 200, '{"a": 1')]
    spark.createDataFrame(rows, "response_id long, polled_at timestamp, weather_status int, weather_body string, air_status int, air_body string"
                          ).write.parquet(f"{tmp_path}/responses.parquet")
    found = {(r.day.day, r.field, r.type): r.change for r in response_field_changes(spark, str(tmp_path)).collect()}
    assert found == {(1, "a", "integer"): "new", (2, "a", "string"): "retyped", (3, "a", "string"): None, (3, "b", "fraction"): "new"}
