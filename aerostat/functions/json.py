"""Checks on raw response bodies.

A body is usable when its HTTP status is 200 and its whole text is one JSON
object. Spark's parser stops after the first value, so the text is parsed inside
an array, with a mark behind it: other text around the object then breaks the
array, adds elements or hides the mark. The mark is the text's own hash, so no text
can hold it. A bare ``NaN`` counts as a number, as the provider sometimes sends one; a
bare ``Infinity`` or ``INF`` doesn't.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_OBJECT = "{}"
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_json_object(body: Column | str) -> Column:
    """True when the whole text parses as one JSON object; false for null."""
    b = _col(body)
    mark = F.xxhash64(b).cast("string")
    elements = F.from_json(F.concat(F.lit("["), b, F.lit(',{"end":"'), mark, F.lit('"}]')), "array<map<string,string>>",
                           {"allowSingleQuotes": "false"})
    alone = (F.size(elements) == 2) & F.get(elements, 0).isNotNull() & (F.try_element_at(F.get(elements, 1), F.lit("end")) == mark)
    infinite = F.lit("Inf|INF")
    whole = alone & ~(F.regexp_like(b, infinite) & F.regexp_like(F.regexp_replace(b, JSON_STRING, ""), infinite))
    return F.coalesce(whole, F.lit(False))


def one_line(body: Column | str) -> Column:
    """The JSON text with line breaks as blanks; valid JSON has none inside its strings."""
    return F.translate(_col(body), "\r\n", "  ")


def usable(status: Column | str, body: Column | str) -> Column:
    """Status 200 and a body that is a whole JSON object."""
    return F.coalesce(_col(status) == 200, F.lit(False)) & is_json_object(body)


def guarded(status: Column | str, body: Column | str) -> Column:
    """The body when usable, else the empty object ``{}``."""
    return F.when(usable(status, body), _col(body)).otherwise(F.lit(EMPTY_OBJECT))
