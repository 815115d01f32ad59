"""Watch the provider's format: the fields and types that response bodies hold, day by day."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerostat.functions.json import usable
from aerostat.functions.time import time_to_epoch, utc_day
from aerostat.sources import tables


class _Fields(tuple):
    """An object's names and values, repeated names included."""


class _Number(str):
    """The type of a number, which its spelling tells."""


PARSER = json.JSONDecoder(object_pairs_hook=_Fields, parse_int=lambda _: _Number("integer"), parse_float=lambda _: _Number("fraction"),
                          parse_constant=lambda _: _Number("fraction"), strict=False)


def _kind(value: object) -> str:
    if isinstance(value, _Fields):
        return "object"
    if isinstance(value, _Number):
        return str(value)
    return {list: "array", str: "string", bool: "boolean", type(None): "null"}[type(value)]


def fields_of(body: str) -> set[tuple[str, str]]:
    """Every field of a JSON object with its type. ``list[].aqi`` is a field of an array's elements."""
    found, open_ = set(), list(PARSER.decode(body))
    while open_:
        path, value = open_.pop()
        found.add((path, _kind(value)))
        if isinstance(value, _Fields):
            open_ += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            open_ += [(f"{path}[]", inner) for inner in value]
    return found


def count_fields(bodies: DataFrame) -> DataFrame:
    """``day, endpoint, field, type, bodies`` of rows of ``day, endpoint, body``; every body counts once for each of its fields."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((day, endpoint, *field) for day, endpoint, body in zip(*(batch[c].to_pylist() for c in ("day", "endpoint", "body")))
                            for field in fields_of(body))
            rows = [(*key, times) for key, times in found.items()]
            kinds = (pa.date32(), pa.string(), pa.string(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                                  ["day", "endpoint", "field", "type", "bodies"])

    counts = bodies.mapInArrow(count, "day date, endpoint string, field string, type string, bodies long")
    return counts.groupBy("day", "endpoint", "field", "type").agg(F.sum("bodies").alias("bodies"))


def response_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and types the provider's bodies hold each day, and which of them are new or retyped."""
    responses = tables.responses(spark, data_dir)
    day = utc_day(time_to_epoch("polled_at")).alias("day")
    pairs = F.array(*[F.struct(F.lit(e).alias("endpoint"), F.col(f"{e}_status").alias("status"), F.col(f"{e}_body").alias("body"))
                      for e in ("weather", "air")])
    bodies = responses.select(day, F.inline(pairs)).filter(usable("status", "body")).select("day", "endpoint", "body")
    field = Window.partitionBy("endpoint", "field")
    first = count_fields(bodies).select("*", F.min("day").over(field).alias("field_since"),
                                        F.min("day").over(Window.partitionBy("endpoint", "field", "type")).alias("type_since"))
    change = F.when(F.col("field_since") == F.col("day"), "new").when(F.col("type_since") == F.col("day"), "retyped")
    return first.select("day", "endpoint", "field", "type", "bodies", change.alias("change"))
