"""Helpers shared by the corpus operators: text columns and tables written to the shared folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.config import scratch_path

SPACE = "[\\x20\\x09-\\x0D]"
SPACE_CHARS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows of at most this many bytes may be sent to every executor.
BROADCAST_BYTES = 32 * 1024 * 1024


def text_or_empty(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    only_ascii = F.octet_length(text) == F.length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, SPACE + "+"), "")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized_for_join(table: DataFrame, row_bytes: int) -> DataFrame:
    """``table`` marked for broadcast if its counted rows fit; a larger one is joined by a shuffle.

    ``table`` should be a written table, since counting reads it.
    """
    small = table.count() * row_bytes <= BROADCAST_BYTES
    return F.broadcast(table) if small else table


def slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``max_bytes`` of one text or integer-list column; a larger row comes alone."""
    values = batch[column]
    sizes = pc.multiply(pc.list_value_length(values), 4) if pa.types.is_list(values.type) else pc.binary_length(values)
    total = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(batch):
        limit = (total[start - 1] if start else 0) + max_bytes
        end = max(start + 1, int(np.searchsorted(total, limit, "right")))
        yield batch.slice(start, end - start)
        start = end
