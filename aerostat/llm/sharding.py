"""Deal records into shards through fixed virtual slots.

A record's slot depends on its id alone and never changes. A small, versioned
table says which shard holds each slot. When shards grow uneven or their
number changes, that table is edited and only the moved slots' records move.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from aerostat.config import scratch_path
from aerostat.llm.common import text_or_empty, written
from aerostat.sources.tables import read_table

N_SLOTS = 8192
N_SHARDS = 16
MAP_SCHEMA = T.StructType([
    T.StructField("version", T.IntegerType(), False),
    T.StructField("virtual_slot", T.IntegerType(), False),
    T.StructField("shard", T.IntegerType(), False),
])


def with_virtual_slot(records: DataFrame, n_slots: int = N_SLOTS) -> DataFrame:
    """``records`` with ``virtual_slot``, a hash of ``doc_id``; null ids share one slot."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id"), F.lit(n_slots)).cast("int"))


def slot_bytes(records: DataFrame) -> dict[int, int]:
    """Bytes by virtual slot: at most one number for each of the fixed slots reaches the driver."""
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"))
    return {row["virtual_slot"]: row["size"] for row in totals.collect()}


def assign_slots(weights: dict[int, int], n_shards: int, n_slots: int = N_SLOTS,
                 previous: dict[int, int] | None = None) -> dict[int, int]:
    """The shard of every slot, with near-equal bytes by shard.

    Without ``previous``, slots are dealt from the heaviest down, each to the
    lightest shard. With it, every shard first keeps its own slots up to an
    equal share, heaviest first, and only the rest is dealt anew.
    """
    share = sum(weights.values()) / n_shards
    load = dict.fromkeys(range(n_shards), 0)
    shard_of: dict[int, int] = {}
    order = sorted(range(n_slots), key=lambda slot: (-weights.get(slot, 0), slot))
    for slot in order if previous else ():
        shard, weight = previous.get(slot), weights.get(slot, 0)
        if shard in load and load[shard] + weight <= share:
            shard_of[slot] = shard
            load[shard] += weight
    lightest = [(size, shard) for shard, size in load.items()]
    heapq.heapify(lightest)
    for slot in order:
        if slot not in shard_of:
            size, shard = heapq.heappop(lightest)
            shard_of[slot] = shard
            heapq.heappush(lightest, (size + weights.get(slot, 0), shard))
    return shard_of


def save_map(spark: SparkSession, path: str, version: int, shard_of: dict[int, int]) -> DataFrame:
    """Write one version of the slot map below ``path``; earlier versions stay as they are."""
    rows = [(version, slot, shard) for slot, shard in sorted(shard_of.items())]
    target = f"{path}/version-{version:06d}"
    spark.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.parquet(target)
    return load_map(spark, path, version)


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One version of the slot map: ``version, virtual_slot, shard``."""
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version-{version:06d}")


def rebalance(records: DataFrame, path: str, version: int, n_shards: int, n_slots: int = N_SLOTS) -> DataFrame:
    """Edit the saved map for the present ``records`` and ``n_shards``, and save it as the next version.

    ``records`` has ``virtual_slot`` and ``size``.
    """
    spark = records.sparkSession
    previous = {row["virtual_slot"]: row["shard"] for row in load_map(spark, path, version).collect()}
    return save_map(spark, path, version + 1, assign_slots(slot_bytes(records), n_shards, n_slots, previous))


def to_shards(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records`` (with ``virtual_slot``) and their ``shard``; the map's size is fixed, so it is broadcast."""
    return records.drop("shard").join(F.broadcast(slot_map.select("virtual_slot", "shard")), "virtual_slot")


def numbered(records: DataFrame) -> DataFrame:
    """``records`` with ``slot``, their place in the shard, from 0 without gaps.

    Rows are numbered within their virtual slot, then moved up by the rows of
    the shard's earlier virtual slots, so no task handles a whole shard.
    """
    counts = records.groupBy("shard", "virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("virtual_slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    own = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")
    return (records.withColumn("place", F.row_number().over(own) - 1)
            .join(F.broadcast(offsets), "virtual_slot")
            .withColumn("slot", (F.col("offset") + F.col("place")).cast("long")).drop("offset", "place"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and its place there, with near-equal bytes in all shards.

    A null text has no bytes; each record also counts one byte for its end.
    """
    documents = read_table(spark, data_dir, "documents")
    text = text_or_empty(F.col("text"))
    records = written(with_virtual_slot(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))), "records")
    slot_map = save_map(spark, scratch_path(spark, "slot-map"), 1, assign_slots(slot_bytes(records), N_SHARDS))
    return numbered(to_shards(records, slot_map)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
