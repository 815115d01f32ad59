import os
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.llm import sharding


def test_every_document_has_its_place(spark):
    for name in ("odd", "sf0.01"):
        data_dir = f"{os.environ['TEST_DATA_DIR']}/{name}"
        texts = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text").collect()
        found = sharding.shard_documents(spark, data_dir).collect()
        raw = lambda r: (r.text or "").encode()
        assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted((r.doc_id, len(raw(r)) + 1, zlib.crc32(raw(r))) for r in texts)
        shards = defaultdict(list)
        for r in found:
            shards[r.shard].append(r)
        assert all(sorted(r.slot for r in rows) == list(range(len(rows))) for rows in shards.values())
        sizes = [sum(r.size for r in rows) for rows in shards.values()]
        assert len(sizes) == 16 and max(sizes) - min(sizes) < 0.01 * max(sizes)


def test_rebalancing_moves_little(spark):
    rows = spark.range(20000).select(F.col("id").alias("doc_id"), (1 + F.col("id") % 100).alias("size"))
    records = sharding.with_virtual_slot(rows, 512)
    path = scratch_path(spark, "slot-map")
    weights = sharding.slot_bytes(records)
    first = sharding.assign_slots(weights, 8, 512)
    sharding.save_map(spark, path, 1, first)
    load = lambda slot_map: [sum(weights.get(s, 0) for s, at in slot_map.items() if at == k) for k in range(max(slot_map.values()) + 1)]
    for version, n in ((1, 9), (2, 5)):
        second = {r.virtual_slot: r.shard for r in sharding.rebalance(records, path, version, n, 512).collect()}
        assert len(second) == 512 and len(load(second)) == n and max(load(second)) < 1.05 * min(load(second))
        moved = sum(second[s] != first[s] for s in first)
        assert moved < 512 * (0.2 if n == 9 else 0.65)
        assert sharding.load_map(spark, path, version).count() == 512
        first = second


def test_odd_and_no_records(spark, tmp_path):
    schema = "doc_id long, text string"
    for n, rows in enumerate(([], [(None, None), (None, None), (1, "é"), (1, "é")])):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{n}/documents.parquet")
        found = sharding.shard_documents(spark, f"{tmp_path}/{n}").collect()
        assert sorted(r.size for r in found) == [1, 1, 3, 3][:len(rows)]
