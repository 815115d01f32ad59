import random

import pytest
from pyspark.sql import functions as F

from aerostat.config import scratch_path
from aerostat.sources import tables
from aerostat.streaming import alerts
from tests.oracle import assert_same, duck


def in_waves(spark, sources: list, order: list[int], start):
    """Land each source's rows in three parts, in the given order, with a restart after each; gives the table."""
    folders = [scratch_path(spark, "source") for _ in sources]
    table, checkpoint = scratch_path(spark, "alerts"), scratch_path(spark, "checkpoint")
    for part in order:
        for rows, folder in zip(sources, folders):
            rows.filter(F.pmod(F.xxhash64(*rows.columns), F.lit(3)) == part).write.mode("append").parquet(folder)
        query = start(*[spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 2).parquet(f) for rows, f in zip(sources, folders)],
                      table, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
    return table


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0]])
@pytest.mark.parametrize("which", ["odd_dir", "sf_small"])
def test_alerts_match_sql(spark, request, which, order):
    data_dir = request.getfixturevalue(which)
    readings = tables.read_table(spark, data_dir, "model_history").select("station_id", "time_epoch")
    table = in_waves(spark, [readings], order, alerts.start_silence_alerts)
    assert_same(alerts.read_silences(spark, table), duck(data_dir), alerts.SILENCES_SQL)
    polls = tables.read_table(spark, data_dir, "polls").select("snapshot_id", "station_id", "polled_at")
    landings = tables.snapshots(spark, data_dir).join(tables.landed_files(spark, data_dir), "file_path").select(
        "snapshot_id", F.col("modified_at").alias("landed_at"))
    table = in_waves(spark, [polls, landings], order, alerts.start_landing_alerts)
    assert_same(alerts.read_unlanded(spark, table), duck(data_dir), alerts.UNLANDED_SQL)


def test_alert_opens_and_closes(spark):
    # Readings made up for the test: station 1 falls silent while station 2 goes on.
    folder, table, checkpoint = (scratch_path(spark, n) for n in ("source", "alerts", "checkpoint"))

    def after(*readings: tuple[int, int]) -> list[tuple]:
        spark.createDataFrame(readings, "station_id long, time_epoch long").write.mode("append").parquet(folder)
        alerts.start_silence_alerts(spark.readStream.schema("station_id long, time_epoch long").parquet(folder), table, checkpoint).awaitTermination()
        return sorted(map(tuple, alerts.read_silences(spark, table).collect()))

    assert after((1, 0), (2, 0), (2, 900)) == []
    assert after((2, 1000)) == [(1, 0, 900, None)]
    assert after((1, 5000)) == [(1, 0, 900, 5000), (2, 1000, 1900, None)]
    # Late readings fill the silence.
    assert after(*((1, t) for t in random.Random(1).sample(range(500, 5000, 500), 9))) == [(2, 1000, 1900, None)]
    assert alerts.read_silences(spark, table, now=9000).count() == 2
    with pytest.raises(Exception, match="another checkpoint"):
        query = alerts.start_silence_alerts(spark.readStream.schema("station_id long, time_epoch long").parquet(folder), table, checkpoint + "-new")
        query.awaitTermination()
