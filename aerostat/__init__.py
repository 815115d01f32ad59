"""aerostat: weather and air-quality analytics on Spark.

Landed JSON snapshots are flattened into an observation store, a random
forest of the air-quality index is trained and applied, and per-station
latest readings, trend series and monitoring reports are produced as
DataFrames, in batch or with Structured Streaming.
"""
