"""Fixed schemas and column lists shared by every job.

The collector never infers a schema: landed JSON is read against the declared
nested schema below, so undeclared payload fields are ignored and a value of
the wrong type becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 12 flat observation columns, in store order.
OBS_COLUMNS = [
    "time_epoch", "temp", "humidity", "pressure", "wind_speed", "cloudiness",
    "aqi", "pm2_5", "pm10", "co", "no2", "o3",
]

# The ten model features, in the fixed order the model was trained with.
FEATURES = [
    "temp", "humidity", "pressure", "wind_speed", "cloudiness",
    "pm2_5", "pm10", "co", "no2", "o3",
]

LABEL = "aqi"

# Observation store: the 12 flat columns plus pass-through keys.
STORE_COLUMNS = OBS_COLUMNS + ["station_id", "snapshot_id"]

# Scored history: store columns, both predictions and the naive UTC time.
HISTORY_COLUMNS = OBS_COLUMNS + [
    "pred_aqi", "forecast_10min", "time", "station_id", "snapshot_id",
]

OBS_TYPES = {
    "time_epoch": T.LongType(), "temp": T.DoubleType(), "humidity": T.DoubleType(),
    "pressure": T.DoubleType(), "wind_speed": T.DoubleType(), "cloudiness": T.IntegerType(),
    "aqi": T.IntegerType(), "pm2_5": T.DoubleType(), "pm10": T.DoubleType(),
    "co": T.DoubleType(), "no2": T.DoubleType(), "o3": T.DoubleType(),
}

# The history as readers see it: the model's id is null where the scorer didn't name its model.
HISTORY_SCHEMA = T.StructType([
    *(T.StructField(c, OBS_TYPES[c]) for c in OBS_COLUMNS),
    T.StructField("pred_aqi", T.DoubleType()), T.StructField("forecast_10min", T.DoubleType()),
    T.StructField("time", T.TimestampNTZType()), T.StructField("station_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()), T.StructField("model_uid", T.StringType()),
])

DOUBLE_OBS = [c for c in OBS_COLUMNS if isinstance(OBS_TYPES[c], T.DoubleType)]


def _s(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(fields))


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# Weather response: only the fields a job reads.
WEATHER_SCHEMA = _s(
    _f("dt", T.LongType()),
    _f("id", T.LongType()),
    _f("name", T.StringType()),
    _f("main", _s(_f("temp", T.DoubleType()), _f("humidity", T.DoubleType()),
                  _f("pressure", T.DoubleType()))),
    _f("wind", _s(_f("speed", T.DoubleType()))),
    _f("clouds", _s(_f("all", T.IntegerType()))),
    _f("cod", T.IntegerType()),
)

AIR_READING_SCHEMA = _s(
    _f("dt", T.LongType()),
    _f("main", _s(_f("aqi", T.IntegerType()))),
    _f("components", _s(_f("pm2_5", T.DoubleType()), _f("pm10", T.DoubleType()),
                        _f("co", T.DoubleType()), _f("no2", T.DoubleType()),
                        _f("o3", T.DoubleType()))),
)

# Air response: the hourly reading list.
AIR_SCHEMA = _s(_f("list", T.ArrayType(AIR_READING_SCHEMA, True)))

# One landed snapshot document: poll time (absent in the legacy form), the two
# responses, and the poll's id used as a tie-breaker between equal poll times.
SNAPSHOT_SCHEMA = _s(
    _f("snapshot_id", T.LongType()),
    _f("timestamp", T.LongType()),
    _f("weather", WEATHER_SCHEMA),
    _f("air", AIR_SCHEMA),
)
