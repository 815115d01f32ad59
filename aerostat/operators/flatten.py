"""Flatten nested snapshot documents into flat observation rows.

A snapshot holds one weather response and one air response whose ``list``
carries one or more hourly readings. Flattening lifts the weather fields,
emits one row per reading (``posexplode``; a null or empty list emits none),
lifts the reading's index and pollutants and drops rows with a null or NaN in
any of the 12 observation columns. Every step is a narrow projection or
generator, so the whole flatten fuses into one codegen stage with no shuffle.

Two clocks exist: the poll time (``timestamp``) and the provider's reading
time (``weather.dt``). They are never mixed; ``clock`` picks one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostat.schemas import DOUBLE_OBS, FEATURES, OBS_COLUMNS

POLL_CLOCK = "timestamp"
PROVIDER_CLOCK = "weather.dt"

# Nested source path of each weather column.
WEATHER_PATHS = {
    "temp": "weather.main.temp",
    "humidity": "weather.main.humidity",
    "pressure": "weather.main.pressure",
    "wind_speed": "weather.wind.speed",
    "cloudiness": "weather.clouds.all",
}

# Field of an air reading behind each air column.
READING_FIELDS = {
    "aqi": ("main", "aqi"),
    "pm2_5": ("components", "pm2_5"),
    "pm10": ("components", "pm10"),
    "co": ("components", "co"),
    "no2": ("components", "no2"),
    "o3": ("components", "o3"),
}


def _weather_columns(clock: str) -> list[Column]:
    cols = [F.col(clock).cast("bigint").alias("time_epoch")]
    cols += [F.col(path).alias(name) for name, path in WEATHER_PATHS.items()]
    return cols


def project_weather(snapshots: DataFrame, clock: str = POLL_CLOCK,
                    keep: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """Poll time and the five weather fields as flat columns, plus station_id."""
    return snapshots.select(
        *[F.col(k) for k in keep], *_weather_columns(clock),
        F.col("weather.id").alias("station_id"),
    )


def explode_air(snapshots: DataFrame, keep: Sequence[str] = ("snapshot_id",)) -> DataFrame:
    """One row per air reading with its zero-based list position ``pos``.

    ``posexplode`` (not the outer form) emits nothing for a null ``air``, a
    null list or an empty list.
    """
    return snapshots.select(*[F.col(k) for k in keep],
                            F.posexplode(readings_array(with_dt=True)).alias("pos", "reading"))


def readings_array(with_dt: bool = False) -> Column:
    """The air list reduced to the fields the jobs read, one struct per reading.

    Each field is taken as an array over the whole list (``air.list.main.aqi``)
    and the arrays are zipped back together. Field-of-array extraction is
    something nested-schema pruning understands, so the scan reads only these
    leaves instead of every pollutant of every reading. A null or empty list
    stays null or empty.
    """
    fields = [F.col("air.list.dt").alias("dt")] if with_dt else []
    fields += [F.col(f"air.list.{a}.{b}").alias(name) for name, (a, b) in READING_FIELDS.items()]
    return F.arrays_zip(*fields)


def reading_columns(reading: str = "reading") -> list[Column]:
    """The index and five pollutant columns of a reading from :func:`readings_array`."""
    return [F.col(f"{reading}.{name}").alias(name) for name in READING_FIELDS]


def project_air(exploded: DataFrame, keep: Sequence[str] = ("snapshot_id", "pos")) -> DataFrame:
    """Lift aqi and the five pollutants out of each exploded reading."""
    return exploded.select(*[F.col(k) for k in keep], *reading_columns("reading"))


def present(c: Column, is_double: bool) -> Column:
    """True when a value is neither null nor (for doubles) NaN; infinity counts."""
    return (c.isNotNull() & ~F.isnan(c)) if is_double else c.isNotNull()


def complete_condition(columns: Sequence[str] = OBS_COLUMNS) -> Column:
    """All named observation columns present; ``na.drop`` semantics, NaN as missing."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & present(F.col(c), c in DOUBLE_OBS)
    return cond


def drop_incomplete(df: DataFrame, columns: Sequence[str] = OBS_COLUMNS) -> DataFrame:
    """Keep rows whose 12 observation columns are all present; others pass through."""
    return df.filter(complete_condition(columns))


def candidates(snapshots: DataFrame, clock: str = POLL_CLOCK,
               keep: Sequence[str] = ("snapshot_id",), number_as: str | None = None) -> DataFrame:
    """Every flattened reading before the completeness filter.

    Columns: ``keep``, ``pos``, the 12 observation columns, ``station_id``.
    ``number_as`` names a further kept column with a number of each document's own.
    """
    # Lift the weather fields before exploding, so the generator carries only
    # flat columns and the list: nested-schema pruning then reads just the
    # declared leaf fields from the scan.
    flat = snapshots.select(
        *[F.col(k) for k in keep],
        *_weather_columns(clock),
        F.col("weather.id").alias("station_id"),
        readings_array().alias("_list"),
        *([F.monotonically_increasing_id().alias(number_as)] if number_as else []),
    )
    keep = [*keep, *([number_as] if number_as else [])]
    exploded = flat.select(
        *keep, "time_epoch", *WEATHER_PATHS.keys(), "station_id",
        F.posexplode("_list").alias("pos", "reading"),
    )
    return exploded.select(
        *keep, "pos", "time_epoch", *WEATHER_PATHS.keys(), *reading_columns("reading"), "station_id",
    ).select(*keep, "pos", *OBS_COLUMNS, "station_id")


def flatten(snapshots: DataFrame, clock: str = POLL_CLOCK,
            keep: Sequence[str] = ("snapshot_id",), with_pos: bool = False, number_as: str | None = None) -> DataFrame:
    """Snapshots to complete observation rows: the collector's flatten.

    No deduplication: repeated documents give repeated rows.
    Columns: the 12 observation columns, ``station_id``, then ``keep`` (and
    ``pos`` and ``number_as`` when asked for).
    """
    rows = drop_incomplete(candidates(snapshots, clock, keep, number_as))
    extra = (["pos"] if with_pos else []) + ([number_as] if number_as else [])
    return rows.select(*OBS_COLUMNS, "station_id", *keep, *extra)


def bad_columns(columns: Sequence[str] = OBS_COLUMNS) -> Column:
    """Names of the missing (null or NaN) columns, in column order."""
    flags = [F.when(~present(F.col(c), c in DOUBLE_OBS), F.lit(c)) for c in columns]
    return F.array_compact(F.array(*flags))


def incomplete_readings(snapshots: DataFrame) -> DataFrame:
    """Flattened readings the collector drops, with the columns that failed."""
    return (
        candidates(snapshots, POLL_CLOCK, keep=("snapshot_id", "file_path"))
        .select("snapshot_id", "file_path", "pos", bad_columns().alias("bad_columns"))
        .filter(F.size("bad_columns") > 0)
    )


# --- row-local forms over the nested list (no explode, no shuffle) ---------------

def _weather_complete(clock: str) -> Column:
    cond = present(F.col(clock), False)
    for name, path in WEATHER_PATHS.items():
        cond = cond & present(F.col(path), name != "cloudiness")
    return cond


def _element_complete(e: Column) -> Column:
    cond = F.lit(True)
    for name in READING_FIELDS:
        cond = cond & present(e[name], name != "aqi")
    return cond


def first_complete_element(clock: str = POLL_CLOCK) -> Column:
    """Struct ``(pos, reading)`` of a document's first complete reading, or null.

    Null when the weather part is incomplete or no reading is complete.
    Decided row by row, without exploding the list.
    """
    indexed = F.transform(readings_array(), lambda e, i: F.struct(i.alias("pos"), e.alias("reading")))
    survivors = F.filter(indexed, lambda x: _element_complete(x["reading"]))
    return F.when(_weather_complete(clock), F.try_element_at(survivors, F.lit(1)))


def first_reading(snapshots: DataFrame, parts: int | None = None) -> DataFrame:
    """Each landed document's first surviving reading, the one the dashboard scores.

    A document is ``(snapshot_id, file_path)``; its exact repeats count once.
    A document without an id is one of its own, and its id stays null.
    The complete readings are exploded as in :func:`flatten` (one fused,
    code-generated stage) and each document keeps the ``min`` of a struct led
    by the list position, a partial aggregate, so one row per document and
    map task is shuffled. ``parts`` deals the documents into so many partitions,
    for callers that do much with each row: by default their number follows the
    size of the rows, which are small.
    """
    rows = flatten(snapshots, keep=("snapshot_id", "file_path"), with_pos=True, number_as="_own")
    if parts is not None:
        rows = rows.repartition(parts, "snapshot_id", "file_path")
    rows = rows.withColumn("_own", F.when(F.col("snapshot_id").isNull(), F.col("_own")))
    cols = ["pos", *OBS_COLUMNS, "station_id"]
    best = rows.groupBy("snapshot_id", "file_path", "_own").agg(F.min(F.struct(*cols)).alias("_r"))
    return best.select("snapshot_id", "file_path", *[F.col(f"_r.{c}").alias(c) for c in cols])


# Order of the reasons a snapshot gives no observation.
REJECT_REASONS = [
    "weather_missing", "weather_error", "air_missing", "list_missing",
    "list_empty", "no_poll_time", "incomplete",
]


def snapshot_rejects(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows that yield no observation, with the first reason found.

    Decided per row from the nested document, without exploding it.
    """
    has_survivor = first_complete_element(POLL_CLOCK).isNotNull()
    reason = (
        F.when(F.col("weather").isNull(), F.lit("weather_missing"))
        .when(F.col("weather.cod").isNull() | (F.col("weather.cod") != 200), F.lit("weather_error"))
        .when(F.col("air").isNull(), F.lit("air_missing"))
        .when(F.col("air.list").isNull(), F.lit("list_missing"))
        .when(F.size("air.list") == 0, F.lit("list_empty"))
        .when(F.col("timestamp").isNull(), F.lit("no_poll_time"))
        .otherwise(F.lit("incomplete"))
    )
    return snapshots.filter(~F.coalesce(has_survivor, F.lit(False))).select(
        "snapshot_id", "file_path", F.col("weather.id").alias("station_id"), reason.alias("reason"),
    )


def feature_rows(observations: DataFrame) -> DataFrame:
    """Scoring rows: poll time and the ten features as doubles, no label."""
    cols = ["time_epoch", *FEATURES]
    return observations.select(*[F.col(c).cast("double").alias(c) for c in cols],
                               "station_id", "snapshot_id")
