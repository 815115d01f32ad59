"""The Parquet observation store, the history and other written tables.

A table that grows is a folder of runs: every batch job or stream writes only
into its own ``run=<id>/batch=<n>`` folder, so writers never meet, and a batch
that is replayed after a failure replaces its own output. ``read`` gives the
rows of all runs without these two columns.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerostat.functions.time import utc_day
from aerostat.schemas import HISTORY_SCHEMA, OBS_COLUMNS, OBS_TYPES, STORE_COLUMNS


def write_table(spark: SparkSession, df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return what was written, read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def read(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table written by ``append`` or ``replace_table``, or of a plain Parquet table."""
    return spark.read.parquet(path).drop("run", "batch")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The scored history, whichever streams and jobs wrote it.

    The declared schema is used, not that of some file, so ``model_uid`` is
    there even if few of the writers named their model.
    """
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def append(df: DataFrame, path: str, run: str | None = None, batch: int = 0) -> DataFrame:
    """Append rows to the table at ``path``, creating it if needed; returns the rows just written.

    Rows are kept as they are, repeats included. Writing the same ``run`` and
    ``batch`` again replaces those rows; by default each call is a new run.
    """
    spark = df.sparkSession
    _adopt_plain_table(spark, path)
    target = f"{path.rstrip('/')}/run={run or uuid.uuid4().hex}/batch={batch}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def _adopt_plain_table(spark: SparkSession, path: str) -> None:
    """Move a table whose files lie directly in ``path`` into a run folder, since readers would skip them there."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return
    entries, jvm = fs.listStatusIterator(folder), spark.sparkContext._jvm
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if entry.isDirectory() and name.startswith("run="):
            return
        if entry.isDirectory():
            raise ValueError(f"{path} is partitioned by {name.split('=')[0]}; rows can be appended only to run folders")
        aside = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}._plain-{uuid.uuid4().hex}")
        run = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/run=plain-{uuid.uuid4().hex}")
        if not (fs.rename(folder, aside) and fs.mkdirs(run)
                and fs.rename(aside, jvm.org.apache.hadoop.fs.Path(run, "batch=0"))):
            raise RuntimeError(f"could not move the files of {path} into a run folder; they may be in {aside}")
        return


def stream_run(spark: SparkSession, checkpoint: str) -> str:
    """The run id of a stream: its own id, which its checkpoint keeps over restarts."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path`` on its file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself in this run."""
    fs, folder = _fs(spark, path)
    fs.delete(folder, True)


def newest_complete(spark: SparkSession, path: str) -> str:
    """The last folder below ``path``, by name, whose writer has finished."""
    fs, folder = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    versions = sorted((entry.getPath() for entry in fs.listStatus(folder) if entry.isDirectory()), key=lambda p: p.getName())
    for version in reversed(versions):
        if fs.exists(jvm.org.apache.hadoop.fs.Path(version, "_SUCCESS")):
            return version.toString()
    raise ValueError(f"no complete version in {path}")


def version_path(path: str, number: int) -> str:
    """Where a table that is kept in numbered versions has one of them."""
    return f"{path.rstrip('/')}/version-{number:020d}"


def version_before(spark: SparkSession, path: str, number: int) -> str | None:
    """The last complete version below ``number``; none for a new table.

    Later versions than ``number`` itself come from another run, whose table must not be continued.
    """
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return None
    jvm = spark.sparkContext._jvm
    complete = sorted(e.getPath().toString() for e in fs.listStatus(folder) if fs.exists(jvm.org.apache.hadoop.fs.Path(e.getPath(), "_SUCCESS")))
    names = [int(version.rpartition("-")[2]) for version in complete]
    if names and names[-1] > number:
        raise ValueError(f"{path} belongs to another checkpoint")
    return next((version for version, name in zip(reversed(complete), reversed(names)) if name < number), None)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Replace the rows of the table at ``path`` with those of ``df``, which usually reads that table.

    Only the batches that ``df`` read are replaced, so rows that streams or
    jobs append meanwhile stay; if it read none of them, all batches found at
    the start are. The new rows are written completely beside the table first,
    then the old batches move aside to ``<path>.previous-<id>`` and the new
    one takes their place. Nothing given to this function is deleted.
    Returns the table read back from ``path``.
    """
    jvm, run = spark.sparkContext._jvm, uuid.uuid4().hex[:12]
    fs, target = _fs(spark, path)
    root = fs.makeQualified(target).toUri().getPath().rstrip("/")
    folders = {unquote(urlsplit(file).path).rpartition("/")[0] for file in df.inputFiles()}
    old = {folder[len(root) + 1:] for folder in folders if f"{folder}/".startswith(f"{root}/")} or set(_batches(spark, path))
    staged = f"{path.rstrip('/')}._next-{run}"
    df.write.mode("errorifexists").parquet(staged)

    def move(source: str, place: str) -> None:
        source_path, place_path = jvm.org.apache.hadoop.fs.Path(source), jvm.org.apache.hadoop.fs.Path(place)
        if not (fs.mkdirs(place_path.getParent()) and fs.rename(source_path, place_path)):
            raise RuntimeError(f"could not move {source} to {place}")

    aside = f"{path.rstrip('/')}.previous-{run}"
    if old == {""}:  # a plain table, with its files in the folder itself
        move(path, aside)
    else:
        for batch in sorted(old):
            move(f"{path.rstrip('/')}/{batch}", f"{aside}/{batch}")
    move(staged, f"{path.rstrip('/')}/run={run}/batch=0")
    return read(spark, path)


def _batches(spark: SparkSession, path: str) -> list[str]:
    """The batch folders of a table, relative to it; one empty name for a plain table and none for no table."""
    fs, folder = _fs(spark, path)
    if not fs.exists(folder):
        return []
    runs = [run.getPath() for run in fs.listStatus(folder) if run.isDirectory() and run.getPath().getName().startswith("run=")]
    return [f"{run.getName()}/{batch.getPath().getName()}" for run in runs for batch in fs.listStatus(run)] or [""]


def check_store_schema(schema: T.StructType) -> None:
    """Fail unless the 12 flat columns exist with their declared types."""
    fields = {f.name: f.dataType for f in schema.fields}
    problems = []
    for name in OBS_COLUMNS:
        if name not in fields:
            problems.append(f"{name} missing")
        elif fields[name] != OBS_TYPES[name]:
            problems.append(f"{name} is {fields[name].simpleString()}, "
                            f"expected {OBS_TYPES[name].simpleString()}")
    if problems:
        raise ValueError("observation store schema: " + "; ".join(problems))


def scan_store(spark: SparkSession, path: str) -> DataFrame:
    """The trainer's read: the store with its own schema, checked, in store order."""
    df = read(spark, path)
    check_store_schema(df.schema)
    return df.select(*STORE_COLUMNS)


def write_by_day(spark: SparkSession, observations: DataFrame, path: str) -> DataFrame:
    """Write the store partitioned by UTC day of poll time; return it read back.

    Rows are range-partitioned on (day, poll time): the sampled ranges split
    a busy day over many tasks of similar size, and each task still writes
    into only one or two day folders. A filter on ``day`` later prunes whole
    folders.
    """
    with_day = observations.withColumn("day", utc_day("time_epoch"))
    clustered = with_day.repartitionByRange("day", "time_epoch")
    clustered.write.mode("errorifexists").partitionBy("day").parquet(path)
    back = spark.read.parquet(path)
    return back.select(*STORE_COLUMNS, F.col("day").cast("date").alias("day"))


def read_days(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """Rows of a day-partitioned store for the UTC days ``first_day`` to ``last_day`` inclusive.

    The filter is on the partition column, so only the matching day folders
    are listed and read (``PartitionFilters`` in the plan).
    """
    days = spark.read.parquet(path)
    return days.filter((F.col("day") >= F.lit(first_day).cast("date"))
                       & (F.col("day") <= F.lit(last_day).cast("date")))
