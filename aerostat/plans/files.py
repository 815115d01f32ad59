"""Landing-folder jobs: pick files to score, audit the folder, find late or repeated landings.

The folder listing is the ``landed_files`` table (one row per file, with its
modification time and size) or, for :func:`list_landing_folder`, the folder
itself. A snapshot file is a ``*.json`` name (case-sensitive) with content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.sources import tables

# Snapshot files end in this suffix, compared case-sensitively.
SNAPSHOT_SUFFIX = ".json"


def is_snapshot_name(path: Column) -> Column:
    """True for ``*.json`` names, compared case-sensitively."""
    return path.endswith(SNAPSHOT_SUFFIX)


def snapshot_files(landed: DataFrame) -> DataFrame:
    """Files the scorer may pick: ``*.json`` names with more than zero bytes."""
    return landed.filter(is_snapshot_name(F.col("file_path")) & (F.col("size_bytes") > 0))


_CANDIDATE_FILES_SQL = "SELECT file_path, modified_at FROM landed_files " \
                       "WHERE suffix(file_path, '.json') AND size_bytes > 0"

NEWEST_FILE_SQL = _CANDIDATE_FILES_SQL + " ORDER BY modified_at DESC, file_path DESC LIMIT 1"


def newest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot file with the latest modification time; ties to the greatest path.

    A top-1 sort: each partition keeps its best row, then one row is merged.
    """
    files = snapshot_files(tables.landed_files(spark, data_dir))
    return files.orderBy(F.col("modified_at").desc(), F.col("file_path").desc()) \
        .limit(1).select("file_path", "modified_at")


FIRST_FILE_BY_NAME_SQL = _CANDIDATE_FILES_SQL + " ORDER BY file_path LIMIT 1"


def first_file_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot file whose path sorts first in binary order: the prototype's training file."""
    files = snapshot_files(tables.landed_files(spark, data_dir))
    return files.orderBy("file_path").limit(1).select("file_path", "modified_at")


LAST_FILE_BY_NAME_SQL = _CANDIDATE_FILES_SQL + " ORDER BY file_path DESC LIMIT 1"


def last_file_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot file whose path sorts last: the prototype's scoring file."""
    files = snapshot_files(tables.landed_files(spark, data_dir))
    return files.orderBy(F.col("file_path").desc()).limit(1).select("file_path", "modified_at")


LANDING_FILE_AUDIT_SQL = """
SELECT l.file_path, l.modified_at, l.size_bytes, coalesce(d.n, 0) AS documents,
       CASE WHEN NOT suffix(l.file_path, '.json') THEN 'ignored'
            WHEN l.size_bytes = 0 THEN 'empty'
            WHEN coalesce(d.n, 0) = 0 THEN 'unreadable' ELSE 'ok' END AS status
FROM landed_files l
LEFT JOIN (SELECT file_path, count(*) AS n FROM snapshots GROUP BY file_path) d USING (file_path)
"""


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: is it a snapshot file, and how many documents were read from it.

    Documents are counted per file with a partial aggregate before the join,
    so only one row per file meets the listing.
    """
    landed = tables.landed_files(spark, data_dir)
    docs = tables.snapshots(spark, data_dir).groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    joined = landed.join(docs, "file_path", "left")
    documents = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    status = (
        F.when(~is_snapshot_name(F.col("file_path")), F.lit("ignored"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .when(documents == 0, F.lit("unreadable"))
        .otherwise(F.lit("ok"))
    )
    return joined.select("file_path", "modified_at", "size_bytes",
                         documents.alias("documents"), status.alias("status"))


# Seconds after its poll time beyond which a landed snapshot counts as late.
MAX_LANDING_DELAY = 3600

LATE_LANDED_SNAPSHOTS_SQL = f"""
SELECT s.snapshot_id, s.file_path, s."timestamp" AS polled, l.modified_at,
       ((epoch_us(l.modified_at) - s."timestamp" * 1000000) // 1000000) AS delay_seconds
FROM snapshots s JOIN landed_files l USING (file_path)
WHERE s."timestamp" IS NOT NULL
  AND epoch_us(l.modified_at) - s."timestamp" * 1000000 > {MAX_LANDING_DELAY}::BIGINT * 1000000
"""


def late_landed_snapshots(spark: SparkSession, data_dir: str,
                          max_delay: int = MAX_LANDING_DELAY) -> DataFrame:
    """Snapshot rows whose file landed more than ``max_delay`` seconds after the poll.

    The listing has one row per file; adaptive execution measures it and
    broadcasts it only when it is small, otherwise both sides shuffle on the
    path.
    """
    snaps = tables.snapshots(spark, data_dir).filter(F.col("timestamp").isNotNull()) \
        .select("snapshot_id", "file_path", F.col("timestamp").alias("polled"))
    landed = tables.landed_files(spark, data_dir).select("file_path", "modified_at")
    joined = snaps.join(landed, "file_path")
    delay_us = F.unix_micros(F.col("modified_at")) - F.col("polled") * F.lit(1_000_000)
    delay_s = F.floor(delay_us / F.lit(1_000_000)).cast("bigint")
    return joined.filter(delay_us > F.lit(max_delay * 1_000_000)).select(
        "snapshot_id", "file_path", "polled", "modified_at", delay_s.alias("delay_seconds"))


DUPLICATE_SNAPSHOT_REPORT_SQL = """
SELECT snapshot_id, count(*) AS copies, count(DISTINCT file_path) AS files,
       min(file_path) AS first_file, max(file_path) AS last_file
FROM snapshots GROUP BY snapshot_id HAVING count(*) > 1
"""


def duplicate_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots landed more than once, within one file or across files."""
    snaps = tables.snapshots(spark, data_dir).select("snapshot_id", "file_path")
    report = snaps.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("file_path").alias("files"),
        F.min("file_path").alias("first_file"),
        F.max("file_path").alias("last_file"),
    )
    return report.filter(F.col("copies") > 1)

