"""Remove lines that many documents share, such as menus, notices and repeated headers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostat.llm.common import SPACE_CHARS, ascii_lower, sized_for_join, text_or_empty, written
from aerostat.sources.tables import read_table

MIN_DOCUMENTS = 10


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z lower-cased."""
    return ascii_lower(F.btrim(line, F.lit(SPACE_CHARS)))


def without_positions(lines: Column, dropped: Column) -> Column:
    """``lines`` without the elements at the ascending zero-based positions ``dropped``.

    The stretches between dropped lines are copied as a whole, so the work
    grows with the number of lines, not with lines times dropped lines.
    """
    def stretch(i: Column) -> Column:
        start = F.when(i == 0, F.lit(0)).otherwise(F.get(dropped, i - 1) + 1)
        end = F.coalesce(F.get(dropped, i), F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(dropped)), stretch))


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``documents`` without the lines found in at least ``min_documents`` of them.

    Texts are split at line feeds and lines compared by ``line_key``; lines
    that are blank always stay. Copies of a document (equal ``doc_id`` and
    text) count once. ``text`` holds the remaining lines in their order,
    ``n_lines`` the lines before and ``n_dropped`` the lines removed; columns
    of those names in the input are replaced. A null text counts as one empty
    line and comes back empty. An empty table gives an empty table.
    """
    text = text_or_empty(F.col("text"))
    identified = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("text_hash"))
    lines = written(
        identified.select("doc_id", "text_hash", F.posexplode(F.split("text", "\n", -1)).alias("pos", "line"))
        .select("doc_id", "text_hash", "pos", line_key(F.col("line")).alias("key"))
        .filter(F.col("key") != "")
        .select("doc_id", "text_hash", "pos", F.xxhash64("key").alias("line_hash")),
        "lines")
    # Each document counts once for a line; the second grouping adds up one row per key and task.
    repeated = written(
        lines.select("line_hash", "doc_id").distinct().groupBy("line_hash").count()
        .filter(F.col("count") >= min_documents).select("line_hash"), "repeated-lines")
    dropped = (
        lines.join(sized_for_join(repeated, row_bytes=16), "line_hash", "left_semi")
        .groupBy(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_hash"))
        .agg(F.sort_array(F.collect_set("pos")).alias("dropped")))
    original = documents.select(F.struct(*(documents[c] for c in documents.columns)).alias("document"),
                                F.xxhash64(text).alias("text_hash"))
    joined = original.join(
        dropped, F.col("document.doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("text_hash") == F.col("dropped_hash")),
        "left")
    before = text_or_empty(F.col("document.text"))
    parts = joined.select("document", "dropped", F.split(before, "\n", -1).alias("lines"))
    kept = F.when(F.col("dropped").isNull(), text_or_empty(F.col("document.text"))).otherwise(
        F.array_join(without_positions(F.col("lines"), F.col("dropped")), "\n"))
    counts = {"n_lines": F.size("lines").cast("long"),
              "n_dropped": F.coalesce(F.size("dropped"), F.lit(0)).cast("long")}
    others = [F.col("document")[c].alias(c) if c != "text" else kept.alias("text")
              for c in documents.columns if c.lower() not in counts]
    return parts.select(*others, *(c.alias(name) for name, c in counts.items()))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, the repeated ones removed, and the SHA-256 of the remaining text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, pos, parts[pos] AS line,
           translate(trim(parts[pos], chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, parts, unnest(range(1, len(parts) + 1)) AS pos
          FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents))
), repeated AS (
    SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
), marked AS (
    SELECT lines.*, repeated.key IS NOT NULL AS dropped FROM lines LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
