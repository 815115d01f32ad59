"""Judge captured URLs by the block lists as they stood when each page was fetched.

Dated additions and removals become intervals in which an entry is valid. A
capture meets the entries of its host, its parent domains and its leading
paths, and counts as blocked if one of them was valid at fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostat.llm.common import sized_for_join, written


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry, valid_from, valid_to`` from dated ``changes (entry, changed_at, listed)``.

    An entry is valid from a change with ``listed`` true until the next change
    with false, end excluded; ``valid_to`` is null while it is still listed.
    Additions of a listed entry and removals of an absent one change nothing,
    and removals win over additions of the same time. Rows with nulls are
    ignored. Only rows where the list changed side take part in the pairing,
    so daily repeats of a whole list stay cheap. Entries count in the form
    that :func:`list_entry` gives them.
    """
    known = changes.select(list_entry(F.col("entry")).alias("entry"), "changed_at", "listed").dropna()
    moments = known.groupBy("entry", "changed_at").agg(F.min("listed").alias("listed"))
    # Within a month first, then over months: an entry with a long history is spread over many tasks.
    month = F.date_trunc("month", "changed_at")
    own = Window.partitionBy("entry", "month").orderBy("changed_at")
    turns = moments.withColumn("month", month).withColumn("before", F.lag("listed").over(own)).filter(
        F.col("before").isNull() | (F.col("before") != F.col("listed")))
    over_all = Window.partitionBy("entry").orderBy("changed_at")
    turns = turns.withColumn("before", F.lag("listed", 1, False).over(over_all)).filter(F.col("before") != F.col("listed"))
    return turns.withColumn("valid_to", F.lead("changed_at").over(over_all)).filter("listed").select(
        "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def _host(url: Column) -> Column:
    """The lower-case host, without user, port or closing dot; empty for a malformed URL."""
    found = F.regexp_extract(url, "^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\\s]+)", 1)
    return F.regexp_replace(F.lower(found), "\\.$", "")


def _path_parts(url: Column) -> Column:
    """The lower-case parts of the path, as lists don't tell cases apart."""
    path = F.lower(F.regexp_extract(url, "^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1))
    return F.array_remove(F.split(F.trim(path), "/"), "")


def list_entry(entry: Column) -> Column:
    """A list's entry as ``host`` or ``host/path``, however it is written: with a scheme, port, closing slash or dot, or blanks.

    Null if it names no host.
    """
    url = F.concat(F.lit("//"), F.regexp_replace(entry, "^\\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?", ""))
    return F.when(_host(url) != "", F.array_join(F.concat(F.array(_host(url)), _path_parts(url)), "/"))


def url_entries(url: Column, path_parts: int, labels: int = 1) -> Column:
    """All list entries that could name a URL: its host and parent domains, each alone and with leading parts of the path.

    No entry has more than ``path_parts`` parts of the path, or a domain of fewer than ``labels`` labels.
    """
    host, parts = F.split(_host(url), "\\."), _path_parts(url)
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    domains = F.transform(upto(F.size(host) - labels + 1), lambda i: F.array_join(F.slice(host, i, F.size(host)), "."))
    paths = F.transform(upto(F.least(F.size(parts), F.lit(path_parts))), lambda i: F.concat(F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/")))
    both = F.flatten(F.transform(domains, lambda domain: F.transform(F.concat(F.array(F.lit("")), paths), lambda path: F.concat(domain, path))))
    return F.when(_host(url) != "", both).otherwise(F.array().cast("array<string>"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``captures`` with ``blocked`` and ``blocked_by``, the longest entry that was valid at ``fetched_at``.

    Every capture comes back once. A null or malformed URL and a null fetch
    time are never blocked. Input columns named ``blocked`` or ``blocked_by``
    are replaced. Equal pairs of URL and time are judged once. Of equally long
    entries, the one that sorts last is named.
    """
    intervals = written(validity_intervals(changes), "list-intervals")
    # No entry of the list is deeper than this, or has fewer labels. So most lists never ask for "com", which all captures would share.
    depth, labels = intervals.agg(F.max(F.size(F.split("entry", "/")) - 1),
                                  F.min(F.size(F.split(F.substring_index("entry", "/", 1), "\\.")))).first()
    asked = captures.select("url", "fetched_at").dropna().distinct()
    entries = asked.select("url", "fetched_at", F.explode(url_entries(F.col("url"), depth or 0, labels or 1)).alias("entry"))
    met = entries.join(sized_for_join(intervals, row_bytes=120), "entry").filter(
        (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    verdicts = met.groupBy(F.col("url").alias("judged_url"), F.col("fetched_at").alias("judged_at")).agg(
        F.max(F.struct(F.length("entry").alias("size"), "entry"))["entry"].alias("found"))
    rows = captures.select(F.struct(*(captures[c] for c in captures.columns)).alias("capture"))
    joined = rows.join(verdicts, (F.col("capture.url") == F.col("judged_url")) & (F.col("capture.fetched_at") == F.col("judged_at")), "left")
    return joined.select(*(F.col("capture")[c].alias(c) for c in captures.columns if c.lower() not in ("blocked", "blocked_by")),
                         F.col("found").isNotNull().alias("blocked"), F.col("found").alias("blocked_by"))
