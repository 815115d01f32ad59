"""Per-station series operators: latest row, last n rows, size gate, dedupe.

Every operator takes ``keys`` (``()`` for one series, ``("station_id",)`` per
station); a null key forms one group of its own, as ``groupBy`` does.

All are written to survive one station holding a large share of the rows:

* latest row: ``max_by`` / ``max`` over a struct is a partial aggregate, so each
  map task reduces its share of a hot station to one row before the shuffle;
* last n rows: ``row_number() <= n`` is planned as a partial
  ``WindowGroupLimit`` below the exchange, so at most n rows per key and map
  task are shuffled;
* size gate: a partial ``count`` per key joined back, instead of a window over
  the whole group; the joined side has one row per key, and adaptive
  execution picks a broadcast only once it has measured that side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Among rows tied on ``order``, any one whole row is returned.
    Columns: ``keys`` then ``columns`` (default: all other columns).
    """
    keys = list(keys)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*[F.col(c) for c in order])
    if keys:
        picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    else:
        picked = df.agg(F.max_by(row, rank).alias("_row")).filter(F.col("_row").isNotNull())
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def greatest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                columns: Sequence[str]) -> DataFrame:
    """Like :func:`latest_by` but fully deterministic: ties resolve on ``columns``.

    Uses ``max`` of one struct ordered by ``order`` then ``columns``; meant for
    inputs whose ties are exact repeats.
    """
    keys = list(keys)
    fields = list(order) + [c for c in columns if c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in fields])).alias("_row"))
    out = list(dict.fromkeys(list(order) + list(columns)))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in out])


def last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], n: int = 10,
              seq_name: str = "seq") -> DataFrame:
    """Each key's last ``n`` rows by ``order``, numbered oldest first from 1.

    Repeated rows count separately. The ``row_number() <= n`` filter becomes a
    ``WindowGroupLimit`` that also runs map-side, so a hot key ships at most
    ``n`` rows per map task.
    """
    keys = list(keys)
    desc = [F.col(c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*desc) if keys else Window.orderBy(*desc)
    top = df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n)
    wk = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    seq = (F.count(F.lit(1)).over(wk) - F.col("_rn") + 1).cast("int")
    return top.withColumn(seq_name, seq).drop("_rn")


def min_rows_gate(df: DataFrame, keys: Sequence[str], n: int = 2) -> DataFrame:
    """Keep every row of the groups holding at least ``n`` rows (repeats count)."""
    keys = list(keys)
    if not keys:
        return min_rows_gate(df.withColumn("_one", F.lit(0)), ["_one"], n).drop("_one")
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= n)
    renamed = counts.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].eqNullSafe(renamed[f"_k_{k}"])
    return df.join(renamed, cond, "left_semi")


def dedupe(df: DataFrame) -> DataFrame:
    """Distinct rows: equal in every column, null equal to null, NaN to NaN.

    A hash aggregate on all columns, combined map-side; the grouping key is the
    whole row, so a hot station spreads over many reducers.
    """
    return df.dropDuplicates()
