"""The previous row of each row within a key, without one task per key.

``lag`` over ``Window.partitionBy(station)`` sends every row of a station to a
single task, which stalls when one station holds a large share of the data.
Here the order is cut into buckets (for example one hour of poll time):

1. ``lag`` runs inside each (key, bucket) window, so a hot key is spread over
   as many tasks as it has buckets;
2. the last row of every (key, bucket) comes from a partial ``max_by``
   aggregate, and a ``lag`` over those per-bucket rows (one per bucket, far
   fewer than the rows) gives, for each bucket, the last row of the previous
   non-empty bucket;
3. the first row of each bucket takes its predecessor from step 2.

The result equals a plain ``lag`` over the whole key, row for row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  values: Sequence[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: its value on the preceding row of the key.

    ``order`` must be a strict total order within a key (ties make "previous"
    ambiguous), and ``bucket`` must be non-decreasing along ``order``.
    The first row of a key gets nulls.
    """
    keys = list(keys)
    b = "_bucket"
    rows = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    rows = rows.withColumn("_rn", F.row_number().over(w))
    for v in values:
        rows = rows.withColumn(f"_lag_{v}", F.lag(v).over(w))

    last = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(c) for c in order]))
    ends = rows.groupBy(*keys, b).agg(last.alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(b)
    ends = ends.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col(b).alias("_kb"),
                       F.lag("_last").over(wb).alias("_before"))

    cond = F.col(b) == F.col("_kb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    joined = rows.join(ends, cond, "left")
    out = joined
    for v in values:
        out = out.withColumn(
            f"{prefix}{v}",
            F.when(F.col("_rn") == 1, F.col(f"_before.{v}")).otherwise(F.col(f"_lag_{v}")),
        )
    drop = ["_rn", b, "_kb", "_before", *[f"_k_{k}" for k in keys], *[f"_lag_{v}" for v in values]]
    return out.drop(*drop)


def _key_match(keys: Sequence[str], bucket: str) -> Column:
    match = F.col(bucket) == F.col(f"_k{bucket}")
    for k in keys:
        match = match & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return match


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
            values: dict[str, tuple[Callable[[Column], Column], Column]]) -> DataFrame:
    """Add running aggregates over each key in order, without one task per key.

    ``values`` maps a new column to an aggregate that can be applied to its own
    results (``F.sum``, ``F.min``, ``F.max``) and its input. Buckets are
    aggregated one by one, and each row adds what the earlier buckets came to.
    ``order`` must be a strict total order within a key, and ``bucket`` must be
    non-decreasing along it. Nulls are skipped; before any value the result is
    null.
    """
    keys, b = list(keys), "_bucket"
    rows = df.select("*", bucket.alias(b), *[value.alias(f"_in_{name}") for name, (_, value) in values.items()])
    within = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("*", *[how(F.col(f"_in_{name}")).over(within).alias(f"_own_{name}") for name, (how, _) in values.items()])
    totals = rows.groupBy(*keys, b).agg(*[how(F.col(f"_in_{name}")).alias(name) for name, (how, _) in values.items()])
    earlier = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col(b).alias(f"_k{b}"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[how(F.col(name)).over(earlier).alias(f"_before_{name}") for name, (how, _) in values.items()])

    def both(name: str, how: Callable[[Column], Column]) -> Column:
        before, own = F.col(f"_before_{name}"), F.col(f"_own_{name}")
        joined = {F.sum: before + own, F.min: F.least(before, own), F.max: F.greatest(before, own)}[how]
        return F.coalesce(joined, before, own).alias(name)

    return rows.join(totals, _key_match(keys, b)).select(*df.columns, *[both(name, how) for name, (how, _) in values.items()])


def nearest_known(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], bucket: Column) -> DataFrame:
    """Add ``<v>_before`` and ``<v>_after``: the nearest non-null value at or before and at or after each row of its key.

    Each is a struct of ``order`` and the value, null if there is none. Rows
    look within their own bucket first; the nearest values of other buckets
    come from one row per bucket, so a long series is never sorted as a whole.
    """
    keys, b = list(keys), "_bucket"
    known = {v: F.when(F.col(v).isNotNull(), F.struct(F.col(order), F.col(v).alias("value"))) for v in values}
    rows = df.withColumn(b, bucket)
    ends = rows.groupBy(*keys, b).agg(*[F.max(k).alias(f"_last_{v}") for v, k in known.items()], *[F.min(k).alias(f"_first_{v}") for v, k in known.items()])
    over = Window.partitionBy(*keys).orderBy(b)
    earlier, later = over.rowsBetween(Window.unboundedPreceding, -1), over.rowsBetween(1, Window.unboundedFollowing)
    ends = ends.select(F.col(b).alias(f"_k{b}"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                       *[F.max(f"_last_{v}").over(earlier).alias(f"_before_{v}") for v in values],
                       *[F.min(f"_first_{v}").over(later).alias(f"_after_{v}") for v in values])
    here = Window.partitionBy(*keys, b).orderBy(order)
    so_far, from_now = here.rowsBetween(Window.unboundedPreceding, 0), here.rowsBetween(0, Window.unboundedFollowing)
    rows = rows.select("*", *[F.max(k).over(so_far).alias(f"_own_before_{v}") for v, k in known.items()],
                       *[F.min(k).over(from_now).alias(f"_own_after_{v}") for v, k in known.items()])
    return rows.join(ends, _key_match(keys, b)).select(
        *df.columns, *[F.coalesce(f"_own_{side}_{v}", f"_{side}_{v}").alias(f"{v}_{side}") for v in values for side in ("before", "after")])
