"""Column expressions for the air-quality index: rounding, class names, tile text.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names of the air-quality index values 1 to 5.
AQI_CLASS_NAMES = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}
UNKNOWN = "Unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def class_name(value: Column | str) -> Column:
    """Name of an integer class 1-5; anything else, or null, is Unknown."""
    v = _col(value)
    expr = None
    for k, name in AQI_CLASS_NAMES.items():
        expr = F.when(v == k, F.lit(name)) if expr is None else expr.when(v == k, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def aqi_round(value: Column | str) -> Column:
    """Round half to even to an int; null, NaN and infinity give null.

    ``bround`` is banker's rounding, matching how the dashboard rounds; the
    guard keeps NaN and infinity away from the integer cast, which would fail
    under ANSI mode.
    """
    v = _col(value).cast("double")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return F.when(finite, F.bround(v, 0).try_cast("int"))


def aqi_label(value: Column | str) -> Column:
    """Class name after rounding half to even; Unknown outside 1-5."""
    return class_name(aqi_round(value))


def aqi_label_exact(value: Column | str) -> Column:
    """Class name only when the value equals a class number exactly."""
    v = _col(value).cast("double")
    expr = None
    for k, name in AQI_CLASS_NAMES.items():
        cond = v == F.lit(float(k))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(UNKNOWN))


def aqi_display(value: Column | str) -> Column:
    """Tile text such as ``3 (Moderate)``; null for a null value.

    NaN or infinity cannot be rounded to a whole number, so they give
    ``nan (Unknown)`` / ``inf (Unknown)`` rather than failing.
    """
    v = _col(value).cast("double")
    r = aqi_round(v)
    number = F.coalesce(
        r.cast("string"),
        F.when(F.isnan(v), F.lit("nan")).when(v > 0, F.lit("inf")).otherwise(F.lit("-inf")),
    )
    return F.when(v.isNotNull(), F.concat(number, F.lit(" ("), class_name(r), F.lit(")")))
