"""Time helpers: epoch seconds to naive UTC timestamps and the forecast horizon.

Timestamps are ``timestamp_ntz`` built by interval arithmetic from the epoch,
so no session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard's forecast horizon in minutes.
HORIZON_MINUTES = 10

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_time(epoch_seconds: Column | str) -> Column:
    """1970-01-01 00:00:00 plus the given seconds, as ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(epoch_seconds), F.expr(_EPOCH_NTZ))


def time_to_epoch(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp, rounded down (UTC instants)."""
    return F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(1_000_000)).cast("bigint")


def shift_epoch(epoch_seconds: Column | str, minutes: int = HORIZON_MINUTES) -> Column:
    """Epoch seconds moved ``minutes`` ahead."""
    return _col(epoch_seconds) + F.lit(60 * minutes)


def shift_time(ts: Column | str, minutes: int = HORIZON_MINUTES) -> Column:
    """A timestamp moved ``minutes`` ahead (no time zone involved for ``timestamp_ntz``)."""
    return F.timestamp_add("MINUTE", F.lit(minutes), _col(ts))


def utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone."""
    return F.to_date(epoch_to_time(epoch_seconds))
