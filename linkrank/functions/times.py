"""Truncate timestamps to UTC calendar periods, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
)

MICROS_PER_HOUR = 3_600_000_000


def period_start(timestamp: Column | str, hours: int) -> Column:
    """Round a timestamp down to a multiple of ``hours`` since the epoch."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(hours * MICROS_PER_HOUR)))


def quarter_start(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    epoch_days = unix_seconds(period_start(timestamp, 24)) / 86_400
    return trunc(date_from_unix_date(epoch_days.cast("int")), "quarter")
