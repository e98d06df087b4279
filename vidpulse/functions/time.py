"""Local wall-clock expressions.

Epoch values are turned into TIMESTAMP_NTZ wall-clock values of an explicit
zone with ``convert_timezone``. Fields read from such values (hour, weekday,
text) do not depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone the tracked site's audience lives in (UTC+8, no daylight saving).
DEFAULT_TZ = "+08:00"

# Spark's timestamp range, 0001-01-01 00:00:00 to 9999-12-31 23:59:59.999 UTC,
# in epoch seconds and milliseconds. Log fields may hold any 64-bit value;
# times outside this range cannot be placed on a calendar or in a window.
MIN_EPOCH_S, MAX_EPOCH_S = -62135596800, 253402300799
MIN_EPOCH_MS, MAX_EPOCH_MS = MIN_EPOCH_S * 1000, MAX_EPOCH_S * 1000 + 999


def in_time_range(epoch: Column, unit: str = "ms") -> Column:
    """Whether an epoch value (``unit`` 'ms' or 's') lies in Spark's timestamp range."""
    low, high = (MIN_EPOCH_MS, MAX_EPOCH_MS) if unit == "ms" else (MIN_EPOCH_S, MAX_EPOCH_S)
    return epoch.between(low, high)

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _utc_ntz(unit: str, amount: Column) -> Column:
    return F.timestamp_add(unit, amount, F.expr(_EPOCH_NTZ))


def local_from_seconds(epoch_s: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of an epoch-seconds value; NULL outside the timestamp range."""
    return F.when(in_time_range(epoch_s, "s"),
                  F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_ntz("SECOND", epoch_s)))


def local_from_millis(epoch_ms: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time (TIMESTAMP_NTZ) of an epoch-milliseconds value; NULL outside the timestamp range."""
    return F.when(in_time_range(epoch_ms, "ms"),
                  F.convert_timezone(F.lit("UTC"), F.lit(tz), _utc_ntz("MILLISECOND", epoch_ms)))


def calendar_seconds(epoch_s: Column) -> Column:
    """A time with the same hour and weekday in a fixed zone, for any 64-bit value: the calendar repeats every 400 years."""
    return F.pmod(epoch_s, F.lit(146097 * 86400))


def hour_label(local: Column) -> Column:
    """'HH:00' of a local wall-clock time; NULL for NULL."""
    return F.when(local.isNotNull(), F.format_string("%02d:00", F.hour(local)))


def day_type(local: Column) -> Column:
    """'weekend' for a local Saturday or Sunday, else 'workday' (holidays are not looked up); NULL for NULL."""
    weekday = F.dayofweek(local)
    return F.when(weekday.isin(1, 7), F.lit("weekend")).when(weekday.isNotNull(), F.lit("workday"))


def local_datetime_text(local: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' of a whole-second local wall-clock time."""
    return F.substring(local.cast("string"), 1, 19)


def local_clock(local: Column) -> Column:
    """'HH:mm' of a local wall-clock time; NULL for NULL."""
    return F.when(local.isNotNull(), F.format_string("%02d:%02d", F.hour(local), F.minute(local)))
