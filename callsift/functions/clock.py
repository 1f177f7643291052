"""UTC time bucketing, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_start(ts: Column, seconds: int, later: Column | int = 0) -> Column:
    """Truncate ``ts`` to the start of its UTC period, then shift it by ``later`` periods."""
    epoch_secs = unix_seconds(ts)
    return timestamp_seconds(
        epoch_secs - pmod(epoch_secs, lit(seconds)) + later * seconds
    )


def utc_date(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))
