"""Event-time expressions that don't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, date_from_unix_date, lit, pmod, unix_micros

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(instant: Column) -> Column:
    micros = unix_micros(instant)
    return date_from_unix_date(
        ((micros - pmod(micros, lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    )


def is_late(rated_at: Column, received_at: Column) -> Column:
    """Return whether an event arrived more than an hour after its event time, or false if either time is null."""
    return coalesce(
        unix_micros(received_at) - unix_micros(rated_at) > MICROS_PER_HOUR, lit(False)
    )
