"""Arithmetic on timezone-naive timestamps.

``date_trunc`` and ``unix_micros`` use the session time zone and shift timestamps that fall into a
daylight-saving gap. These expressions operate directly on ``timestamp_ntz`` to avoid that.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


def timestamp_to_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01."""
    return F.expr(
        f"(`{column}` - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL '0.000001' SECOND"
    )


def time_bucket(column: str, minutes: int | str) -> Column:
    """Return a timestamp's bucket index. ``minutes`` is the width, as a number or column name."""
    minutes_sql = f"(`{column}` - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL '1' MINUTE"
    return F.expr(f"{minutes_sql} DIV {minutes}")


def hour_start(column: str) -> Column:
    midnight_sql = f"CAST(CAST(`{column}` AS DATE) AS TIMESTAMP_NTZ)"
    return F.expr(f"{midnight_sql} + make_dt_interval(0, hour(`{column}`))")
