"""Import Parquet tables written by other tools into a lake."""

from collections.abc import Mapping

from pyspark.sql.types import LongType

from tenorlake.operators.selection import conform_to_schema
from tenorlake.sources.lake import Table

_NANOS_AS_LONG = "spark.sql.legacy.parquet.nanosAsLong"
_NANOS_PER_DAY = 86_400 * 10**9


def import_parquet(
    table: Table, path: str, column_mapping: Mapping[str, str] | None = None
) -> None:
    """Upsert daily Parquet data, renaming and casting columns to match the table schema.

    The date column may hold timestamps, including pandas nanosecond timestamps, which Spark can
    only read as longs. Columns outside the table schema, such as a stored index, are dropped.
    """
    # Use a separate session so these settings do not affect the caller's other queries.
    session = table.spark.newSession()
    session.conf.set(_NANOS_AS_LONG, "true")
    session.conf.set("spark.sql.session.timeZone", "UTC")
    df = session.read.parquet(path).withColumnsRenamed(dict(column_mapping or {}))
    date_col = table.spec.dated_by
    if isinstance(df.schema[date_col].dataType, LongType):
        epoch_days = (
            f"({date_col} - pmod({date_col}, {_NANOS_PER_DAY})) DIV {_NANOS_PER_DAY}"
        )
        df = df.selectExpr(
            f"* EXCEPT ({date_col})", f"date_from_unix_date({epoch_days}) AS {date_col}"
        )
    table.upsert(conform_to_schema(df, table.spec.columns))
