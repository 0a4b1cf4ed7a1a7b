"""Read a Parquet table's date range and row counts from its footer statistics."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tenorlake.runtime import clone_session
from tenorlake.tables import TableSpec

log = logging.getLogger(__name__)

# Aggregate pushdown requires the DataSource V2 Parquet reader and must be enabled explicitly.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def read_footer_stats(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Return one row of ``first_dt, last_dt, rows, undated_rows`` for a Parquet file or directory.

    No data pages are read, so the cost scales with file count rather than file size. Empty files,
    and row groups without dates or statistics, have no min/max values. In that case this falls back
    to scanning the date column, with the same result. The caller's session config is not modified.
    """
    footer_stats = _query_footer_stats(
        clone_session(spark, _AGGREGATE_PUSHDOWN_CONF), path, spec
    )
    try:
        footer_stats.collect()
    except (Py4JJavaError, PySparkException):
        log.warning(
            "the footers of %s do not tell its dates, so they are scanned", path
        )
        return _query_footer_stats(spark, path, spec)
    return footer_stats


def _query_footer_stats(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    df = spark.read.schema(spec.columns).parquet(path)
    date_col = spec.dated_by
    return df.selectExpr(
        f"date(min({date_col})) AS first_dt",
        f"date(max({date_col})) AS last_dt",
        "count(*) AS rows",
        f"count(*) - count({date_col}) AS undated_rows",
    )
