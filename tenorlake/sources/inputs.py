"""Plain Parquet inputs, laid out as ``<data_dir>/<table name>.parquet`` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.runtime import new_scratch_path
from tenorlake.sources.lake import Lake
from tenorlake.storage import Folder
from tenorlake.tables import TableSpec


def input_path(data_dir: str, spec: TableSpec) -> str:
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read an input table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(spec.columns).parquet(input_path(data_dir, spec))


def stream_parquet(
    spark: SparkSession, path: str, spec: TableSpec, max_bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Stream the Parquet files at ``path``, so that a backlog is processed in micro-batches."""
    if Folder(spark, path).is_file():
        # The file source only accepts directories and globs, so match a single file with a glob.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    # By default Spark skips files modified more than a week before the newest one it has seen.
    reader = spark.readStream.schema(spec.columns).option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(path)


def stream_input(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    return stream_parquet(spark, input_path(data_dir, spec), spec)


def create_scratch_lake(
    spark: SparkSession,
    data_dir: str | None = None,
    *seed_tables: TableSpec,
    period: str = "year",
) -> Lake:
    """Create a temporary lake for the application's lifetime, seeded with the given input tables.

    Yearly partitions suit full-history jobs. Use a finer ``period`` for jobs that merge a few days.
    """
    intraday_period = "month" if period == "year" else period
    lake = Lake(spark, new_scratch_path(spark, "lake"), period, intraday_period)
    for spec in seed_tables:
        lake.table(spec).start_from(input_path(data_dir, spec))
    return lake
