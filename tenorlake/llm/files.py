"""Write binary files from tasks to shared storage and commit them through a manifest.

Each task attempt uses unique file names and returns one row per completed file. Spark commits those
rows as the directory's manifest, so files from failed or duplicate attempts are never read.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenorlake.storage import Folder

MANIFEST_DIR = "manifest"


def resolve_output_dir(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of ``path``, or raise ``FileExistsError`` if it has a manifest."""
    if has_manifest(spark, path):
        raise FileExistsError(f"{path} has already been written")
    return Folder(spark, path).uri()


def has_manifest(spark: SparkSession, path: str) -> bool:
    return Folder(spark, f"{path}/{MANIFEST_DIR}").exists()


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's manifest and add the absolute ``uri`` of each ``file``."""
    base_uri = Folder(spark, path).uri()
    manifest = spark.read.parquet(f"{base_uri}/{MANIFEST_DIR}")
    return manifest.withColumn("uri", F.concat(F.lit(f"{base_uri}/"), "file"))


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a file listing so that each task reads one file."""
    numbered = files.withColumn("_task", F.row_number().over(Window.orderBy("uri")) - 1)
    return numbered.repartitionById(max(files.count(), 1), "_task").drop("_task")


def task_attempt_file_name(file_index: int, suffix: str) -> str:
    """Return a unique file name for the current task that sorts by partition and ``file_index``."""
    return f"part-{TaskContext.get().partitionId():07d}-{file_index:04d}-{uuid.uuid4().hex}{suffix}"


def create_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop-style URI, which is not URL-encoded."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )
