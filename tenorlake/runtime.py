"""Session set-up, scratch space and other helpers for running jobs on a cluster."""

import contextvars
import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tenorlake.storage import Folder

# A batch may touch hundreds of small date partitions. Write them on all cores, and list many
# partition directories per task.
SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}

# Spark adds a 4 MB open cost to each file, so a scan of thousands of daily partitions packs only a
# few files into each task. With a lower cost, files are packed by their actual size.
SMALL_FILE_CONF = {"spark.sql.files.openCostInBytes": "128k"}

# Performance tuning only. No result depends on the session config, including the time zone.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Share generated code across stages and the sessions cloned by streaming queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    **SMALL_PARTITION_CONF,
}

# Target number of narrow rows, such as rates, for one task to sort in a join or aggregation.
ROWS_PER_TASK = 500_000

_application_scratch_dirs: dict[str, str] = {}
_scope_scratch_dir: contextvars.ContextVar[str | None] = contextvars.ContextVar(
    "scope", default=None
)


def get_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tenorlake")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings`` to that session only."""
    session = spark.newSession()
    changed = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    inherited = {
        name: value for name, value in changed.items() if spark.conf.isModifiable(name)
    }
    for name, value in (inherited | settings).items():
        session.conf.set(name, value)
    return session


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path under ``spark.checkpoint.dir`` that lasts until its scope or application ends."""
    return f"{_scope_scratch_dir.get() or _get_application_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    with Folder(spark, _get_application_scratch_dir(spark)).temporary_child(
        "scope"
    ) as scope_dir:
        token = _scope_scratch_dir.set(scope_dir)
        try:
            yield
        finally:
            _scope_scratch_dir.reset(token)


def _get_application_scratch_dir(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    if root not in _application_scratch_dirs:
        _application_scratch_dirs[root] = Folder(spark, root).child_until_exit(
            "tenorlake"
        )
    return _application_scratch_dirs[root]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def materialize(rows: DataFrame, read_in: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table, which truncates lineage and survives executor loss.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the planner accurate
    size statistics, so later joins broadcast it exactly when it is small. A materialized aggregate
    also allows skew join optimization, which Spark never applies next to an aggregation in the same
    plan. The result is read back in the session ``read_in``, which defaults to that of ``rows``.
    """
    spark = read_in or rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    actions = [functools.partial(materialize, df) for df in dfs]
    return run_concurrently(dfs[0].sparkSession, *actions)


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before work that is compute-heavy relative to its input size.

    Adaptive execution sizes partitions by bytes alone and would coalesce such data into few tasks.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions), *keys
    )


def repartition_by_load(
    rows: DataFrame, load: int, load_per_task: int, *keys: str
) -> DataFrame:
    """Repartition by key into one partition per ``load_per_task``, with at least one per core.

    ``load`` is the total input size in the same unit. A larger input yields more partitions rather
    than larger ones, regardless of how well it compresses.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(cores, math.ceil(load / load_per_task)), *keys)


def with_shuffle_partitions_for_load(
    rows: DataFrame, load: int, load_per_task: int
) -> DataFrame:
    """Bind ``rows`` to a session with ``ceil(load / load_per_task)`` shuffle partitions.

    Spark uses a fixed number of shuffle partitions and coalesces them by compressed size, so the
    data each task sorts grows with the input. Unlike :func:`repartition_by_load`, this adds no
    shuffle: partial aggregation still reduces hot keys first, and small tables are still broadcast.
    Tables materialized from the result are read back with the same parallelism. If the current
    session already has enough parallelism, ``rows`` is returned unchanged.
    """
    spark = rows.sparkSession
    num_partitions = math.ceil(load / load_per_task)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(spark.sparkContext.defaultParallelism, shuffle_partitions):
        return rows
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    # A union runs in the session of its left input, which Spark optimizes away if it is empty.
    return (
        clone_session(spark, settings)
        .createDataFrame([], rows.schema)
        .limit(0)
        .union(rows)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]
