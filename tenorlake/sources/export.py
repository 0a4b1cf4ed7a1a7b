"""Publish a lake's current tables as plain Parquet, which any tool can read.

An export is fully staged under ``_drafts`` before it is moved to its destination. Existing output
is archived under ``_replaced``, since the library only deletes data that it has just created.
"""

import dataclasses
import functools
import uuid

from pyspark.sql import DataFrame, SparkSession

from tenorlake.conventions import STANDARD_DAYS
from tenorlake.operators.reshape import unpivot_currencies
from tenorlake.operators.selection import Currencies, DateLike, as_list
from tenorlake.runtime import materialize, run_concurrently
from tenorlake.sources.lake import Lake
from tenorlake.sources.readers import read_carry, read_forward, read_spot
from tenorlake.storage import Folder
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN

# Each table's directory, relative to the export root.
EXPORT_FOLDERS = {
    EXCHANGE_RATE: "raw/fx/daily",
    FX_CARRY: "features/fx/daily",
    FX_RETURN: "asset_returns/daily",
}
MATRIX_NAMES = ("spot", "forward", "carry")


def export_lake(lake: Lake, path: str) -> dict[str, str]:
    """Write the current rates, carry and returns as plain Parquet and return each table's path.

    Another lake can be bootstrapped from these paths with ``Table.start_from``.
    """
    names = {
        spec: f"{folder}/{spec.name}.parquet" for spec, folder in EXPORT_FOLDERS.items()
    }
    _publish(lake.spark, path, {name: lake.read(spec) for spec, name in names.items()})
    return {spec.name: f"{path}/{name}" for spec, name in names.items()}


def export_matrices(
    lake: Lake,
    path: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    tenor_days: int = STANDARD_DAYS,
    units_per_usd: bool = True,
) -> None:
    """Write spot, forward and carry as wide tables with a row per date and a column per currency.

    If ``currencies`` is omitted, each table infers them from its data. Duplicate keys fail the job.
    """
    lake = dataclasses.replace(lake, spark=_case_sensitive_session(lake.spark))
    read_args = (lake, start, end, as_list(currencies))
    matrices = (
        read_spot(*read_args, units_per_usd=units_per_usd, pivot=True),
        read_forward(*read_args, tenor_days, units_per_usd=units_per_usd, pivot=True),
        read_carry(*read_args, tenor_days, pivot=True),
    )
    _publish(
        lake.spark,
        path,
        {f"{name}.parquet": df for name, df in zip(MATRIX_NAMES, matrices)},
    )


def read_matrix_cells(spark: SparkSession, path: str) -> DataFrame:
    """Unpivot exported matrices to ``matrix, asof_dt, currency, column_no, cell_value``.

    Null cells are included.
    """
    session = _case_sensitive_session(spark)
    matrices = {
        name: session.read.parquet(f"{path}/{name}.parquet") for name in MATRIX_NAMES
    }
    cells = (
        unpivot_currencies(df, "cell_value", numbered=True).selectExpr(
            f"'{name}' AS matrix", "*"
        )
        for name, df in matrices.items()
    )
    return materialize(functools.reduce(DataFrame.unionByName, cells), read_in=spark)


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a separate session that allows currency column names to differ only in case."""
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    )
    return session


def _publish(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    root = Folder(spark, path)
    export_id = uuid.uuid4().hex
    staging_paths = {
        name: f"_drafts/{export_id}-{name.rpartition('/')[2]}" for name in tables
    }
    writes = [
        functools.partial(df.write.parquet, f"{path}/{staging_paths[name]}")
        for name, df in tables.items()
    ]
    run_concurrently(spark, *writes)
    for name, staging_path in staging_paths.items():
        if Folder(spark, f"{path}/{name}").exists():
            root.move_child(name, f"_replaced/{export_id}/{name}")
        root.move_child(staging_path, name)
