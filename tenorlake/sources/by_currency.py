"""Bucketed copies of the daily tables, optimized for access by currency rather than by date.

A lake is partitioned by date, which suits merges but spreads every currency over every file. A
bucketed store costs one shuffle to write and speeds up all later reads:

- Rows are bucketed by currency. Per-currency windows, and joins between tables with the same
  bucket count, need no shuffle.
- Each bucket is sorted by currency, so a filter on a few currencies skips the other row groups
  using their min/max statistics.
- Those statistics are not very selective, since hashing scatters a bucket's codes over the
  alphabet. Each row group therefore also has a Bloom filter, which lets any Parquet reader rule
  out a code that is in range but absent.

The files are plain Parquet. Bucketing metadata is registered in the session's own catalog on first
use, so no shared metastore is required.
"""

import functools
import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tenorlake.operators.selection import DateLike, conform_to_schema, filter_date_range
from tenorlake.runtime import run_concurrently, clone_session
from tenorlake.sources.lake import Lake
from tenorlake.storage import Folder
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, TableSpec

# Stores a table's bucket count. It is written last, so it also serves as the success marker.
_BUCKETS_FILE = "_buckets"

# By default Spark shuffles tables bucketed on a subset of the join keys, to avoid skew. The rows
# per currency are bounded by the calendar, so skew is not a concern here.
_BUCKET_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class BucketedCurrencyStore:
    """Bucketed tables under one root directory. The series readers accept it in place of a lake."""

    spark: SparkSession
    root: str

    def path(self, spec: TableSpec) -> str:
        return Folder(self.spark, f"{self.root}/{spec.name}").uri()

    def write(
        self,
        spec: TableSpec,
        df: DataFrame,
        buckets: int,
        row_group_bytes: int = 16 << 20,
    ) -> None:
        """Create a table with one file per bucket. Raise ``FileExistsError`` if it exists."""
        folder = Folder(self.spark, self.path(spec))
        if folder.exists():
            raise FileExistsError(self.path(spec))
        options = {
            "parquet.block.size": row_group_bytes,
            # Parquet omits the Bloom filter for dictionary-encoded columns.
            "parquet.enable.dictionary#currency": False,
            "parquet.bloom.filter.enabled#currency": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        secondary_sort_cols = [
            name for name in reversed(spec.key) if name != "currency"
        ]
        repartitioned = conform_to_schema(df, spec.columns).repartition(
            buckets, "currency"
        )
        writer = repartitioned.write.bucketBy(buckets, "currency").sortBy(
            "currency", *secondary_sort_cols
        )
        writer.saveAsTable(
            self._catalog_name(spec), "parquet", path=self.path(spec), **options
        )
        folder.publish_text(_BUCKETS_FILE, str(buckets))

    def read(
        self,
        spec: TableSpec,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        """Read a table with its bucketing metadata, optionally within an inclusive date range."""
        name = self._catalog_name(spec)
        folder = Folder(self.spark, self.path(spec))
        if not folder.names(_BUCKETS_FILE):
            raise FileNotFoundError(f"there is no finished table at {self.path(spec)}")
        buckets = int(folder.read_text(_BUCKETS_FILE))
        location = self.path(spec).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({spec.columns}) USING parquet
                CLUSTERED BY (currency) INTO {buckets} BUCKETS LOCATION '{location}'"""
        )
        df = clone_session(self.spark, _BUCKET_JOIN_CONF).table(name)
        return (
            df if start is None and end is None else filter_date_range(df, start, end)
        )

    def _catalog_name(self, spec: TableSpec) -> str:
        return (
            f"{spec.name}_{hashlib.sha256(self.path(spec).encode()).hexdigest()[:16]}"
        )


def store_by_currency(
    lake: Lake,
    path: str,
    buckets: int | None = None,
    tables: Sequence[TableSpec] = (EXCHANGE_RATE, FX_CARRY),
) -> BucketedCurrencyStore:
    """Copy the current rates and carry to a new directory, bucketed and sorted by currency.

    Downstream jobs run one task per bucket, so aim for a few hundred megabytes per bucket. The
    bucket count defaults to the session's number of shuffle partitions.
    """
    store = BucketedCurrencyStore(lake.spark, path)
    buckets = buckets or int(lake.spark.conf.get("spark.sql.shuffle.partitions"))
    writes = [
        functools.partial(store.write, spec, lake.read(spec), buckets)
        for spec in tables
    ]
    run_concurrently(lake.spark, *writes)
    return store
