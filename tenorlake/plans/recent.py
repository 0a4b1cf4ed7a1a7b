"""Cache an adopted table's recent base data so a refresh's reads and merges share one scan.

The base data that a table was initialized from is not partitioned by date, so reading or merging a
few days may require a full scan. It is immutable, so one copy of its latest periods can be reused
for the whole run.
"""

import dataclasses
import datetime as dt
import math
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenorlake.operators.selection import filter_date_range
from tenorlake.runtime import new_scratch_path
from tenorlake.sources.lake import Lake, Table
from tenorlake.sources.layout import TableFiles, Version
from tenorlake.tables import TableSpec


@dataclasses.dataclass(frozen=True, kw_only=True)
class RecentLake(Lake):
    """A lake that caches adopted base rows from ``since`` onward for the tables in ``fetched``.

    Reads and writes give the same results as on the underlying lake, including for earlier dates.
    """

    since: dt.date
    fetched: Mapping[TableSpec, TableFiles]

    @classmethod
    def of(cls, lake: Lake, since: dt.date) -> "RecentLake":
        return cls(**vars(lake), since=since, fetched={})

    def fetch(self, spec: TableSpec) -> "RecentLake":
        """Cache a table's recent base rows. Its own partitions can be pruned and need no cache."""
        table = self.table(spec)
        if not table.is_adopted():
            return self
        cache = _RecentFileCache(self.spark, table.path, self.since)
        return dataclasses.replace(self, fetched={**self.fetched, spec: cache})

    def table(self, spec: TableSpec) -> Table:
        table = super().table(spec)
        return table.through(self.fetched[spec]) if spec in self.fetched else table


class _RecentFileCache(TableFiles):
    """Adopted table files with a scratch copy of the base, starting at the period of ``since``."""

    def __init__(self, spark: SparkSession, path: str, since: dt.date):
        super().__init__(spark, path)
        version = self.latest()
        observation = Observation()
        self._first = version.label_of(since)
        self._copy = new_scratch_path(spark, "recent")
        start = version.first_day(self._first)
        recent_df = filter_date_range(
            self._base_rows(version), start, column=version.dated_by
        )
        labels = F.collect_set(version.label_column()).alias("labels")
        recent_df.observe(observation, labels).write.parquet(self._copy)
        self._labels = observation.get["labels"]

    def scan(self, version: Version, labels: Collection[int]) -> DataFrame:
        pruned_version = (
            self._narrowed(version, min(labels), max(labels)) if labels else version
        )
        return super().scan(pruned_version, labels)

    def scan_range(
        self, version: Version, first: float = -math.inf, last: float = math.inf
    ) -> DataFrame:
        return super().scan_range(self._narrowed(version, first, last), first, last)

    def _narrowed(self, version: Version, first: float, last: float) -> Version:
        """Return ``version`` with the smallest base that covers the partition label range."""
        if first < self._first:
            return version
        needs_base = any(
            first <= label <= last for label in version.inherited(self._labels)
        )
        return dataclasses.replace(version, base=self._copy if needs_base else None)
