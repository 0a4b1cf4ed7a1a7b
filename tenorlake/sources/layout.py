"""Storage layout and commit protocol for versioned Parquet tables.

Overwriting Parquet in place deletes the old files before the new ones exist, so a job that fails
midway loses data. To avoid this, files are immutable. Spark writes changed partitions to a new
folder, and a small JSON manifest then records which folders make up the table::

    <table>/data/<write id>/lake_period=202401/part-*.parquet
    <table>/_versions/0000000007.json

Readers see the previous version until the manifest is published.
"""

import dataclasses
import datetime as dt
import json
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.operators.selection import conform_to_schema, filter_date_range
from tenorlake.storage import Folder

# Integer-dividing a yyyymmdd date by these gives its partition label: yyyy, yyyymm or yyyymmdd.
PERIOD_DIVISORS = {"year": 10_000, "month": 100, "day": 1}

Transform = Callable[[DataFrame], DataFrame]

_UNDATED_PERIOD = 0
_PERIOD_COLUMN = "lake_period"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first. This write was not committed and can be retried."""


@dataclasses.dataclass(frozen=True)
class StagedWrite:
    """Data that has been written to storage but not yet committed to the table."""

    write_id: str
    labels: frozenset[int]
    rows: DataFrame


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot mapping partitions to write IDs. Version 0 means the table does not exist.

    A table created from an external dataset also includes the rows of that ``base``, except for
    the migrated partitions listed in ``moved``. ``steps`` lists the steps ``run_id`` has committed.
    """

    number: int
    columns: str
    dated_by: str | None
    period: str
    partitions: dict[int, list[str]] = dataclasses.field(default_factory=dict)
    base: str | None = None
    moved: list[int] = dataclasses.field(default_factory=list)
    run_id: str | None = None
    steps: list[str] = dataclasses.field(default_factory=list)

    def label_of(self, date: dt.date) -> int:
        return (date.year * 10_000 + date.month * 100 + date.day) // PERIOD_DIVISORS[
            self.period
        ]

    def label_column(self) -> Column:
        if self.dated_by is None:
            return F.lit(_UNDATED_PERIOD)
        date_col = f"`{self.dated_by}`"
        yyyymmdd = (
            f"year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col})"
        )
        return F.expr(
            f"nvl(({yyyymmdd}) DIV {PERIOD_DIVISORS[self.period]}, {_UNDATED_PERIOD})"
        )

    def first_day(self, label: int) -> dt.date:
        yyyymmdd = label * PERIOD_DIVISORS[self.period]
        return dt.date(
            yyyymmdd // 10_000, yyyymmdd // 100 % 100 or 1, yyyymmdd % 100 or 1
        )

    def inherited(self, labels: Iterable[int]) -> set[int]:
        """Return the partitions in ``labels`` that are still read from the base dataset."""
        return set(labels).difference(self.moved) if self.base else set()

    def may_hold(self, labels: Collection[int]) -> bool:
        return bool(self.partitions.keys() & labels or self.inherited(labels))

    def changed(
        self, replaced_labels: Collection[int], staged: StagedWrite
    ) -> "Version":
        """Return a copy with the ``replaced_labels`` partitions dropped, then ``staged`` added."""
        partitions = {
            label: ids
            for label, ids in self.partitions.items()
            if label not in replaced_labels
        }
        for label in staged.labels:
            partitions[label] = [*partitions.get(label, ()), staged.write_id]
        migrated_labels = sorted({*self.moved, *self.inherited(replaced_labels)})
        return dataclasses.replace(self, partitions=partitions, moved=migrated_labels)


class TableFiles:
    """Reads and writes the data files and version manifests of one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = Folder(spark, f"{path}/_versions")

    def latest(self) -> Version | None:
        name = self._versions.last_name("*.json")
        if name is None:
            return None
        manifest = json.loads(self._versions.read_text(name))
        manifest["partitions"] = {
            int(label): ids for label, ids in manifest["partitions"].items()
        }
        return Version(**manifest)

    def publish(self, pending: Version) -> None:
        """Commit ``pending`` as the next version, failing if another writer committed first."""
        version = dataclasses.replace(pending, number=pending.number + 1)
        manifest_json = json.dumps(dataclasses.asdict(version))
        try:
            self._versions.publish_text(f"{version.number:010d}.json", manifest_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(f"another job changed {self.path}") from error

    def write(
        self, version: Version, df: DataFrame, row_filter: Transform | None = None
    ) -> StagedWrite:
        """Stage ``df`` as new Parquet files, applying ``row_filter`` within the write tasks."""
        write_id = uuid.uuid4().hex
        sort_cols = [_PERIOD_COLUMN]
        output_df = df.withColumn(_PERIOD_COLUMN, version.label_column())
        if version.dated_by is not None:
            # Rebalancing coalesces small partitions into few files and splits large ones across
            # tasks. Sorting lets date filters skip row groups.
            output_df = output_df.hint("rebalance", _PERIOD_COLUMN)
            sort_cols = [_PERIOD_COLUMN, version.dated_by]
        filtered_df = row_filter(output_df) if row_filter else output_df
        output_df = conform_to_schema(
            filtered_df, f"{version.columns}, {_PERIOD_COLUMN} long"
        ).sortWithinPartitions(*sort_cols)
        output_df.write.partitionBy(_PERIOD_COLUMN).parquet(
            f"{self.path}/data/{write_id}"
        )
        labels = self._labels_in(write_id)
        folders = [self._folder(write_id, label) for label in labels]
        return StagedWrite(write_id, frozenset(labels), self._load(version, folders))

    def scan(self, version: Version, labels: Collection[int]) -> DataFrame:
        """Read the partitions in ``labels``, including any rows still in the base dataset."""
        managed_df = self._own_rows(version, labels)
        base_labels = version.inherited(labels)
        if not base_labels:
            return managed_df
        base_df = self._load(version, [version.base])
        min_label = min(base_labels)
        max_label = max(base_labels)
        if version.label_of(dt.date.min) <= min_label and max_label <= version.label_of(
            dt.date.max
        ):
            # Unlike the label filter, date predicates are pushed down to skip Parquet row groups.
            date_expr, start, end = f"date(`{version.dated_by}`)", *map(
                version.first_day, (min_label, max_label)
            )
            base_df = base_df.filter(f"{date_expr} >= DATE '{start}'")
            base_df = base_df.filter(
                f"{date_expr} < DATE '{end}' + INTERVAL 1 {version.period}"
            )
        return managed_df.unionByName(
            base_df.filter(version.label_column().isin(sorted(base_labels)))
        )

    def scan_dates(self, version: Version, dates_df: DataFrame) -> DataFrame:
        """Read the rows matching the distinct ``asof_dt`` values in ``dates_df`` via a semi-join.

        The broadcast size is bounded by the number of calendar dates. Filtering on that range also
        provides the predicate that Spark requires to apply dynamic partition pruning.
        """
        valid_dates_df = filter_date_range(
            dates_df.select("asof_dt"), dt.date.min, dt.date.max
        )
        valid_dates_df = valid_dates_df.toDF(version.dated_by)
        lookup_df = F.broadcast(
            valid_dates_df.select(version.label_column(), "*").toDF("_label", "_day")
        )
        date_matches = F.col(version.dated_by).cast("date") == F.col("_day")
        folders = self._folders(version, version.partitions)
        # Partition discovery must ignore the parent write ID folders, which are not key=value.
        reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
        reader = reader.schema(f"{version.columns}, {_PERIOD_COLUMN} long")
        managed_df = reader.option("basePath", self.path).parquet(*folders)
        matched_df = managed_df.join(
            lookup_df, date_matches & (F.col(_PERIOD_COLUMN) == F.col("_label")), "semi"
        ).drop(_PERIOD_COLUMN)
        if version.base is None:
            return matched_df
        return matched_df.unionByName(
            self._base_rows(version).join(lookup_df, date_matches, "semi")
        )

    def scan_range(
        self,
        version: Version,
        min_label: float = -math.inf,
        max_label: float = math.inf,
    ) -> DataFrame:
        """Read a partition range plus all unmigrated base rows, which a date filter can prune."""
        labels = [
            label for label in version.partitions if min_label <= label <= max_label
        ]
        if version.base is None:
            return self._own_rows(version, labels)
        base_df = self._base_rows(version)
        return (
            self._own_rows(version, labels).unionByName(base_df) if labels else base_df
        )

    def holds_other_data(self) -> bool:
        """Return whether the path contains data that is not part of the table layout."""
        folder = Folder(self.spark, self.path)
        return folder.is_file() or not {"data", "_versions"}.issuperset(
            folder.names("*")
        )

    def retired_folders(self) -> list[str]:
        version = self.latest()
        write_ids = (
            Folder(self.spark, f"{self.path}/data").names("*") if version else []
        )
        return [
            self._folder(write_id, label)
            for write_id in write_ids
            for label in self._labels_in(write_id)
            if write_id not in version.partitions.get(label, ())
        ]

    def _base_rows(self, version: Version) -> DataFrame:
        base_df = self._load(version, [version.base])
        return (
            base_df.filter(~version.label_column().isin(version.moved))
            if version.moved
            else base_df
        )

    def _own_rows(self, version: Version, labels: Iterable[int]) -> DataFrame:
        return self._load(version, self._folders(version, labels))

    def _folders(self, version: Version, labels: Iterable[int]) -> list[str]:
        entries = [
            (write_id, label)
            for label in labels
            for write_id in version.partitions.get(label, ())
        ]
        return [self._folder(*entry) for entry in entries]

    def _folder(self, write_id: str, label: int) -> str:
        return f"{self.path}/data/{write_id}/{_PERIOD_COLUMN}={label}"

    def _labels_in(self, write_id: str) -> list[int]:
        names = Folder(self.spark, f"{self.path}/data/{write_id}").names(
            f"{_PERIOD_COLUMN}=*"
        )
        return [int(name.removeprefix(f"{_PERIOD_COLUMN}=")) for name in names]

    def _load(self, version: Version, paths: Sequence[str]) -> DataFrame:
        df = self.spark.read.schema(version.columns).parquet(*paths)
        return df if paths else df.limit(0)
