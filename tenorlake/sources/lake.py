"""Keyed Parquet tables with atomic merges.

A merge is an anti-join and a union over only the date partitions that the batch affects. See
:mod:`tenorlake.sources.layout` for the commit protocol that makes it atomic.
"""

import copy
import dataclasses
import datetime as dt
import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.operators.keyed import (
    validate_key,
    drop_exact_duplicates,
    deduplicate_keep_last,
    anti_join_on_key,
)
from tenorlake.operators.selection import (
    DateLike,
    as_date,
    conform_to_schema,
    is_on_dates,
    filter_date_range,
)
from tenorlake.runtime import (
    ROWS_PER_TASK,
    materialize,
    with_shuffle_partitions_for_load,
)
from tenorlake.sources.layout import (
    PERIOD_DIVISORS,
    TableFiles,
    Transform,
    Version,
    StagedWrite,
)
from tenorlake.storage import Folder
from tenorlake.tables import TableSpec

log = logging.getLogger(__name__)


class Table:
    """A table in a lake. Each write is atomic and creates the table if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        period: str = "month",
        run_id: str | None = None,
        step: str | None = None,
    ):
        if period not in PERIOD_DIVISORS:
            raise ValueError(
                f"period must be one of {list(PERIOD_DIVISORS)}, not {period!r}"
            )
        self.spark = spark
        self.path = path
        self.spec = spec
        self.period = period
        self.run_id = run_id
        self.step = step
        self._files = TableFiles(spark, path)

    def exists(self) -> bool:
        return self._files.latest() is not None

    def is_adopted(self) -> bool:
        """Return whether the table still references the base dataset from :meth:`start_from`."""
        return self._current().base is not None

    def through(self, files: TableFiles) -> "Table":
        """Return a copy of this table that uses ``files`` for reads and writes."""
        table = copy.copy(self)
        table._files = files
        return table

    def read(
        self, start: DateLike | None = None, end: DateLike | None = None
    ) -> DataFrame:
        """Read the current version, optionally filtered to an inclusive date range."""
        version = self._existing()
        if start is None and end is None:
            return self._files.scan_range(version)
        min_label = version.label_of(as_date(start) or dt.date.min)
        max_label = version.label_of(as_date(end) or dt.date.max)
        df = self._files.scan_range(version, min_label, max_label)
        return filter_date_range(df, start, end, version.dated_by)

    def read_dates(self, dates: Collection[dt.date]) -> DataFrame:
        """Read the rows for ``dates`` from the current version."""
        version = self._existing()
        df = self._files.scan(version, {version.label_of(date) for date in dates})
        return df.filter(is_on_dates(dates, version.dated_by))

    def read_on(self, dates_df: DataFrame) -> DataFrame:
        """Read the rows matching ``dates_df``, a stored table of distinct ``asof_dt`` values.

        Uses dynamic partition pruning instead of collecting the dates.
        """
        return self._files.scan_dates(self._existing(), dates_df)

    def last_date(self) -> dt.date | None:
        """Return the latest stored date, or ``None`` if no row has a date."""
        version = self._current()
        df = self._files.scan_range(version, max(version.partitions, default=0))
        return df.agg(F.max(version.dated_by).cast("date")).first()[0]

    def start_from(self, path: str) -> None:
        """Create the table on top of an existing Parquet dataset, without copying or modifying it.

        The dataset must remain at ``path``. Each partition is migrated into the lake the first
        time it is rewritten (copy-on-write).
        """
        version = self._current()
        source = Folder(self.spark, path)
        if version.number:
            raise FileExistsError(f"the table {self.path} exists already")
        if not source.exists():
            raise FileNotFoundError(path)
        self._files.publish(dataclasses.replace(version, base=source.uri()))

    def overwrite(self, df: DataFrame) -> None:
        """Replace the entire contents of the table with ``df``."""
        version = self._current()
        if not self._done_before(version):
            truncated = dataclasses.replace(version, partitions={}, base=None, moved=[])
            self._publish(truncated.changed([], self._files.write(version, df)))

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for duplicates. The caller must ensure the keys are new."""
        with self.appending(df):
            pass

    @contextmanager
    def appending(self, df: DataFrame) -> Iterator[DataFrame]:
        """Stage ``df`` and yield its rows, committing the append only if the block succeeds."""
        version = self._current()
        staged = self._files.write(version, df)
        yield staged.rows
        if not self._done_before(version):
            self._commit(version, [], staged)

    def upsert(self, batch_df: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
        """Deduplicate a batch by key and :meth:`merge` it into the table.

        Keeps the last row per key, ordered by ``order_by``. Without ``order_by``, exact duplicates
        are dropped and conflicting rows fail the job. The batch must have all of the table's
        columns, in any order, and no extra columns other than those in ``order_by``.
        """
        key = self.spec.key
        validate_key(batch_df, key)
        expected = conform_to_schema(batch_df, self._current().columns).columns
        unknown = [
            name for name in batch_df.columns if name not in (*expected, *order_by)
        ]
        if unknown:
            raise ValueError(f"the table {self.path} has no columns {unknown}")
        deduplicated_df = (
            deduplicate_keep_last(batch_df, key, order_by)
            if order_by
            else drop_exact_duplicates(batch_df, key)
        )
        return self.merge(deduplicated_df)

    def merge(
        self,
        df: DataFrame,
        delete: DataFrame | None = None,
        *,
        sift: Transform | None = None,
        check: Callable[[], None] = lambda: None,
    ) -> DataFrame:
        """Update matching rows and insert new ones from ``df``, which must have unique keys.

        Keys containing nulls never match. ``delete`` lists existing rows to remove in the same
        commit. The batch is computed once and returned materialized for downstream use. Each
        affected partition is scanned once and written once.

        ``sift`` is a row filter applied within the write tasks. ``check`` is a validation callback
        that runs afterwards; if it raises, the table is left unchanged.
        """
        version, key = self._current(), self.spec.key
        if not (version.partitions or version.base):
            staged = self._files.write(version, df, sift)
            check()
            if not self._done_before(version):
                self._commit(version, [], staged)
            return staged.rows
        batch_df = materialize(
            conform_to_schema(sift(df) if sift else df, version.columns), self.spark
        )
        check()
        if self._done_before(version):
            return batch_df
        keys_df = batch_df.select(*key)
        labels_df = batch_df.select(version.label_column())
        if delete is not None:
            keys_df = keys_df.unionByName(delete.select(*key))
            labels_df = labels_df.union(delete.select(version.label_column()))
        if self.spec.dated_by != version.dated_by:
            # The merge key does not determine the partition, so search all of them for matches.
            matched_df = self._files.scan_range(version).join(
                keys_df, list(key), "left_semi"
            )
            labels_df = labels_df.union(matched_df.select(version.label_column()))
        partition_counts = dict(
            labels_df.toDF("label").groupBy("label").count().collect()
        )
        if labels := set(partition_counts):
            existing_df = self._files.scan(version, labels)
            row_count = existing_df.count() + sum(partition_counts.values())
            retained_df = anti_join_on_key(
                with_shuffle_partitions_for_load(existing_df, row_count, ROWS_PER_TASK),
                keys_df,
                key,
            )
            self._commit(
                version,
                labels,
                self._files.write(version, retained_df.unionByName(batch_df)),
            )
        return batch_df

    def replace_dates(self, df: DataFrame, dates: Collection[dt.date]) -> None:
        """Overwrite the data for ``dates`` with ``df``, ignoring input rows for other dates."""
        version = self._current()
        if not self._done_before(version):
            is_replaced = is_on_dates(dates, version.dated_by)
            labels = set(map(version.label_of, dates))
            retained_df = self._files.scan(version, labels).filter(~is_replaced)
            batch_df = conform_to_schema(df.filter(is_replaced), version.columns)
            self._commit(
                version, labels, self._files.write(version, retained_df.union(batch_df))
            )

    def fold(
        self, df: DataFrame, aggregate: Transform, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Aggregate ``df`` into the table; ``aggregate`` must reduce its input to one row per key.

        Returns the stored rows of every group present in ``df``. ``group_by`` defaults to the key.
        """
        version = self._current()
        staged = self._files.write(version, aggregate(df))
        if not version.may_hold(staged.labels):
            self._commit(version, [], staged)
            return staged.rows
        stored_df = self._files.scan(version, staged.labels)
        if not self._done_before(version):
            combined = self._files.write(
                version, aggregate(stored_df.unionByName(staged.rows))
            )
            self._commit(version, staged.labels, combined)
            stored_df = combined.rows
        return stored_df.join(staged.rows, list(group_by or self.spec.key), "left_semi")

    def _current(self) -> Version:
        initial_version = Version(0, self.spec.columns, self.spec.dated_by, self.period)
        return self._files.latest() or initial_version

    def _existing(self) -> Version:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return version

    def _done_before(self, version: Version) -> bool:
        already_committed = self.run_id == version.run_id and self.step in version.steps
        if already_committed:
            log.info(
                "run %s has written %s to %s already", self.run_id, self.step, self.path
            )
        return already_committed

    def _commit(
        self, version: Version, replaced_labels: Collection[int], staged: StagedWrite
    ) -> None:
        """Commit a version that drops the ``replaced_labels`` partitions and adds ``staged``."""
        if replaced_labels or staged.labels or not version.number:
            self._publish(version.changed(replaced_labels, staged))

    def _publish(self, pending: Version) -> None:
        if self.run_id is not None and self.step is not None:
            prior_steps = pending.steps if pending.run_id == self.run_id else []
            pending = dataclasses.replace(
                pending, run_id=self.run_id, steps=[*prior_steps, self.step]
            )
        self._files.publish(pending)
        log.info("%s is at version %d", self.path, pending.number + 1)


@dataclasses.dataclass(frozen=True)
class Lake:
    """A collection of tables under one root folder.

    ``daily_period`` and ``intraday_period`` set the partition granularity of new tables (year,
    month or day). Finer partitions reduce the amount of data that a small merge rewrites.

    Setting ``run_id`` and ``step`` makes writes idempotent: each table is written at most once per
    step, so a retry creates no duplicates. A run may have any number of steps.
    """

    spark: SparkSession
    root: str
    daily_period: str = "month"
    intraday_period: str = "day"
    run_id: str | None = None
    step: str | None = None

    def table(self, spec: TableSpec) -> Table:
        path = f"{self.root}/{spec.zone}/{spec.name}"
        period = self.intraday_period if spec.intraday else self.daily_period
        return Table(self.spark, path, spec, period, self.run_id, self.step)

    def read(
        self,
        spec: TableSpec,
        start: DateLike | None = None,
        end: DateLike | None = None,
    ) -> DataFrame:
        return self.table(spec).read(start, end)

    def retired_folders(self) -> list[str]:
        """List the data folders that are not referenced by any table's current version.

        They are never deleted automatically, because running queries may still be reading them.
        They can be removed while there are no active writes to the lake.
        """
        return [
            folder
            for zone in Folder(self.spark, self.root).names("*")
            for name in Folder(self.spark, f"{self.root}/{zone}").names("*")
            for folder in TableFiles(
                self.spark, f"{self.root}/{zone}/{name}"
            ).retired_folders()
        ]

    def for_run(self, run_id: str | None, step: str) -> "Lake":
        return dataclasses.replace(self, run_id=run_id, step=step)


def upsert(
    batch_df: DataFrame,
    path: str,
    key: Sequence[str],
    order_by: Sequence[str] = (),
    period: str = "month",
) -> Table:
    """Upsert a DataFrame into the table at ``path`` by key, creating the table if needed.

    A new table uses the batch's schema without the non-key ``order_by`` columns, and is partitioned
    by the first date column in the key, if any. See :meth:`Table.upsert` for details.
    """
    validate_key(batch_df, key)
    if TableFiles(batch_df.sparkSession, path).holds_other_data():
        raise FileExistsError(
            f"{path} holds other data; adopt it with Table.start_from"
        )
    column_types = dict(batch_df.dtypes)
    spec = TableSpec(
        name=path,
        zone="",
        columns=batch_df.drop(*set(order_by).difference(key))
        .schema.toNullable()
        .toDDL(),
        key=tuple(key),
        dated_by=next((name for name in key if column_types[name] == "date"), None),
    )
    table = Table(batch_df.sparkSession, path, spec, period)
    table.upsert(batch_df, order_by)
    return table
