"""Collect written and dropped row counts during a write, avoiding a second scan."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

WRITTEN = "written"


class DropThresholdExceededError(RuntimeError):
    """Raised when a job's share of dropped rows exceeds the threshold. No data is committed."""


class WriteMetrics:
    """Row counts for one write. Each row's ``reason`` is null or one of the drop ``reasons``."""

    def __init__(self, reasons: Iterable[str], max_dropped_share: float = 1.0):
        self.outcomes = (WRITTEN, *reasons)
        self.max_dropped_share = max_dropped_share
        self._observation = Observation()

    def sift(self, df: DataFrame) -> DataFrame:
        """Observe row counts by outcome and filter out rows with a drop reason.

        Call this after the last shuffle, where Spark counts each task once. An earlier stage would
        be double-counted if it were retried after an executor loss.
        """
        outcome = F.coalesce("reason", F.lit(WRITTEN))
        count_exprs = [
            F.count_if(outcome == name).alias(name) for name in self.outcomes
        ]
        return df.observe(self._observation, *count_exprs).filter("reason IS NULL")

    def counts(self) -> dict[str, int]:
        """Return row counts by outcome. Call this after the write completes."""
        # Spark optimizes the observation away when it determines that its input is empty.
        observed_counts = (
            self._observation.get if self._observation._jo.getRow().length() else {}
        )
        return dict.fromkeys(self.outcomes, 0) | observed_counts

    def check(self) -> None:
        counts = self.counts()
        total = sum(counts.values())
        if total - counts[WRITTEN] > self.max_dropped_share * total:
            raise DropThresholdExceededError(
                f"more than {self.max_dropped_share:.1%} were dropped: {counts}"
            )
