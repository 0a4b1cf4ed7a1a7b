"""Micro-batch handler that sessionizes quotes by source and currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.operators.selection import add_days
from tenorlake.operators.sequence import build_partial_sessions, merge_sessions
from tenorlake.runtime import materialize
from tenorlake.sources.lake import Lake, Table
from tenorlake.streaming.message_log import (
    SERIES_KEY,
    message_log_spec,
    unseen_messages,
)
from tenorlake.tables import TableSpec

# Maximum inactivity gap within a session, for sources that have none configured.
DEFAULT_SESSION_GAP_MINUTES = 60

SESSION_MESSAGES = message_log_spec("quoting_sessions")

# Partition by session end so that sessions new messages can extend are in the latest partitions.
QUOTING_SESSIONS = TableSpec(
    name="quoting_sessions",
    zone="intraday",
    columns="source_id bigint, currency string, session_start timestamp_ntz, "
    "session_end timestamp_ntz, messages bigint",
    key=(*SERIES_KEY, "session_end"),
    dated_by="session_end",
    intraday=True,
)


def apply_sessions(lake: Lake, feed: DataFrame, sources: DataFrame) -> None:
    """Create, extend or merge sessions from the batch's new messages."""
    table = lake.table(QUOTING_SESSIONS)
    gap_minutes_expr = f"if(max_silence_minutes > 0, max_silence_minutes, {DEFAULT_SESSION_GAP_MINUTES})"
    with unseen_messages(lake.table(SESSION_MESSAGES), feed) as messages:
        messages_with_gap = messages.join(sources, "source_id", "left").withColumn(
            "silence", F.expr(gap_minutes_expr)
        )
        partial_sessions, stale_sessions = (
            build_partial_sessions(
                messages_with_gap, SERIES_KEY, "quoted_at", "silence"
            ),
            None,
        )
        if table.exists():
            stale_sessions = _read_sessions_within_gap(table, messages_with_gap)
            partial_sessions = partial_sessions.unionByName(stale_sessions)
        table.merge(
            merge_sessions(partial_sessions, SERIES_KEY, "silence"),
            delete=stale_sessions,
        )


def _read_sessions_within_gap(table: Table, messages: DataFrame) -> DataFrame:
    """Read the stored sessions within one session gap of the time range of their series' new messages."""
    spans = messages.groupBy(*SERIES_KEY, "silence").agg(
        F.expr("min(quoted_at) AS first_at"), F.expr("max(quoted_at) AS last_at")
    )
    scan_bounds = spans.selectExpr(
        "date(min(first_at))", "ceil(max(silence) / (24 * 60))"
    )
    first_date, lookback_days = scan_bounds.first()
    stored_sessions = (
        table.read(add_days(first_date, -lookback_days))
        if first_date
        else table.read().limit(0)
    )
    gap_interval = "silence * INTERVAL '1' MINUTE"
    affected_sessions = stored_sessions.join(spans, list(SERIES_KEY)).filter(
        f"first_at - session_end <= {gap_interval} AND session_start - last_at <= {gap_interval}"
    )
    return materialize(affected_sessions.drop("first_at", "last_at"))
