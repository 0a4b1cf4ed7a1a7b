"""Batch handler that alerts when a source's spot rate jumps relative to its previous quote.

Late messages are placed in event-time order. Each is compared with the preceding message, and the
following message is re-evaluated, so any alert that is no longer valid is retracted.
"""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.operators.selection import add_days, collect_dates
from tenorlake.operators.sequence import with_previous_value
from tenorlake.runtime import materialize, run_concurrently
from tenorlake.sources.feed import MESSAGE_ORDER, filter_spot_messages
from tenorlake.sources.lake import Lake
from tenorlake.streaming.message_log import (
    SERIES_KEY,
    message_log_spec,
    unseen_messages,
)
from tenorlake.tables import TableSpec

ALERT_MESSAGES = message_log_spec("jump_alerts")

_MAX_DATE_ORDINAL = dt.date.max.toordinal()

# Daily bitmask of the hours in which a series has logged messages. This small index locates
# adjacent messages of any age without scanning the log.
ACTIVE_HOURS = TableSpec(
    name="jump_alerts_hours",
    zone="state",
    columns="source_id bigint, currency string, asof_dt date, hours int",
    key=(*SERIES_KEY, "asof_dt"),
)

# First and last active date of each series, used to bound the search for adjacent messages.
ACTIVE_SPANS = TableSpec(
    name="jump_alerts_spans",
    zone="state",
    columns="source_id bigint, currency string, first_dt date, last_dt date",
    key=SERIES_KEY,
    dated_by=None,
)

JUMP_ALERTS = TableSpec(
    name="jump_alerts",
    zone="intraday",
    columns="quote_id bigint, source_id bigint, currency string, quoted_at timestamp_ntz, "
    "prev_quote_id bigint, log_move double",
    key=("quote_id",),
    dated_by="quoted_at",
    intraday=True,
)


def apply_alerts(lake: Lake, feed: DataFrame, max_move: float = 0.03) -> None:
    """Upsert alerts for log moves beyond ``max_move``, and delete those the batch invalidates."""
    message_log = lake.table(ALERT_MESSAGES)
    alerts = lake.table(JUMP_ALERTS)
    is_jump = f"abs(log_move) > {max_move}D"
    with unseen_messages(message_log, filter_spot_messages(feed)) as unseen:
        new_messages = unseen.withColumn("is_new", F.lit(True))
        hours = new_messages.selectExpr(
            *SERIES_KEY, "date(quoted_at) AS asof_dt", "1 << hour(quoted_at) AS hours"
        )
        if message_log.exists():
            moves = materialize(
                _compute_quote_moves(
                    new_messages.unionByName(_read_adjacent_messages(lake, hours))
                )
            )
            recomputed_moves = moves.filter("NOT is_new")
        else:
            moves, recomputed_moves = _compute_quote_moves(new_messages), None
        run_concurrently(
            lake.spark,
            lambda: alerts.merge(moves.filter(is_jump), delete=recomputed_moves),
            lambda: lake.table(ACTIVE_HOURS).fold(hours, _merge_hour_bitmasks),
            lambda: lake.table(ACTIVE_SPANS).fold(
                _compute_active_spans(hours), _merge_spans
            ),
        )


def _merge_hour_bitmasks(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*ACTIVE_HOURS.key).agg(F.expr("bit_or(hours) AS hours"))


def _compute_active_spans(days: DataFrame) -> DataFrame:
    return _merge_spans(
        days.selectExpr(*SERIES_KEY, "asof_dt AS first_dt", "asof_dt AS last_dt")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    date_bounds = [
        F.expr("min(first_dt) AS first_dt"),
        F.expr("max(last_dt) AS last_dt"),
    ]
    return spans.groupBy(*SERIES_KEY).agg(*date_bounds)


def _compute_quote_moves(messages: DataFrame) -> DataFrame:
    """Compute the log move for each message that is new or directly follows a new one."""
    quote = F.struct(*MESSAGE_ORDER, "quote_value", "is_new")
    with_previous = with_previous_value(
        messages, SERIES_KEY, MESSAGE_ORDER, quote, "previous"
    )
    return with_previous.filter("is_new OR previous.is_new").selectExpr(
        "quote_id",
        *SERIES_KEY,
        "quoted_at",
        "previous.quote_id AS prev_quote_id",
        "ln(quote_value / previous.quote_value) AS log_move",
        "is_new",
    )


def _read_adjacent_messages(lake: Lake, new_hours: DataFrame) -> DataFrame:
    """Read each series' logged messages in ``new_hours`` and the active hours on either side."""
    new_days = _merge_hour_bitmasks(new_hours).withColumnRenamed("hours", "new_hours")
    active_days = (
        _read_adjacent_active_days(lake, new_hours)
        .join(new_days, list(SERIES_KEY), "left_semi")
        .join(new_days, list(ACTIVE_HOURS.key), "full")
        .fillna(0, ["hours", "new_hours"])
    )
    active_hours = (
        _filter_with_adjacent_rows(active_days, "new_hours != 0", "asof_dt")
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .filter("getbit(hours | new_hours, hour) = 1")
    )
    hours_to_read = materialize(
        _filter_with_adjacent_rows(
            active_hours, "getbit(new_hours, hour) = 1", "asof_dt", "hour"
        )
    )
    logged_messages = lake.table(ALERT_MESSAGES).read_dates(
        collect_dates(hours_to_read)
    )
    return (
        logged_messages.selectExpr(
            "*", "date(quoted_at) AS asof_dt", "hour(quoted_at) AS hour"
        )
        .join(hours_to_read, [*ACTIVE_HOURS.key, "hour"], "left_semi")
        .selectExpr(*logged_messages.columns, "false AS is_new")
    )


def _read_adjacent_active_days(lake: Lake, new_hours: DataFrame) -> DataFrame:
    """Read the active-hours index for the dates around ``new_hours``.

    The date range expands until it covers each series' previous and next active day, if any.
    """
    new_spans = materialize(_compute_active_spans(new_hours))
    start, end = new_spans.selectExpr("min(first_dt)", "max(last_dt)").first()
    if start is None:
        return lake.table(ACTIVE_HOURS).read_dates([])
    known_series = new_spans.alias("new").join(
        lake.read(ACTIVE_SPANS).alias("ever"), list(SERIES_KEY)
    )
    padding_days = 1
    while True:
        days = lake.read(
            ACTIVE_HOURS, add_days(start, -padding_days), add_days(end, padding_days)
        )
        uncovered_series = known_series.join(
            _compute_active_spans(days).alias("near"), list(SERIES_KEY), "left"
        ).filter(
            """ever.first_dt < new.first_dt AND (near.first_dt < new.first_dt) IS NOT TRUE
               OR ever.last_dt > new.last_dt AND (near.last_dt > new.last_dt) IS NOT TRUE"""
        )
        if uncovered_series.isEmpty() or padding_days > _MAX_DATE_ORDINAL:
            return days
        padding_days *= 8


def _filter_with_adjacent_rows(
    df: DataFrame, condition: str, *order_by: str
) -> DataFrame:
    """Keep rows matching ``condition``, plus the previous and next row in the same series."""
    window = Window.partitionBy(*SERIES_KEY).orderBy(*order_by).rowsBetween(-1, 1)
    return df.withColumn("near", F.bool_or(F.expr(condition)).over(window)).filter(
        "near"
    )
