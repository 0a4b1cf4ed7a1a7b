"""Micro-batch handlers that incrementally update the daily rate, carry and return tables.

Each handler stores the latest record per key along with its ordering columns. Incoming records are
compared with that state, so a late-arriving older record never overwrites a newer one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenorlake.operators.keyed import deduplicate_keep_last
from tenorlake.operators.selection import conform_to_schema
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.corrections import (
    CORRECTION_ORDER,
    filter_keyed_corrections,
    rejected_corrections,
)
from tenorlake.plans.jobs import (
    classify_lines,
    quarantine_rejected_lines,
    quarantine_rejected_messages,
)
from tenorlake.plans.rates import FILE_TENORS, compute_closing_rates, quotes_from_cells
from tenorlake.plans.restatement import restate_carry_and_returns
from tenorlake.runtime import run_concurrently
from tenorlake.sources.deliveries import CELL_ORDER, explode_line_cells
from tenorlake.sources.feed import MESSAGE_ORDER, get_closing_messages
from tenorlake.sources.lake import Lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    FX_CARRY,
    PANEL_KEY,
    RATE_KEY,
    REJECTED_CORRECTIONS,
    TableSpec,
)

_QUOTE_SCHEMA = "asof_dt date, currency string, tenor_days int, quote_value double"

FEED_CLOSES = TableSpec(
    name="feed_closes",
    zone="state",
    columns=f"{_QUOTE_SCHEMA}, quoted_at timestamp_ntz, quote_id bigint",
    key=RATE_KEY,
    intraday=True,
)

FILE_CELLS = TableSpec(
    name="file_cells",
    zone="state",
    columns=f"{_QUOTE_SCHEMA}, received_at timestamp_ntz, file_id bigint, line_no int, "
    "column_no int",
    key=RATE_KEY,
)

APPLIED_CORRECTIONS = TableSpec(
    name="applied_corrections",
    zone="state",
    columns=f"{EXCHANGE_RATE.columns}, correction_id bigint",
    key=RATE_KEY,
)


def apply_feed(lake: Lake, feed: DataFrame) -> None:
    """Update the daily closing rates. A newer spot quote also restates that day's forwards."""

    def update_rates() -> None:
        closing_quotes = _upsert_latest_records(
            lake, FEED_CLOSES, get_closing_messages(feed), MESSAGE_ORDER
        )
        lake.table(EXCHANGE_RATE).merge(
            compute_closing_rates(closing_quotes, MESSAGE_ORDER)
        )

    run_concurrently(
        lake.spark, update_rates, lambda: quarantine_rejected_messages(lake, feed)
    )


def apply_files(lake: Lake, deliveries: DataFrame) -> None:
    """Update rates and carry. Forward points that arrive before their spot stay in state indefinitely."""
    lines = classify_lines(deliveries)

    def update_rates_and_carry() -> None:
        cells = _upsert_latest_records(
            lake, FILE_CELLS, quotes_from_cells(explode_line_cells(lines)), CELL_ORDER
        )
        rates = lake.table(EXCHANGE_RATE).merge(
            compute_closing_rates(cells, CELL_ORDER, FILE_TENORS)
        )
        lake.table(FX_CARRY).merge(carry_from_rates(rates))

    run_concurrently(
        lake.spark,
        update_rates_and_carry,
        lambda: quarantine_rejected_lines(lake, lines),
    )


def apply_corrections(lake: Lake, corrections: DataFrame) -> None:
    """Apply rate corrections, and restate carry and returns to match a full rebuild."""

    def update_tables() -> None:
        keyed_corrections = filter_keyed_corrections(corrections)
        latest_corrections = _upsert_latest_records(
            lake, APPLIED_CORRECTIONS, keyed_corrections, CORRECTION_ORDER, RATE_KEY
        )
        restate_carry_and_returns(
            lake, lake.table(EXCHANGE_RATE).merge(latest_corrections)
        )

    def quarantine_rejected_corrections() -> None:
        lake.table(REJECTED_CORRECTIONS).merge(rejected_corrections(corrections))

    run_concurrently(lake.spark, update_tables, quarantine_rejected_corrections)


def _upsert_latest_records(
    lake: Lake,
    spec: TableSpec,
    updates: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Upsert the latest record per key, and return the latest records of each affected ``group_by`` group."""
    return lake.table(spec).fold(
        conform_to_schema(updates, spec.columns),
        lambda df: deduplicate_keep_last(df, spec.key, order_by),
        group_by,
    )
