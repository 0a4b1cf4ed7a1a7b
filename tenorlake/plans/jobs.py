"""Batch jobs that keep a lake's rates, carry and returns up to date.

Each stage reads the output of upstream stages and ends with one atomic write by key. Jobs are
therefore idempotent: an interrupted job can be restarted, and a rerun changes no rows.
"""

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tenorlake.conventions import (
    STANDARD_DAYS,
    STANDARD_TENOR,
    TENOR_TRADING_DAYS,
    validate_tenor,
    forward_days,
)
from tenorlake.operators.selection import (
    Currencies,
    DateLike,
    Tenors,
    add_days,
    as_date,
    get_date_bounds,
    filter_date_range,
)
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.corrections import CORRECTION_ORDER, corrections_to_rate_rows
from tenorlake.plans.lookback import estimate_warm_up_days, find_warm_up_start
from tenorlake.plans.rates import (
    compute_outright_forwards,
    rates_from_cells,
    rates_from_feed,
    union_spot_and_forward,
)
from tenorlake.plans.recent import RecentLake
from tenorlake.plans.restatement import restate_carry_and_returns
from tenorlake.plans.returns import (
    DROP_REASONS,
    STANDARD_HORIZONS,
    compute_daily_returns,
    horizon_returns,
    compute_returns_with_drop_reasons,
)
from tenorlake.plans.tally import WriteMetrics
from tenorlake.runtime import (
    ROWS_PER_TASK,
    materialize,
    run_concurrently,
    repartition_by_load,
)
from tenorlake.sources.deliveries import (
    parse_file_lines,
    classify_plain_lines,
    explode_line_cells,
    repartition_deliveries,
    rejected_lines,
)
from tenorlake.sources.feed import get_distinct_valid_messages, rejected_messages
from tenorlake.sources.folders import folder_lines
from tenorlake.sources.lake import Lake
from tenorlake.sources.readers import read_slice
from tenorlake.sources.wide_csv import read_quotes_csv
from tenorlake.tables import (
    CLEAN_QUOTES,
    EXCHANGE_RATE,
    FX_CARRY,
    FX_RETURN,
    FX_RETURN_BY_HORIZON,
    PANEL_KEY,
    REJECTED_LINES,
    REJECTED_MESSAGES,
)

log = logging.getLogger(__name__)


def stage_csv(
    lake: Lake,
    spot_path: str,
    points_path: str,
    tenor: str = STANDARD_TENOR,
    date_formats: Sequence[str] | None = None,
    refuse_ties: bool = False,
    decimal_mark: str | None = None,
) -> DataFrame:
    """Upsert a wide spot file and a wide points file into the rate table and return the batch.

    This is a strict, one-off historical backfill: an unparseable date, an unclosed quote or a line
    with more fields than the header fails the job. Without ``date_formats``, the day/month order is
    inferred from each file's dates by majority vote, and ``refuse_ties`` fails the job on a tie.
    The delimiter is detected per file, as is the decimal mark unless ``decimal_mark`` is given.
    """
    parse_options = (date_formats, refuse_ties, decimal_mark)
    quote_dfs = run_concurrently(
        lake.spark,
        lambda: materialize(
            read_quotes_csv(lake.spark, spot_path, "spot", *parse_options)
        ),
        lambda: materialize(
            read_quotes_csv(lake.spark, points_path, "points", *parse_options)
        ),
    )
    row_count = sum(df.count() for df in quote_dfs)
    spot, points = (
        repartition_by_load(df, row_count, ROWS_PER_TASK, *PANEL_KEY)
        for df in quote_dfs
    )
    # Force a sort-merge join: empty cells take almost no space, so Spark would otherwise broadcast
    # millions of them to every task.
    forwards = compute_outright_forwards(spot, points.hint("merge"))
    return lake.table(EXCHANGE_RATE).merge(
        union_spot_and_forward(spot, forwards, validate_tenor(tenor))
    )


def classify_lines(deliveries: DataFrame, time_part: bool = False) -> DataFrame:
    """Split the files into lines in parallel across all cores and assign each line a status."""
    return parse_file_lines(repartition_deliveries(deliveries), time_part)


def quarantine_rejected_lines(lake: Lake, lines: DataFrame) -> None:
    lake.table(REJECTED_LINES).merge(rejected_lines(lines))


def quarantine_rejected_messages(lake: Lake, feed: DataFrame) -> None:
    lake.table(REJECTED_MESSAGES).merge(rejected_messages(feed))


def stage_files(
    lake: Lake, deliveries: DataFrame, time_part: bool = False
) -> DataFrame:
    """Upsert delivered files into the rate table, quarantine bad input and return the batch."""
    return _stage_lines(lake, classify_lines(deliveries, time_part))


def stage_folder(
    lake: Lake, path: str, kind: str | None = None, time_part: bool = True
) -> DataFrame:
    """Upsert a folder of wide CSV files into the rate table and return the batch.

    Each file is parsed using its own header. Files must be under ``kind=spot`` or ``kind=points``
    unless ``kind`` is given. They can be any size, and their dates may include a time of day.
    Unreadable or empty files and rejected lines are quarantined.
    """
    return _stage_lines(
        lake, classify_plain_lines(folder_lines(lake.spark, path, kind), time_part)
    )


def _stage_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    batch, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(EXCHANGE_RATE).merge(
            rates_from_cells(explode_line_cells(lines))
        ),
        lambda: quarantine_rejected_lines(lake, lines),
    )
    return batch


def clean_feed(lake: Lake, feed: DataFrame) -> None:
    """Deduplicate the feed, store valid quotes and quarantine invalid messages with a reason."""
    run_concurrently(
        lake.spark,
        lambda: lake.table(CLEAN_QUOTES).merge(get_distinct_valid_messages(feed)),
        lambda: quarantine_rejected_messages(lake, feed),
    )


def load_feed(
    lake: Lake, feed: DataFrame, closes: DataFrame | None = None
) -> DataFrame:
    """Upsert the feed's daily closes into the rate table, quarantine rejects and return the batch.

    ``feed`` must contain all messages for the days it covers, because its closes overwrite the
    stored ones. Pass ``closes`` if they have already been computed.
    """
    if closes is None:
        closes = rates_from_feed(feed)
    batch, _ = run_concurrently(
        lake.spark,
        lambda: lake.table(EXCHANGE_RATE).merge(closes),
        lambda: quarantine_rejected_messages(lake, feed),
    )
    return batch


def build_carry(
    lake: Lake,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    tenor_days: Tenors | None = STANDARD_DAYS,
) -> None:
    """Compute carry for the selected dates and currencies and upsert it into the carry table.

    ``tenor_days=None`` selects every forward tenor in the rates.
    """
    rates = read_slice(lake, EXCHANGE_RATE, start, end, currencies)
    lake.table(FX_CARRY).merge(carry_from_rates(rates, tenor_days))


def build_returns(
    lake: Lake,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    *,
    warm_up: bool = False,
    carry: DataFrame | None = None,
    max_dropped_share: float = 1.0,
) -> dict[str, int]:
    """Compute and upsert daily returns for the selected dates and currencies.

    The calendar is derived from the selected data, so its first date has no return. With
    ``warm_up``, the job also reads the lake's calendar entry before ``start``. Pass ``carry`` to
    use restated carry instead of the stored values. Existing returns are never deleted.

    Returns the number of selected spot rows ``written`` and the number dropped for each reason, as
    measured during the write. If the dropped fraction exceeds ``max_dropped_share``, the job fails
    and nothing is committed.
    """
    read_start = as_date(start)
    if warm_up and read_start is not None:
        read_start = find_warm_up_start(lake, read_start, currencies=currencies)
    rates = read_slice(lake, EXCHANGE_RATE, read_start, end, currencies)
    if carry is None:
        carry = read_slice(lake, FX_CARRY, read_start, end, currencies)
    metrics = WriteMetrics(DROP_REASONS, max_dropped_share)
    candidate_returns = filter_date_range(
        compute_returns_with_drop_reasons(rates, carry), start
    )
    lake.table(FX_RETURN).merge(
        candidate_returns, sift=metrics.sift, check=metrics.check
    )
    counts = metrics.counts()
    log.info("spot rows by outcome: %s", counts)
    return counts


def build_horizon_returns(
    lake: Lake,
    start: DateLike | None = None,
    end: DateLike | None = None,
    currencies: Currencies | None = None,
    tenors: Sequence[str] = tuple(TENOR_TRADING_DAYS),
    horizons: Sequence[int] = STANDARD_HORIZONS,
    *,
    warm_up: bool = False,
) -> None:
    """Compute returns by tenor and holding period and upsert them into the horizon return table.

    The date and currency filters and ``warm_up`` behave as in :func:`build_returns`.
    """
    tenor_days = [forward_days(tenor) for tenor in tenors]
    read_start = as_date(start)
    if warm_up and read_start is not None:
        warm_up_starts = [
            find_warm_up_start(lake, read_start, max(horizons), currencies, days)
            for days in tenor_days
        ]
        read_start = min(warm_up_starts, default=read_start)
    rates = read_slice(lake, EXCHANGE_RATE, read_start, end, currencies)
    carry = read_slice(lake, FX_CARRY, read_start, end, currencies)
    returns = horizon_returns(rates, carry, tenors, horizons)
    lake.table(FX_RETURN_BY_HORIZON).merge(filter_date_range(returns, start))


def catch_up_returns(lake: Lake) -> DataFrame:
    """Append returns for all dates after the latest stored date and return the appended rows."""
    table = lake.table(FX_RETURN)
    latest_date = table.last_date()
    # The latest stored date is on the calendar, so it is the only warm-up the next date needs.
    # As the first date read, it produces no return itself, so no duplicate is appended.
    returns = compute_daily_returns(
        lake.read(EXCHANGE_RATE, latest_date), lake.read(FX_CARRY, latest_date)
    )
    with table.appending(returns) as appended_df:
        return appended_df


def upsert_corrections(lake: Lake, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction per key into the rate table and return the upserted rows."""
    return lake.table(EXCHANGE_RATE).upsert(
        corrections_to_rate_rows(corrections), CORRECTION_ORDER
    )


def run_corrections(lake: Lake, corrections: DataFrame) -> None:
    """Apply a batch of corrections to rates, carry and returns."""
    restate_carry_and_returns(lake, upsert_corrections(lake, corrections))


def run_files(lake: Lake, deliveries: DataFrame) -> None:
    """Load delivered files into the rate table, then update carry and returns.

    If the return table exists, refresh incrementally from the earliest date in the files.
    Otherwise, run a full build.
    """
    batch = stage_files(lake, deliveries)
    if lake.table(FX_RETURN).exists():
        first_date = get_date_bounds(batch).first().first_dt
        _refresh_since(_prefetch_recent_data(lake, first_date), first_date)
    else:
        build_carry(lake)
        build_returns(lake)


def run_nightly(lake: Lake, feed: DataFrame) -> None:
    """Load the feed, then refresh carry and returns from the earliest affected date."""
    closes = materialize(rates_from_feed(feed), lake.spark)
    first_date = get_date_bounds(closes).first().first_dt
    recent_lake = _prefetch_recent_data(lake, first_date)
    load_feed(recent_lake, feed, closes)
    _refresh_since(recent_lake, first_date)


def _prefetch_recent_data(lake: Lake, first_date: dt.date | None) -> Lake:
    """Wrap ``lake``, prefetching the rates and carry needed to refresh from ``first_date``."""
    if first_date is None:
        return lake
    read_start = add_days(first_date, -estimate_warm_up_days())
    return RecentLake.of(lake, read_start).fetch(EXCHANGE_RATE).fetch(FX_CARRY)


def _refresh_since(lake: Lake, first_date: dt.date | None) -> None:
    if first_date is not None:
        build_carry(lake, start=first_date)
        build_returns(lake, start=first_date, warm_up=True)
