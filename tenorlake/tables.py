"""Declared schemas and keys of the tables that the batch jobs read and write."""

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key, zone and partitioning of a lake table.

    ``columns`` is a DDL string. ``dated_by`` is the partition column, so rows with the same key
    must have the same value in it; a table without one has a single partition. ``intraday`` tables
    are partitioned at a finer granularity than daily tables.
    """

    name: str
    zone: str
    columns: str
    key: tuple[str, ...]
    dated_by: str | None = "asof_dt"
    intraday: bool = False


PANEL_KEY = ("asof_dt", "currency")
RATE_KEY = ("asof_dt", "currency", "tenor_days")

EXCHANGE_RATE = TableSpec(
    name="exchange_rate",
    zone="raw",
    columns="asof_dt date, currency string, tenor_days int, tenor string, rate double, "
    "units_per_usd double",
    key=RATE_KEY,
)

SOURCED_RATES = TableSpec(
    name="sourced_rates",
    zone="raw",
    columns=f"{EXCHANGE_RATE.columns}, file_id bigint, date_style string",
    key=RATE_KEY,
)

FILE_DATE_STYLES = TableSpec(
    name="file_date_styles",
    zone="raw",
    columns="file_id bigint, file_name string, received_at timestamp_ntz, date_style string, "
    "dates_read bigint, tied_with array<string>, ambiguous boolean",
    key=("file_id",),
    dated_by="received_at",
)

FX_CARRY = TableSpec(
    name="fx_carry",
    zone="features",
    columns="asof_dt date, currency string, tenor_days int, carry double",
    key=RATE_KEY,
)

FX_RETURN = TableSpec(
    name="fx_return",
    zone="returns",
    columns="asof_dt date, currency string, spot_return double, carry_return double, "
    "total_return double, year int",
    key=PANEL_KEY,
)

FX_RETURN_BY_HORIZON = TableSpec(
    name="fx_return_by_horizon",
    zone="returns",
    columns="asof_dt date, currency string, tenor string, n_days int, spot_return double, "
    "carry_return double, total_return double",
    key=("asof_dt", "currency", "tenor", "n_days"),
)

PROCESSED_RATES = TableSpec(
    name="processed_rates",
    zone="processed",
    columns=f"{EXCHANGE_RATE.columns}, repaired boolean",
    key=RATE_KEY,
)

FILLED_SPOT = TableSpec(
    name="filled_spot",
    zone="processed",
    columns="asof_dt date, currency string, spot double, source_dt date, age int",
    key=PANEL_KEY,
)

RETURN_FEATURES = TableSpec(
    name="return_features",
    zone="features",
    columns="asof_dt date, currency string, momentum_21 double, momentum_65 double, "
    "volatility_21 double, carry_to_risk double",
    key=PANEL_KEY,
)

SIGNAL_WEIGHTS = TableSpec(
    name="signal_weights",
    zone="portfolios",
    columns="signal string, month_start date, currency string, weight double, trade double, "
    "contribution double",
    key=("signal", "month_start", "currency"),
    dated_by="month_start",
)

SETTLEMENTS = TableSpec(
    name="settlements",
    zone="portfolios",
    columns="position_id bigint, book_id bigint, currency string, maturity_dt date, "
    "fixing_dt date, fixing_spot double, realized_usd double, book_realized_usd double",
    key=("position_id",),
    dated_by="maturity_dt",
)

QUOTE_FILES = TableSpec(
    name="quote_files",
    zone="raw",
    columns="file_id bigint, file_name string, kind string, received_at timestamp_ntz, body string",
    key=("file_id",),
    dated_by="received_at",
)

RATE_CORRECTIONS = TableSpec(
    name="rate_corrections",
    zone="raw",
    columns="correction_id bigint, issued_at timestamp_ntz, "
    f"{EXCHANGE_RATE.columns}, remark string",
    key=("correction_id",),
    dated_by="issued_at",
)

QUOTE_FEED = TableSpec(
    name="quote_feed",
    zone="raw",
    columns="quote_id bigint, source_id bigint, currency string, tenor string, quote_value double, "
    "quoted_at timestamp_ntz, published_at timestamp_ntz, remark string",
    key=("quote_id",),
    dated_by="published_at",
    intraday=True,
)

CLEAN_QUOTES = TableSpec(
    name="clean_quotes",
    zone="processed",
    columns="quote_id bigint, source_id bigint, asof_dt date, currency string, tenor_days int, "
    "tenor string, quote_value double, quoted_at timestamp_ntz, published_at timestamp_ntz",
    key=("quote_id",),
    intraday=True,
)

QUOTE_SOURCES = TableSpec(
    name="quote_sources",
    zone="raw",
    columns="source_id bigint, source_name string, max_silence_minutes int",
    key=("source_id",),
    dated_by=None,
)

QUOTE_REVIEWS = TableSpec(
    name="quote_reviews",
    zone="raw",
    columns="review_id bigint, quote_id bigint, reviewed_at timestamp_ntz, is_bad boolean",
    key=("review_id",),
    dated_by="reviewed_at",
)

FORWARD_POSITIONS = TableSpec(
    name="forward_positions",
    zone="raw",
    columns="position_id bigint, book_id bigint, currency string, start_dt date, imm_offset int, "
    "notional_usd bigint, deal_rate double, rolled_from bigint",
    key=("position_id",),
    dated_by=None,
)

REJECTED_LINES = TableSpec(
    name="rejected_lines",
    zone="quarantine",
    columns="file_id bigint, file_name string, received_at timestamp_ntz, line_no int, "
    "line string, reason string",
    key=("file_id", "line_no"),
    dated_by="received_at",
)

REJECTED_RATES = TableSpec(
    name="rejected_rates",
    zone="quarantine",
    columns=f"{EXCHANGE_RATE.columns}, reason string",
    key=RATE_KEY,
)

REJECTED_MESSAGES = TableSpec(
    name="rejected_messages",
    zone="quarantine",
    columns=f"{QUOTE_FEED.columns}, reason string",
    key=("quote_id",),
    dated_by="published_at",
    intraday=True,
)

REJECTED_CORRECTIONS = TableSpec(
    name="rejected_corrections",
    zone="quarantine",
    columns=f"{RATE_CORRECTIONS.columns}, reason string",
    key=("correction_id",),
    dated_by="issued_at",
)
