"""Position and book reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tenorlake.plans.queries import returns_with_carry
from tenorlake.portfolio.parity import compute_risk_parity_weights
from tenorlake.portfolio.pnl import attribute_pnl, value_at_risk
from tenorlake.portfolio.positions import (
    mark_to_market,
    build_maturity_ladder,
    resolve_roll_chains,
    with_maturity,
)
from tenorlake.portfolio.rebalance import build_signal_weights
from tenorlake.portfolio.settlement import build_settlements
from tenorlake.sources.inputs import read_input, create_scratch_lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    FORWARD_POSITIONS,
    FX_CARRY,
    SETTLEMENTS,
    SIGNAL_WEIGHTS,
)

VALUATION_DATE = "2024-01-12"


def position_imm_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each position's maturity from its start date and its offset in IMM quarters."""
    positions = with_maturity(read_input(spark, data_dir, FORWARD_POSITIONS))
    return positions.select(
        "position_id", "start_dt", "imm_offset", "maturity_dt", "term_days"
    )


def position_roll_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each position back through its rolls to the original deal."""
    return resolve_roll_chains(read_input(spark, data_dir, FORWARD_POSITIONS))


def position_valuation(
    spark: SparkSession, data_dir: str, as_of: str = VALUATION_DATE
) -> DataFrame:
    """Mark each open position to market using the latest spot and carry."""
    positions = read_input(spark, data_dir, FORWARD_POSITIONS)
    return mark_to_market(positions, read_input(spark, data_dir, EXCHANGE_RATE), as_of)


def imm_maturity_ladder(
    spark: SparkSession, data_dir: str, as_of: str = VALUATION_DATE
) -> DataFrame:
    """Return the notional maturing on each upcoming IMM date, per book and currency."""
    return build_maturity_ladder(read_input(spark, data_dir, FORWARD_POSITIONS), as_of)


def book_pnl_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each book's daily P&L to spot moves and carry."""
    positions = read_input(spark, data_dir, FORWARD_POSITIONS)
    return attribute_pnl(positions, returns_with_carry(spark, data_dir))


def book_value_at_risk(
    spark: SparkSession, data_dir: str, as_of: str = VALUATION_DATE
) -> DataFrame:
    """Compute each book's one-day 99% historical value at risk and expected shortfall."""
    positions = read_input(spark, data_dir, FORWARD_POSITIONS)
    return value_at_risk(positions, returns_with_carry(spark, data_dir), as_of)


def risk_parity_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weights that equalize risk contributions across each book's currencies."""
    positions = read_input(spark, data_dir, FORWARD_POSITIONS)
    return compute_risk_parity_weights(positions, returns_with_carry(spark, data_dir))


def settle_matured_positions(
    spark: SparkSession, data_dir: str, until: str = VALUATION_DATE
) -> DataFrame:
    """Settle each matured forward at its fixing and report its book's realized P&L."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE)
    build_settlements(lake, read_input(spark, data_dir, FORWARD_POSITIONS), until)
    return lake.read(SETTLEMENTS)


def rebalance_signal_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signal's monthly long-short weights, trades and return contributions."""
    lake = create_scratch_lake(spark, data_dir, EXCHANGE_RATE, FX_CARRY)
    build_signal_weights(lake)
    return lake.read(SIGNAL_WEIGHTS)
