"""Forward curves and cross rates. A curve holds valid rates by tenor for one date and currency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS
from tenorlake.functions.imm import imm_date
from tenorlake.functions.pricing import carry
from tenorlake.operators.selection import filter_valid_curve_points, filter_currencies
from tenorlake.plans.carry import pivot_spot_and_forward
from tenorlake.tables import PANEL_KEY


def _curve_window(tenor_col: str) -> WindowSpec:
    return Window.partitionBy(*PANEL_KEY).orderBy(tenor_col)


def _build_curve_segments(rates: DataFrame) -> DataFrame:
    """Return each pair of adjacent curve points as ``near_days, near, far_days, far``."""
    points = filter_valid_curve_points(rates).selectExpr(
        *PANEL_KEY, "tenor_days AS far_days", "units_per_usd AS far"
    )
    window = _curve_window("far_days")
    near_cols = {
        "near_days": F.lag("far_days").over(window),
        "near": F.lag("far").over(window),
    }
    return points.withColumns(near_cols).filter("near IS NOT NULL")


def compute_term_structure(rates: DataFrame) -> DataFrame:
    """Compute implied carry between adjacent tenors and its change from the previous segment."""
    segments = _build_curve_segments(rates).select(
        *PANEL_KEY,
        "near_days",
        "far_days",
        carry("near", "far", F.expr("far_days - near_days")).alias("segment_carry"),
    )
    previous_carry = F.lag("segment_carry").over(_curve_window("far_days"))
    return segments.withColumn("steepening", F.col("segment_carry") - previous_carry)


def interpolate_imm_forwards(rates: DataFrame) -> DataFrame:
    """Interpolate the forward to the next IMM date for curves with a spot and at least one forward.

    Interpolation is log-linear; dates past the longest tenor extrapolate from the last segment.
    """
    window = _curve_window("far_days")
    curve_cols = {
        "spot": F.first(F.expr(f"if(near_days = {SPOT_DAYS}, near, NULL)")).over(
            window
        ),
        "is_last": F.lead("far_days").over(window).isNull(),
        "imm_dt": imm_date("asof_dt"),
    }
    imm_segments = (
        _build_curve_segments(rates)
        .withColumns(curve_cols)
        .withColumn("days_to_imm", F.datediff("imm_dt", "asof_dt"))
        .filter("spot IS NOT NULL")
        .filter("near_days < days_to_imm AND (days_to_imm <= far_days OR is_last)")
    )
    exponent = "(days_to_imm - far_days) / (far_days - near_days)"
    return (
        imm_segments.withColumn(
            "imm_forward", F.expr(f"far * pow(far / near, {exponent})")
        )
        .withColumn("imm_carry", carry("spot", "imm_forward", "days_to_imm"))
        .select(*PANEL_KEY, "imm_dt", "days_to_imm", "imm_forward", "imm_carry")
    )


def compute_cross_rates(
    rates: DataFrame, bases: Sequence[str] = ("EUR", "GBP", "JPY")
) -> DataFrame:
    """Compute each currency's spot, three-month forward and carry per unit of each base."""
    legs = pivot_spot_and_forward(filter_valid_curve_points(rates)).filter(
        "spot IS NOT NULL"
    )
    base_legs = filter_currencies(legs, bases).selectExpr(
        "asof_dt", "currency AS base", "spot AS base_spot", "forward AS base_forward"
    )
    # Safe to broadcast: one row per date and base, regardless of the number of currencies.
    pairs = legs.join(F.broadcast(base_legs), "asof_dt").filter("currency != base")
    return pairs.selectExpr(
        "asof_dt",
        "base",
        "currency",
        "spot / base_spot AS cross_spot",
        "forward / base_forward AS cross_forward",
    ).withColumn("cross_carry", carry("cross_spot", "cross_forward", STANDARD_DAYS))
