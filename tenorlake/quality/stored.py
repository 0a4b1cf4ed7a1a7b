"""Data quality checks for the stored rate and carry tables."""

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.numeric import is_finite, is_valid_price
from tenorlake.functions.pricing import tenor_label, units_per_usd
from tenorlake.operators.calendar import DATE_BIT_EXPR, DATE_BUCKET_EXPR
from tenorlake.operators.keyed import anti_join_on_key
from tenorlake.operators.selection import spot_rows
from tenorlake.plans.carry import carry_from_rates
from tenorlake.plans.returns import compute_returns_with_drop_reasons
from tenorlake.tables import PANEL_KEY, RATE_KEY


def compute_coverage(df: DataFrame, value_col: str) -> DataFrame:
    """Compute date ranges and counts per currency and tenor, with subtotals and a grand total.

    Rolled-up dimensions are null. Distinct date counts are not additive across currencies, so dates
    are pre-aggregated into mergeable 64-day bitmaps. The totals are then computed from far fewer
    rows than the input has.
    """
    buckets = df.groupBy(
        "currency", "tenor_days", F.expr(f"{DATE_BUCKET_EXPR} AS stretch")
    ).agg(
        F.expr(f"bit_or({DATE_BIT_EXPR}) AS days"),
        F.expr("min(asof_dt) AS first_dt"),
        F.expr("max(asof_dt) AS last_dt"),
        F.expr("count(*) AS row_count"),
        F.expr(f"count_if({value_col} IS NULL OR isnan({value_col})) AS missing_count"),
    )
    agg_exprs = [
        F.expr("min(first_dt) AS first_dt"),
        F.expr("max(last_dt) AS last_dt"),
        F.expr("sum(row_count) AS row_count"),
        F.expr("sum(missing_count) AS missing_count"),
    ]
    levels = [["currency", "tenor_days"], ["currency"], ["tenor_days"], []]
    return (
        buckets.groupingSets(
            [[*level, "stretch"] for level in levels], *levels[0], "stretch"
        )
        .agg(
            F.expr("grouping_id() AS level"), F.expr("bit_or(days) AS days"), *agg_exprs
        )
        .groupBy("level", "currency", "tenor_days")
        .agg(F.expr("nvl(sum(bit_count(days)), 0) AS date_count"), *agg_exprs)
        .drop("level")
    )


def build_coverage_report(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union the :func:`compute_coverage` results of tables given as ``{name: (df, value_col)}``."""
    reports = [
        compute_coverage(df, value_col).withColumn("table_name", F.lit(name))
        for name, (df, value_col) in tables.items()
    ]
    return functools.reduce(DataFrame.unionByName, reports).select(
        "table_name",
        "currency",
        "tenor_days",
        "first_dt",
        "last_dt",
        "row_count",
        "date_count",
        "missing_count",
    )


def find_rate_violations(rates: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Return one row per stored rate and integrity ``rule`` that it violates."""
    rules = {
        "undated": "asof_dt IS NULL",
        "wrong_label": "NOT tenor <=> due_label",
        "missing_rate": "rate IS NULL OR isnan(rate)",
        "impossible_rate": "NOT priced AND NOT isnan(rate)",
        "wrong_conversion": "priced AND (abs(units_per_usd) < double('Infinity')"
        f" AND abs(units_per_usd - due_units) <= {tolerance}D * due_units) IS NOT TRUE",
    }
    derived_cols = {
        "due_label": tenor_label("tenor_days"),
        "due_units": units_per_usd("currency", "rate"),
        "priced": is_valid_price("rate"),
    }
    stack_args = ", ".join(
        f"'{name}', {condition}" for name, condition in rules.items()
    )
    row_violations = (
        rates.withColumns(derived_cols)
        .selectExpr(*RATE_KEY, f"stack({len(rules)}, {stack_args}) AS (rule, broken)")
        .filter("broken")
        .drop("broken")
    )
    forwards = rates.filter("asof_dt IS NOT NULL AND tenor_days > 0")
    orphans = anti_join_on_key(forwards, spot_rows(rates), PANEL_KEY)
    return row_violations.unionByName(
        orphans.selectExpr(*RATE_KEY, "'orphan_forward' AS rule")
    )


def compute_carry_drift(
    rates: DataFrame, carry: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare stored carry with carry recomputed from the rates, per currency, tenor and year."""
    recomputed = carry_from_rates(rates, None).withColumnRenamed("carry", "fresh")
    stored = carry.filter(is_finite("carry")).withColumnRenamed("carry", "stored")
    joined = recomputed.filter("fresh IS NOT NULL").join(stored, list(RATE_KEY), "full")
    diffs = joined.selectExpr(
        "*", "year(asof_dt) AS year", "abs(fresh - stored) AS gap"
    )
    return diffs.groupBy("currency", "tenor_days", "year").agg(
        F.expr("count(gap) AS compared"),
        F.expr("count_if(stored IS NULL) AS only_fresh"),
        F.expr("count_if(fresh IS NULL) AS only_stored"),
        F.expr(f"count_if(gap > {tolerance}D) AS drifted"),
        F.expr("max(gap) AS max_abs_diff"),
        F.expr(f"min(asof_dt) FILTER (WHERE gap > {tolerance}D) AS first_drift_dt"),
    )


def explain_missing_returns(rates: DataFrame, carry: DataFrame) -> DataFrame:
    """List the dated spot rows that have no daily return, with the first applicable ``reason``."""
    drop_reasons = compute_returns_with_drop_reasons(rates, carry).select(
        *PANEL_KEY, "reason"
    )
    return drop_reasons.filter("reason IS NOT NULL")
