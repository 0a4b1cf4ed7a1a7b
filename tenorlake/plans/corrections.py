"""Compute the impact of a batch of corrections on stored rates and downstream returns."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS
from tenorlake.functions.rules import first_failed_rule, passes_all_rules
from tenorlake.operators.calendar import (
    join_calendar,
    with_day_number,
    find_paired_dates,
    with_prev_next_dates,
)
from tenorlake.operators.keyed import deduplicate_keep_last, upsert_rows
from tenorlake.operators.selection import filter_tenors, spot_rows, filter_date_range
from tenorlake.plans.carry import panel_from_rates
from tenorlake.plans.returns import RETURN_COMPONENTS, panel_returns
from tenorlake.runtime import materialize
from tenorlake.tables import PANEL_KEY, RATE_KEY

CORRECTION_ORDER = ("correction_id",)

_KEY_RULES = {f"missing_{name}": f"{name} IS NOT NULL" for name in RATE_KEY}


def corrections_to_rate_rows(corrections: DataFrame) -> DataFrame:
    """Convert corrections to rate table rows, keeping ``correction_id``."""
    return corrections.drop("issued_at", "remark")


def filter_keyed_corrections(corrections: DataFrame) -> DataFrame:
    return corrections.filter(passes_all_rules(_KEY_RULES))


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections that have a null key column, with a rejection ``reason``."""
    return corrections.withColumn("reason", first_failed_rule(_KEY_RULES)).filter(
        "reason IS NOT NULL"
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    return deduplicate_keep_last(
        corrections_to_rate_rows(corrections), RATE_KEY, CORRECTION_ORDER
    )


def compute_return_changes(
    rates: DataFrame, corrections: DataFrame, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the daily returns that the corrections would add, remove or change, as a dry run.

    Only the calendar needs the full rate table, and it reads only the key columns. Old and new
    returns are computed only for rows that a correction can affect.
    """
    tenors = [SPOT_DAYS, STANDARD_DAYS]
    rates = filter_date_range(filter_tenors(rates, tenors))
    corrections = filter_tenors(filter_keyed_corrections(corrections), tenors)
    calendar = materialize(_build_corrected_calendar(rates, corrections))
    affected_keys = _find_affected_rows(rates, corrections, calendar)
    old_rates = materialize(rates.join(affected_keys, list(PANEL_KEY), "left_semi"))
    new_rates = upsert_rows(old_rates, get_latest_corrections(corrections), RATE_KEY)

    def compute_prefixed_returns(
        prefix: str, input_rates: DataFrame, dates: DataFrame
    ) -> DataFrame:
        returns = panel_returns(
            panel_from_rates(input_rates), with_day_number(dates.select("asof_dt"))
        )
        return returns.selectExpr(
            *PANEL_KEY, *[f"{x} AS {prefix}_{x}" for x in RETURN_COMPONENTS]
        )

    old_returns = compute_prefixed_returns("old", old_rates, calendar.filter("stored"))
    new_returns = compute_prefixed_returns("new", new_rates, calendar)
    diff_df = old_returns.join(new_returns, list(PANEL_KEY), "full").selectExpr(
        *PANEL_KEY,
        f"""CASE WHEN old_total_return IS NULL THEN 'added'
                 WHEN new_total_return IS NULL THEN 'removed'
                 WHEN abs(new_spot_return - old_spot_return) > {tolerance}
                   OR abs(new_carry_return - old_carry_return) > {tolerance} THEN 'changed'
            END AS change""",
        "old_total_return",
        "new_total_return",
    )
    return diff_df.filter("change IS NOT NULL")


def _build_corrected_calendar(rates: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the calendar with corrections applied; ``stored`` flags the pre-existing dates."""
    keys = rates.selectExpr(*RATE_KEY, "true AS stored").unionByName(
        corrections.selectExpr(*RATE_KEY, "false AS stored")
    )
    is_spot = f"tenor_days = {SPOT_DAYS}"
    is_forward = f"tenor_days = {STANDARD_DAYS}"
    dates = find_paired_dates(
        keys,
        {
            "stored": (f"{is_spot} AND stored", f"{is_forward} AND stored"),
            "final": (is_spot, is_forward),
        },
    )
    preceding_window = Window.orderBy("asof_dt").rowsBetween(
        Window.unboundedPreceding, -1
    )
    stored_prev_dt = F.max(F.expr("if(stored, asof_dt, NULL)")).over(preceding_window)
    return with_prev_next_dates(dates).withColumn("stored_prev_dt", stored_prev_dt)


def _find_affected_rows(
    rates: DataFrame, corrections: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return the date and currency keys whose returns may change, plus their lookback keys."""
    corrected_keys = join_calendar(corrections, calendar).selectExpr(
        "explode(array(asof_dt, next_dt)) AS asof_dt", "currency"
    )
    dates_with_new_prev = calendar.filter("NOT prev_dt <=> stored_prev_dt")
    spots_with_new_prev = spot_rows(rates).join(
        F.broadcast(dates_with_new_prev), "asof_dt", "left_semi"
    )
    affected_df = join_calendar(
        corrected_keys.unionByName(spots_with_new_prev.select(*PANEL_KEY)), calendar
    )
    return affected_df.selectExpr(
        "explode(array(asof_dt, prev_dt, stored_prev_dt)) AS asof_dt", "currency"
    ).distinct()


def build_version_history(
    rates: DataFrame, corrections: DataFrame, bucket_size: int = 100_000
) -> DataFrame:
    """Build the version history of each corrected rate, starting with the stored value.

    Consecutive duplicate values do not create a new version. A key can have any number of
    corrections, so its rows are sorted within buckets of ``bucket_size`` correction IDs, and only
    one summary row per bucket is sorted across the whole key.
    """
    corrections = filter_keyed_corrections(corrections)
    stored_rates = rates.join(
        corrections.select(*RATE_KEY).distinct(), list(RATE_KEY), "left_semi"
    )
    entries = corrections.unionByName(
        stored_rates, allowMissingColumns=True
    ).selectExpr(
        *RATE_KEY,
        "nanvl(rate, NULL) AS rate",
        "correction_id",
        "issued_at",
        f"nvl(correction_id DIV {bucket_size}, {-(2**63)}) AS slice",
    )
    bucket_window = Window.partitionBy(*RATE_KEY, "slice").orderBy("correction_id")
    changes = materialize(
        entries.withColumn("repeats", _equals_previous("rate", "rate", bucket_window))
        .filter("NOT repeats")
        .withColumn("place", F.row_number().over(bucket_window))
        .withColumn("next_id", F.lead("correction_id").over(bucket_window))
    )
    versions = changes.join(_link_slices(changes), [*RATE_KEY, "slice"]).filter(
        "place > skipped"
    )
    return versions.selectExpr(
        *RATE_KEY,
        "CAST(versions_before + place - skipped AS INT) AS version_no",
        "rate",
        "correction_id",
        "issued_at",
        "nvl(next_id, next_slice_id) AS replaced_by",
    )


def _link_slices(changes: DataFrame) -> DataFrame:
    """Compute each bucket's version offset and the correction ID of the next version after it.

    ``skipped`` is 1 if the bucket's first rate duplicates the previous bucket's last rate.
    """
    bucket_stats = changes.groupBy(*RATE_KEY, "slice").agg(
        F.expr("count(*) AS entries"),
        F.expr("min_by(rate, place) AS first_rate"),
        F.expr("max_by(rate, place) AS last_rate"),
        F.expr("min(correction_id) AS first_id"),
        F.expr("min(next_id) AS second_id"),
    )
    asc_window = Window.partitionBy(*RATE_KEY).orderBy("slice")
    desc_window = Window.partitionBy(*RATE_KEY).orderBy(F.desc("slice"))
    preceding_frame = (Window.unboundedPreceding, -1)
    is_duplicate = _equals_previous("first_rate", "last_rate", asc_window)
    versions_before = F.sum(F.expr("entries - skipped")).over(
        asc_window.rowsBetween(*preceding_frame)
    )
    first_version_id = F.expr("if(skipped = 0, first_id, second_id)")
    return bucket_stats.withColumn("skipped", is_duplicate.cast("int")).select(
        *RATE_KEY,
        "slice",
        "skipped",
        F.coalesce(versions_before, F.lit(0)).alias("versions_before"),
        F.min(first_version_id)
        .over(desc_window.rowsBetween(*preceding_frame))
        .alias("next_slice_id"),
    )


def _equals_previous(value_col: str, lag_col: str, window: WindowSpec) -> Column:
    """Test null-safe equality of ``value_col`` and the lagged ``lag_col``; false on the first row."""
    return (F.row_number().over(window) > 1) & F.lag(lag_col).over(window).eqNullSafe(
        F.col(value_col)
    )
