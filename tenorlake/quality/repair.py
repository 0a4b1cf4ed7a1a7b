"""Build processed rates from raw rates by repairing outliers and quarantining invalid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import TENOR_DAYS
from tenorlake.functions.pricing import tenor_label, units_per_usd
from tenorlake.functions.rules import first_failed_rule
from tenorlake.quality.spot import flag_spot_outliers
from tenorlake.runtime import materialize, run_concurrently
from tenorlake.sources.lake import Lake
from tenorlake.tables import (
    EXCHANGE_RATE,
    PANEL_KEY,
    PROCESSED_RATES,
    RATE_KEY,
    REJECTED_RATES,
)

# Maps each rejection reason to the condition that a valid row must satisfy.
_VALIDATION_RULES = {
    "undated": "asof_dt IS NOT NULL",
    "unknown_tenor": f"tenor_days IN {tuple(TENOR_DAYS.values())}",
    "bad_rate": "units_per_usd > 0 AND units_per_usd < double('Infinity')",
    "no_usable_spot": "spot IS NOT NULL",
}


def process_rates(rates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rates into standardized rows and rejected rows with their raw values and a reason.

    If a spot is an outlier, its whole curve is rescaled to the spot's local median and flagged as
    ``repaired``, which preserves that day's carry. Tenor labels and market quotes are recomputed
    from ``tenor_days`` and ``units_per_usd``. Gaps are not filled.
    """
    with_spot = rates.join(flag_spot_outliers(rates), list(PANEL_KEY), "left")
    validated = materialize(
        with_spot.select(
            *rates.columns,
            F.expr("if(is_outlier, local_median / spot, NULL) AS scale"),
            first_failed_rule(_VALIDATION_RULES).alias("reason"),
        )
    )
    valid = validated.filter("reason IS NULL")
    processed = valid.withColumn(
        "units_per_usd", F.expr("units_per_usd * nvl(scale, 1)")
    ).select(
        *RATE_KEY,
        tenor_label("tenor_days").alias("tenor"),
        # The conversion between the two quote conventions is its own inverse.
        units_per_usd("currency", "units_per_usd").alias("rate"),
        "units_per_usd",
        F.expr("scale IS NOT NULL AS repaired"),
    )
    return processed, validated.filter("reason IS NOT NULL").drop("scale")


def build_processed_rates(lake: Lake) -> None:
    """Overwrite the lake's processed and rejected rate tables. Raw rates are not modified."""
    processed, rejected = process_rates(lake.read(EXCHANGE_RATE))
    run_concurrently(
        lake.spark,
        lambda: lake.table(PROCESSED_RATES).overwrite(processed),
        lambda: lake.table(REJECTED_RATES).overwrite(rejected),
    )
