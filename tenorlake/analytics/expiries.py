"""Futures expiry dates and fixings for daily tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.functions.imm import imm_date, third_wednesday
from tenorlake.operators.selection import filter_valid_spots


def with_imm_dates(df: DataFrame, date_col: str = "asof_dt") -> DataFrame:
    """Add the IMM date on or before each row's date, the next IMM date, and the days until it."""
    imm_cols = {
        "prev_imm_dt": imm_date(date_col, -1),
        "next_imm_dt": imm_date(date_col),
    }
    return df.withColumns(imm_cols).withColumn(
        "days_to_imm", F.datediff("next_imm_dt", date_col)
    )


def compute_monthly_fixings(rates: DataFrame) -> DataFrame:
    """Return each currency's last valid spot of each month on or before its third Wednesday."""
    spots = (
        filter_valid_spots(rates)
        .selectExpr("*", "year(asof_dt) AS year", "month(asof_dt) AS month")
        .withColumn("expiry_dt", third_wednesday("year", "month"))
    )
    return spots.groupBy("currency", "year", "month", "expiry_dt").agg(
        F.expr("max(asof_dt) FILTER (WHERE asof_dt <= expiry_dt) AS fixing_dt"),
        F.expr(
            "max_by(spot, asof_dt) FILTER (WHERE asof_dt <= expiry_dt) AS fixing_spot"
        ),
    )
