"""DuckDB SQL equivalents of the queries in ``operators.queries``."""

from tenorlake.plans.sql import UPSERT_RATE_CORRECTIONS_SQL
from tenorlake.sql_parts import (
    LATEST_CORRECTIONS,
    MAJOR_CURRENCIES_SQL,
    PANEL,
    RATE_COLUMNS,
    RATE_KEY,
    lagged_panel_sql,
    wide_carry,
)

RATES_IN_RANGE_SQL = """
SELECT * FROM exchange_rate WHERE asof_dt BETWEEN '2022-01-03' AND '2023-12-29'
"""

MAJOR_RATES_SQL = (
    f"SELECT * FROM exchange_rate WHERE currency IN {MAJOR_CURRENCIES_SQL}"
)

SPOT_AND_THREE_MONTH_RATES_SQL = (
    "SELECT * FROM exchange_rate WHERE tenor_days IN (0, 90)"
)

MARKET_QUOTES_SQL = f"SELECT {RATE_KEY}, rate AS quote FROM exchange_rate"

CORRECTIONS_AS_RATES_SQL = f"SELECT {RATE_COLUMNS} FROM rate_corrections"

RATE_DATE_BOUNDS_SQL = (
    "SELECT min(asof_dt) AS first_dt, max(asof_dt) AS last_dt FROM exchange_rate"
)

RATE_UNIVERSE_SQL = "SELECT DISTINCT currency, tenor_days FROM exchange_rate"

WIDE_CARRY_SQL = wide_carry(90)

LAST_CORRECTIONS_SQL = LATEST_CORRECTIONS

UNCORRECTED_RATES_SQL = (
    f"SELECT * FROM exchange_rate ANTI JOIN rate_corrections USING ({RATE_KEY})"
)

CORRECTED_RATES_SQL = UPSERT_RATE_CORRECTIONS_SQL

WEEKLY_CALENDAR_STEPS_SQL = f"""
WITH days AS (
    SELECT DISTINCT asof_dt, (dense_rank() OVER (ORDER BY asof_dt))::INTEGER AS day_no
    FROM ({PANEL}))
SELECT d.*, p.asof_dt AS prev_dt, n.asof_dt AS next_dt
FROM days d LEFT JOIN days p ON p.day_no = d.day_no - 5 LEFT JOIN days n ON n.day_no = d.day_no + 5
"""

PANEL_WITH_PREVIOUS_DATE_SQL = f"""
SELECT asof_dt, currency, spot, carry, prev_dt FROM ({lagged_panel_sql(PANEL)})
"""

PANEL_WITH_PREVIOUS_VALUES_SQL = f"""
SELECT prev_dt, currency, asof_dt, spot, carry, spot_prev, carry_prev FROM ({lagged_panel_sql(PANEL)})
"""

LAGGED_PANEL_SQL = (
    f"SELECT * EXCLUDE (prev_dt, has_prev) FROM ({lagged_panel_sql(PANEL, 5)})"
)
