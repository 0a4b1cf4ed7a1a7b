"""DuckDB SQL equivalents of ``functions.queries``."""

from tenorlake.sources.sql import FILE_LINES_SQL
from tenorlake.sql_parts import (
    IMM_CALENDAR,
    PANEL,
    UNITS_PER_USD_SQL,
    TENORS,
    carry_sql,
    lagged_panel_sql,
    returns_sql,
)

DELIVERED_DATES_SQL = f"""
SELECT file_id, line_no, fields[1] AS date_text, line_dt AS asof_dt
FROM ({FILE_LINES_SQL}) WHERE line != ''
"""

CARRY_WITH_YEAR_SQL = "SELECT *, year(asof_dt)::INTEGER AS year FROM fx_carry"

RENORMALIZED_RATES_SQL = (
    f"SELECT * REPLACE ({UNITS_PER_USD_SQL} AS units_per_usd) FROM exchange_rate"
)

RATES_WITH_TRADING_DAYS_SQL = f"""
SELECT r.*, trading_days FROM exchange_rate r LEFT JOIN {TENORS} USING (tenor)
"""

IMPLIED_CARRY_SQL = carry_sql(tenors="> 0")

SPOT_RETURNS_SQL = f"""
SELECT asof_dt, currency, spot_prev / nullif(spot, 0) - 1 AS spot_return FROM ({lagged_panel_sql(PANEL)})
"""

CARRY_RETURNS_SQL = f"""
SELECT asof_dt, currency, 1 - exp(carry / 4 * 64 / 65 - carry_prev / 4) AS carry_return
FROM ({lagged_panel_sql(PANEL)})
"""

HOLDING_PERIOD_RETURNS_SQL = f"SELECT * EXCLUDE (year) FROM ({returns_sql(PANEL, 5)})"

MONTHLY_EXPIRIES_SQL = """
SELECT year::INTEGER AS year, month::INTEGER AS month, make_date(year, month, d) AS expiry_dt
FROM (SELECT DISTINCT year(asof_dt) AS year, month(asof_dt) AS month FROM exchange_rate),
     range(15, 22) days(d)
WHERE isodow(make_date(year, month, d)) = 3
"""

POSITIONS_ON_IMM_CALENDAR_SQL = f"""
SELECT p.*, i.* FROM forward_positions p ASOF LEFT JOIN ({IMM_CALENDAR}) i ON p.start_dt < i.imm_dt
"""

FIRST_IMM_DATES_SQL = (
    f"SELECT position_id, start_dt, imm_dt FROM ({POSITIONS_ON_IMM_CALENDAR_SQL})"
)

IMM_STRIPS_SQL = f"""
SELECT position_id, start_dt, step::INTEGER AS imm_offset, i.imm_dt
FROM (FROM ({POSITIONS_ON_IMM_CALENDAR_SQL}), range(-4, 5) steps(step)) p
LEFT JOIN ({IMM_CALENDAR}) i ON i.imm_no = p.imm_no + step
"""
