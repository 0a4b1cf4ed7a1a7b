"""DuckDB SQL equivalents of the queries in ``plans.queries``."""

from tenorlake.sources.sql import (
    FEED_RATES_SQL,
    PARSE_QUOTE_FILES_SQL,
    TABLE_OF_CORRECTIONS_SQL,
    NIGHTLY_UPDATE_CTES,
)
from tenorlake.sql_parts import (
    MISSING_RETURNS,
    PANEL,
    UNITS_PER_USD_SQL,
    RATE_KEY,
    RETURNS,
    RETURNS_WITH_CARRY,
    carry_sql,
    implied_returns_sql,
    lagged_panel_sql,
    merged,
    panel_sql,
    returns_sql,
)

_RETURN_KEY = "asof_dt, currency"
_DATE_RANGE_FILTER = "asof_dt BETWEEN '2023-12-15' AND '2024-01-12'"
_CURRENCY_FILTER = "currency IN ('EUR', 'GBP', 'JPY', 'MXN')"


def _delivered_quotes_sql(kind: str) -> str:
    return f"""
    SELECT asof_dt, currency, quote_value AS {kind}
    FROM ({PARSE_QUOTE_FILES_SQL}) JOIN quote_files USING (file_id, kind) WHERE kind = '{kind}'
    QUALIFY row_number() OVER (PARTITION BY asof_dt, currency
        ORDER BY received_at DESC, file_id DESC, line_no DESC, column_no DESC) = 1
    """


RETURNS_WITH_CARRY_SQL = RETURNS_WITH_CARRY

SPOTS_WITH_CARRY_SQL = PANEL

TAGGED_DELIVERED_SPOTS_SQL = f"""
SELECT *, 0 AS tenor_days, 'spot' AS tenor FROM ({_delivered_quotes_sql("spot")})
"""

DELIVERED_SPOTS_WITH_POINTS_SQL = f"""
SELECT * FROM ({_delivered_quotes_sql("spot")}) JOIN ({_delivered_quotes_sql("points")}) USING (asof_dt, currency)
"""

DELIVERED_FORWARDS_SQL = f"""
SELECT asof_dt, currency, spot + points AS forward FROM ({DELIVERED_SPOTS_WITH_POINTS_SQL})
"""

STAGE_EXCHANGE_RATES_SQL = f"""
SELECT *, {UNITS_PER_USD_SQL} AS units_per_usd FROM (
    SELECT asof_dt, currency, tenor_days, tenor, spot AS rate FROM ({TAGGED_DELIVERED_SPOTS_SQL})
    UNION ALL SELECT asof_dt, currency, 90, '3M', forward FROM ({DELIVERED_FORWARDS_SQL}))
"""

STACKED_DELIVERED_RATES_SQL = STAGE_EXCHANGE_RATES_SQL

BACKFILL_EXCHANGE_RATES_SQL = merged("FROM exchange_rate", STAGE_EXCHANGE_RATES_SQL)

LOAD_DAILY_FEED_SQL = merged("FROM exchange_rate", FEED_RATES_SQL)

UPSERT_RATE_CORRECTIONS_SQL = merged("FROM exchange_rate", TABLE_OF_CORRECTIONS_SQL)

FORWARDS_WITH_SPOT_SQL = """
SELECT f.asof_dt, f.currency, f.tenor_days, f.units_per_usd AS forward, s.units_per_usd AS spot
FROM exchange_rate f
LEFT JOIN exchange_rate s ON s.asof_dt = f.asof_dt AND s.currency = f.currency AND s.tenor_days = 0
WHERE f.asof_dt IS NOT NULL AND f.tenor_days > 0
"""

BUILD_FX_CARRY_SQL = carry_sql()

REBUILD_CARRY_ALL_TENORS_SQL = merged("FROM fx_carry", carry_sql(tenors="> 0"))

REFRESH_CARRY_WINDOW_SQL = merged(
    "FROM fx_carry",
    f"FROM ({BUILD_FX_CARRY_SQL}) WHERE {_DATE_RANGE_FILTER} AND {_CURRENCY_FILTER}",
)

BUILD_FX_RETURNS_SQL = RETURNS

_FORWARD_TENORS = [("1M", 30, 21), ("3M", 90, 65), ("6M", 180, 130), ("1Y", 360, 260)]

BUILD_RETURNS_BY_HORIZON_SQL = " UNION ALL ".join(
    f"""SELECT asof_dt, currency, '{tenor}' AS tenor, {n_days} AS n_days,
               spot_return, carry_return, total_return
        FROM ({returns_sql(panel_sql(days=days), n_days, trading_days)})"""
    for tenor, days, trading_days in _FORWARD_TENORS
    for n_days in (1, 5, 21)
)

REFRESH_RETURNS_WINDOW_SQL = merged(
    RETURNS,
    implied_returns_sql(f"FROM exchange_rate WHERE {_DATE_RANGE_FILTER}"),
    _RETURN_KEY,
)

_REFRESHED_PANEL = panel_sql(
    f"FROM exchange_rate WHERE {_CURRENCY_FILTER}", REFRESH_CARRY_WINDOW_SQL
)

REFRESH_SLICE_WITH_WARM_UP_SQL = merged(
    RETURNS,
    f"FROM ({returns_sql(_REFRESHED_PANEL)}) WHERE {_DATE_RANGE_FILTER}",
    _RETURN_KEY,
)

APPEND_DAILY_RETURNS_SQL = f"SELECT * FROM ({RETURNS}) WHERE asof_dt > '2023-12-20'"

FILES_TO_RETURNS_SQL = f"""
WITH staged AS ({STAGE_EXCHANGE_RATES_SQL}) {implied_returns_sql("FROM staged")}
"""

NIGHTLY_LAKE_UPDATE_SQL = f"{NIGHTLY_UPDATE_CTES} FROM new_returns"

RESTATE_CORRECTED_RETURNS_SQL = f"""
WITH corrected AS ({UPSERT_RATE_CORRECTIONS_SQL}) {implied_returns_sql("FROM corrected")}
"""

PROPAGATE_CORRECTIONS_SQL = f"""
SELECT * FROM (
    SELECT asof_dt, currency,
           CASE WHEN a.year IS NULL THEN 'added'
                WHEN b.year IS NULL THEN 'removed'
                WHEN greatest(abs(a.spot_return - b.spot_return),
                              abs(a.carry_return - b.carry_return)) > 1e-9 THEN 'changed'
           END AS change,
           a.total_return AS old_total_return, b.total_return AS new_total_return
    FROM ({implied_returns_sql("FROM exchange_rate")}) a
    FULL JOIN ({RESTATE_CORRECTED_RETURNS_SQL}) b USING (asof_dt, currency))
WHERE change IS NOT NULL
"""

RATE_VERSION_HISTORY_SQL = f"""
WITH fixes AS (
    SELECT {RATE_KEY}, rate, correction_id, issued_at FROM rate_corrections
    WHERE asof_dt IS NOT NULL AND currency IS NOT NULL AND tenor_days IS NOT NULL),
entries AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(rate) THEN rate END AS rate) FROM (
        FROM fixes UNION ALL
        SELECT {RATE_KEY}, rate, NULL, NULL FROM exchange_rate SEMI JOIN fixes USING ({RATE_KEY}))),
versions AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY {RATE_KEY} ORDER BY correction_id NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR rate IS DISTINCT FROM lag(rate) OVER w)
SELECT {RATE_KEY}, (row_number() OVER w)::INTEGER AS version_no, rate, correction_id, issued_at,
       lead(correction_id) OVER w AS replaced_by
FROM versions WINDOW w AS (PARTITION BY {RATE_KEY} ORDER BY correction_id NULLS FIRST)
"""

OBSERVED_CALENDAR_SQL = f"""
SELECT asof_dt, (row_number() OVER (ORDER BY asof_dt))::INTEGER AS day_no, prev_dt,
       count(*) AS currencies, count(*) FILTER (has_prev) AS continuing
FROM ({lagged_panel_sql(PANEL)}) GROUP BY asof_dt, prev_dt
"""

BUCKETED_RETURNS_SQL = RETURNS_WITH_CARRY

REFRESH_CORRECTED_DATES_SQL = f"""
WITH corrected AS MATERIALIZED ({UPSERT_RATE_CORRECTIONS_SQL}),
fresh AS ({carry_sql("FROM corrected SEMI JOIN rate_corrections USING (asof_dt)")})
{returns_sql(panel_sql("FROM corrected", merged("FROM fx_carry", "FROM fresh")))}
"""

RETURN_BUILD_COUNTS_SQL = f"""
WITH spots AS (SELECT reason FROM ({MISSING_RETURNS}) UNION ALL SELECT 'written' FROM ({RETURNS}))
SELECT outcome, count(reason) AS spot_rows
FROM unnest(['written', 'no_carry_row', 'bad_spot', 'bad_carry', 'first_date', 'no_prior_row',
             'bad_prior', 'overflow']) outcomes(outcome)
LEFT JOIN spots ON reason = outcome GROUP BY outcome
"""
