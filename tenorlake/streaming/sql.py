"""DuckDB reference SQL for the final results of ``streaming.queries``."""

from tenorlake.plans.sql import (
    FEED_RATES_SQL,
    RESTATE_CORRECTED_RETURNS_SQL,
    STAGE_EXCHANGE_RATES_SQL,
)
from tenorlake.sources.sql import CLEAN_FEED_QUOTES_SQL
from tenorlake.sql_parts import IS_INVERTED_SQL, carry_sql

_SERIES_WINDOW = "PARTITION BY source_id, currency ORDER BY quoted_at, quote_id"

STREAM_FEED_TO_LAKE_SQL = FEED_RATES_SQL

STREAM_FILES_TO_CARRY_SQL = carry_sql(STAGE_EXCHANGE_RATES_SQL)

STREAM_CORRECTIONS_TO_RETURNS_SQL = RESTATE_CORRECTED_RETURNS_SQL

STREAM_HOURLY_BARS_SQL = f"""
SELECT currency, date_trunc('hour', quoted_at) AS hour_start,
       first(quote_value ORDER BY quoted_at, quote_id) AS open_rate, max(quote_value) AS high_rate,
       min(quote_value) AS low_rate, last(quote_value ORDER BY quoted_at, quote_id) AS close_rate,
       count(*) AS messages
FROM ({CLEAN_FEED_QUOTES_SQL}) WHERE tenor_days = 0 GROUP BY currency, hour_start
"""

STREAM_LIVE_CARRY_SQL = f"""
SELECT *, spot + points AS forward_rate,
       CASE WHEN forward_rate > 0 THEN ln(forward_rate / spot) * if({IS_INVERTED_SQL}, -4, 4) END AS carry
FROM (SELECT source_id, currency, date_trunc('hour', quoted_at) AS hour_start,
             last(quote_value ORDER BY quoted_at, quote_id) FILTER (tenor = 'spot') AS spot,
             last(quote_value ORDER BY quoted_at, quote_id) FILTER (tenor = '3M') AS points
      FROM ({CLEAN_FEED_QUOTES_SQL}) GROUP BY source_id, currency, hour_start)
WHERE spot IS NOT NULL AND points IS NOT NULL
"""

STREAM_QUOTING_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, quoted_at > lag(quoted_at) OVER ({_SERIES_WINDOW})
              + to_minutes(if(max_silence_minutes > 0, max_silence_minutes, 60)) AS opens
    FROM ({CLEAN_FEED_QUOTES_SQL}) LEFT JOIN quote_sources USING (source_id))
SELECT source_id, currency, min(quoted_at) AS session_start, max(quoted_at) AS session_end,
       count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER ({_SERIES_WINDOW}) AS session_no FROM marked)
GROUP BY source_id, currency, session_no
"""

STREAM_JUMP_ALERTS_SQL = f"""
SELECT quote_id, source_id, currency, quoted_at, lag(quote_id) OVER w AS prev_quote_id,
       ln(quote_value / lag(quote_value) OVER w) AS log_move
FROM ({CLEAN_FEED_QUOTES_SQL}) WHERE tenor_days = 0
WINDOW w AS ({_SERIES_WINDOW}) QUALIFY abs(log_move) > 0.03
"""
