"""DuckDB SQL equivalents of the queries in ``portfolio.queries``."""

from tenorlake.analytics.sql import PERIOD_RETURNS_SQL, ROLLING_RETURN_FEATURES_SQL
from tenorlake.functions.sql import POSITIONS_ON_IMM_CALENDAR_SQL
from tenorlake.sql_parts import IMM_CALENDAR, RETURNS, VALID_SPOTS, carry_sql

_POSITIONS = f"""
SELECT p.* REPLACE (coalesce(imm_offset, 0) AS imm_offset), i.imm_dt AS maturity_dt
FROM ({POSITIONS_ON_IMM_CALENDAR_SQL}) p
LEFT JOIN ({IMM_CALENDAR}) i ON i.imm_no = p.imm_no + coalesce(p.imm_offset, 0)
"""

_OPEN_POSITIONS = f"""
SELECT * FROM ({_POSITIONS})
WHERE notional_usd IS NOT NULL AND start_dt <= '2024-01-12' AND maturity_dt > '2024-01-12'
"""

POSITION_IMM_DATES_SQL = f"""
SELECT position_id, start_dt, imm_offset, maturity_dt,
       (maturity_dt - start_dt)::INTEGER AS term_days
FROM ({_POSITIONS})
"""

POSITION_ROLL_CHAINS_SQL = """
WITH RECURSIVE chains AS (
    SELECT p.position_id, p.position_id AS root_id, p.start_dt AS opened_dt, 0 AS rolls,
           CASE WHEN p.rolled_from IS NULL THEN 'complete' ELSE 'broken' END AS status
    FROM forward_positions p ANTI JOIN forward_positions q ON q.position_id = p.rolled_from
    UNION ALL
    SELECT p.position_id, root_id, opened_dt, rolls + 1, status
    FROM chains c JOIN forward_positions p ON p.rolled_from = c.position_id)
SELECT position_id, root_id, opened_dt, rolls, coalesce(status, 'circular') AS status
FROM forward_positions LEFT JOIN chains USING (position_id)
"""

POSITION_VALUATION_SQL = f"""
WITH marks AS (
    SELECT currency, asof_dt AS mark_dt, spot, carry
    FROM ({carry_sql()}) JOIN ({VALID_SPOTS}) USING (asof_dt, currency)
    WHERE carry IS NOT NULL AND asof_dt <= '2024-01-12'
    QUALIFY row_number() OVER (PARTITION BY currency ORDER BY asof_dt DESC) = 1)
SELECT position_id, book_id, currency, maturity_dt, mark_dt,
       spot * exp(carry * (maturity_dt - DATE '2024-01-12') / 360) AS market_forward,
       CASE WHEN deal_rate > 0 AND isfinite(deal_rate)
            THEN notional_usd * (deal_rate / nullif(market_forward, 0) - 1) END AS value_usd
FROM ({_OPEN_POSITIONS}) LEFT JOIN marks USING (currency)
"""

IMM_MATURITY_LADDER_SQL = f"""
SELECT *, coalesce(sum(net_usd) OVER (PARTITION BY book_id, currency ORDER BY maturity_dt
              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 0)::BIGINT AS remaining_usd
FROM (SELECT book_id, currency, maturity_dt, count(*) AS positions,
             coalesce(sum(notional_usd) FILTER (notional_usd > 0), 0)::BIGINT AS long_usd,
             coalesce(sum(-notional_usd) FILTER (notional_usd < 0), 0)::BIGINT AS short_usd,
             long_usd - short_usd AS net_usd
      FROM ({_OPEN_POSITIONS}) GROUP BY book_id, currency, maturity_dt)
"""

BOOK_PNL_ATTRIBUTION_SQL = f"""
SELECT book_id, asof_dt, count(*) AS positions, sum(abs(notional_usd))::BIGINT AS gross_usd,
       sum(notional_usd * spot_return) AS spot_pnl, sum(notional_usd * carry_return) AS carry_pnl,
       sum(notional_usd * total_return) AS total_pnl
FROM ({_POSITIONS}) JOIN ({RETURNS}) USING (currency)
WHERE notional_usd IS NOT NULL AND start_dt < asof_dt AND asof_dt <= maturity_dt
GROUP BY book_id, asof_dt
"""

BOOK_VALUE_AT_RISK_SQL = f"""
WITH history AS (FROM ({RETURNS}) WHERE asof_dt <= '2024-01-12'),
losses AS (
    SELECT book_id, asof_dt, -sum(notional_usd * coalesce(total_return, 0)) AS loss
    FROM (FROM ({_OPEN_POSITIONS}) LEFT JOIN (SELECT DISTINCT asof_dt FROM history) ON true)
    LEFT JOIN history USING (asof_dt, currency) GROUP BY book_id, asof_dt),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY loss DESC)
              <= ceil(count(asof_dt) OVER (PARTITION BY book_id) / 100) AS in_tail
    FROM losses)
SELECT book_id, count(asof_dt) AS scenarios, min(loss) FILTER (in_tail) AS value_at_risk,
       avg(loss) FILTER (in_tail) AS expected_shortfall
FROM ranked GROUP BY book_id
"""

SETTLE_MATURED_POSITIONS_SQL = f"""
WITH matured AS MATERIALIZED (
    FROM ({_POSITIONS})
    WHERE notional_usd IS NOT NULL AND start_dt < maturity_dt AND maturity_dt <= '2024-01-12'),
settled AS (
    SELECT position_id, book_id, p.currency, maturity_dt, asof_dt AS fixing_dt, spot AS fixing_spot,
           CASE WHEN deal_rate > 0 AND isfinite(deal_rate)
                THEN notional_usd * (deal_rate / spot - 1) END AS realized_usd
    FROM matured p
    ASOF LEFT JOIN ({VALID_SPOTS}) s ON s.currency = p.currency AND maturity_dt >= asof_dt)
SELECT *, sum(coalesce(realized_usd, 0)) OVER so_far AS book_realized_usd
FROM settled WINDOW so_far AS (PARTITION BY book_id ORDER BY maturity_dt)
"""

REBALANCE_SIGNAL_PORTFOLIOS_SQL = f"""
WITH months AS MATERIALIZED (
    SELECT period_start AS month_start, currency, total_return
    FROM ({PERIOD_RETURNS_SQL}) WHERE period = 'month'),
signals AS (
    FROM (FROM ({ROLLING_RETURN_FEATURES_SQL}) JOIN fx_carry USING (asof_dt, currency)
          WHERE tenor_days = 90)
    UNPIVOT (level FOR signal IN (momentum_21, momentum_65, carry_to_risk, carry))),
scores AS (
    SELECT signal, last_day(asof_dt) + 1 AS month_start, currency,
           arg_max(round(level, 10), asof_dt) AS score
    FROM signals WHERE isfinite(level) GROUP BY ALL),
tilts AS (
    SELECT *, rank() OVER (g ORDER BY score) - rank() OVER (g ORDER BY score DESC) AS tilt
    FROM scores WINDOW g AS (PARTITION BY signal, month_start)),
weights AS MATERIALIZED (
    SELECT signal, month_start, currency,
           tilt / greatest(sum(abs(tilt)) OVER (PARTITION BY signal, month_start) / 2, 1) AS held
    FROM tilts),
earlier AS (SELECT * REPLACE (last_day(month_start) + 1 AS month_start) FROM weights)
SELECT signal, month_start, currency, coalesce(weights.held, 0) AS weight,
       weight - coalesce(earlier.held, 0) AS trade,
       coalesce(weight * total_return, 0) AS contribution
FROM weights FULL JOIN earlier USING (signal, month_start, currency)
LEFT JOIN months USING (month_start, currency)
WHERE month_start <= (SELECT last_day(max(month_start)) + 1 FROM months)
"""
