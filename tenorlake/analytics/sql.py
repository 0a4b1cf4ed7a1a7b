"""DuckDB SQL equivalents of ``analytics.queries``."""

from tenorlake.functions.sql import MONTHLY_EXPIRIES_SQL
from tenorlake.sources.sql import CLEAN_FEED_QUOTES_SQL
from tenorlake.sql_parts import (
    IMM_CALENDAR,
    IS_INVERTED_SQL,
    RATE_KEY,
    RETURNS,
    RETURNS_WITH_CARRY,
    VALID_RATES,
    VALID_SPOTS,
)

_CURRENCY_WINDOW = "PARTITION BY currency ORDER BY asof_dt"

FEED_POINT_IN_TIME_SQL = f"""
SELECT {RATE_KEY}, last(quote_value ORDER BY quoted_at, quote_id) FILTER (NOT late) AS known_value,
       last(quote_value ORDER BY quoted_at, quote_id) AS final_value,
       count(*) FILTER (late) AS late_messages, last(late ORDER BY quoted_at, quote_id) AS restated
FROM (SELECT *, published_at >= asof_dt + INTERVAL 1 DAY AS late FROM ({CLEAN_FEED_QUOTES_SQL}))
GROUP BY {RATE_KEY}
"""

FEED_CONSENSUS_FIXING_SQL = f"""
SELECT {RATE_KEY}, count(*) AS sources, median(vote) AS fixing, min(vote) AS low, max(vote) AS high
FROM (SELECT {RATE_KEY}, last(quote_value ORDER BY quoted_at, quote_id) AS vote
      FROM ({CLEAN_FEED_QUOTES_SQL}) WHERE quoted_at::TIME <= TIME '16:00:00'
      GROUP BY {RATE_KEY}, source_id)
GROUP BY {RATE_KEY}
"""

FEED_OUTRIGHT_FORWARDS_SQL = f"""
WITH clean AS ({CLEAN_FEED_QUOTES_SQL}),
spots AS (
    SELECT currency AS code, quoted_at AS spot_at, max(quote_id) AS spot_id,
           arg_max(quote_value, quote_id) AS spot
    FROM clean WHERE tenor_days = 0 GROUP BY currency, quoted_at)
SELECT quote_id, currency, tenor_days, quoted_at,
       CASE WHEN spot_at >= quoted_at - INTERVAL 60 MINUTE THEN spot_id END AS spot_quote_id,
       CASE WHEN spot_quote_id IS NOT NULL THEN spot + quote_value END AS forward_rate,
       CASE WHEN forward_rate > 0
            THEN ln(forward_rate / spot) * 360 / tenor_days * if({IS_INVERTED_SQL}, -1, 1) END AS carry
FROM clean ASOF LEFT JOIN spots ON code = currency AND quoted_at >= spot_at
WHERE tenor_days > 0
"""

CROSS_RATES_SQL = f"""
WITH legs AS (
    SELECT asof_dt, currency, spot, units_per_usd AS forward FROM ({VALID_SPOTS})
    LEFT JOIN (FROM ({VALID_RATES}) WHERE tenor_days = 90) USING (asof_dt, currency))
SELECT asof_dt, b.currency AS base, c.currency, c.spot / b.spot AS cross_spot,
       c.forward / b.forward AS cross_forward, ln(cross_forward / cross_spot) * 4 AS cross_carry
FROM legs b JOIN legs c USING (asof_dt)
WHERE b.currency IN ('EUR', 'GBP', 'JPY') AND c.currency != b.currency
"""

_CURVE_SEGMENTS_SQL = f"""
SELECT asof_dt, currency, tenor_days AS near_days, units_per_usd AS near,
       lead(tenor_days) OVER w AS far_days, lead(units_per_usd) OVER w AS far
FROM ({VALID_RATES}) WINDOW w AS (PARTITION BY asof_dt, currency ORDER BY tenor_days)
QUALIFY far IS NOT NULL
"""

CARRY_TERM_STRUCTURE_SQL = f"""
SELECT *, segment_carry - lag(segment_carry)
          OVER (PARTITION BY asof_dt, currency ORDER BY near_days) AS steepening
FROM (SELECT asof_dt, currency, near_days, far_days,
             ln(far / near) * 360 / (far_days - near_days) AS segment_carry FROM ({_CURVE_SEGMENTS_SQL}))
"""

IMM_FORWARD_RATES_SQL = f"""
WITH spots AS (
    SELECT s.*, imm_dt, (imm_dt - asof_dt)::INTEGER AS days_to_imm
    FROM ({VALID_SPOTS}) s ASOF JOIN ({IMM_CALENDAR}) ON asof_dt < imm_dt)
SELECT asof_dt, currency, imm_dt, days_to_imm,
       near * exp(ln(far / near) * (days_to_imm - near_days) / (far_days - near_days))
           AS imm_forward,
       ln(imm_forward / spot) * 360 / days_to_imm AS imm_carry
FROM spots JOIN ({_CURVE_SEGMENTS_SQL}) USING (asof_dt, currency) WHERE near_days < days_to_imm
QUALIFY near_days = max(near_days) OVER (PARTITION BY asof_dt, currency)
"""

MONTHLY_EXPIRY_CALENDAR_SQL = f"""
SELECT currency, year, month, expiry_dt, max(asof_dt) FILTER (asof_dt <= expiry_dt) AS fixing_dt,
       last(spot ORDER BY asof_dt) FILTER (asof_dt <= expiry_dt) AS fixing_spot
FROM ({VALID_SPOTS})
JOIN ({MONTHLY_EXPIRIES_SQL}) ON year = year(asof_dt) AND month = month(asof_dt)
GROUP BY currency, year, month, expiry_dt
"""

TAG_NEXT_IMM_DATE_SQL = f"""
WITH imm AS ({IMM_CALENDAR})
SELECT {RATE_KEY}, p.imm_dt AS prev_imm_dt, n.imm_dt AS next_imm_dt,
       (n.imm_dt - asof_dt)::INTEGER AS days_to_imm
FROM exchange_rate ASOF LEFT JOIN imm p ON asof_dt >= p.imm_dt
ASOF LEFT JOIN imm n ON asof_dt < n.imm_dt
"""

_COMPOUNDED_RETURNS_SQL = """
count(*) AS days, product(1 + r.spot_return) - 1 AS spot_return,
product(1 + r.total_return) - product(1 + r.spot_return) AS carry_return,
product(1 + r.total_return) - 1 AS total_return
"""

PERIOD_RETURNS_SQL = f"""
SELECT currency, period, date_trunc(period, asof_dt)::DATE AS period_start, {_COMPOUNDED_RETURNS_SQL}
FROM ({RETURNS}) r, (VALUES ('week'), ('month'), ('year')) periods(period)
GROUP BY currency, period, period_start
"""

IMM_PERIOD_RETURNS_SQL = f"""
WITH periods AS (
    FROM (SELECT DISTINCT asof_dt FROM fx_carry) ASOF JOIN ({IMM_CALENDAR}) ON asof_dt < imm_dt)
SELECT currency, imm_dt, min(asof_dt) AS first_dt, max(asof_dt) AS last_dt, {_COMPOUNDED_RETURNS_SQL}
FROM ({RETURNS}) r JOIN periods USING (asof_dt) GROUP BY currency, imm_dt
"""

TOTAL_RETURN_INDEX_SQL = f"""
WITH levels AS (
    SELECT asof_dt, currency, 100 * product(1 + total_return) OVER ({_CURRENCY_WINDOW}) AS index_level,
           100 * product(1 + spot_return) OVER ({_CURRENCY_WINDOW}) AS spot_index
    FROM ({RETURNS})),
peaks AS (
    SELECT *, greatest(100, max(index_level) OVER ({_CURRENCY_WINDOW})) AS peak_level,
           index_level / peak_level - 1 AS drawdown
    FROM levels)
SELECT *, min(drawdown) OVER ({_CURRENCY_WINDOW}) AS max_drawdown FROM peaks
"""

CURRENCY_PERFORMANCE_SQL = f"""
SELECT currency, count(*) AS days, 260 * avg(spot_return) AS annual_spot,
       260 * avg(carry_return) AS annual_carry, 260 * avg(total_return) AS annual_total,
       stddev_samp(total_return) * sqrt(260) AS volatility,
       CASE WHEN volatility >= 1e-6 THEN annual_total / volatility END AS sharpe,
       avg((total_return > 1e-12)::INTEGER) AS hit_rate,
       max(total_return) AS best_day, min(total_return) AS worst_day
FROM ({RETURNS}) GROUP BY currency
"""

ROLLING_RETURN_FEATURES_SQL = f"""
SELECT asof_dt, currency,
       CASE WHEN count(*) OVER m = 21 THEN product(1 + total_return) OVER m - 1 END AS momentum_21,
       CASE WHEN count(*) OVER q = 65 THEN product(1 + total_return) OVER q - 1 END AS momentum_65,
       CASE WHEN count(*) OVER m = 21 THEN stddev_samp(total_return) OVER m * sqrt(260) END
           AS volatility_21,
       CASE WHEN volatility_21 >= 1e-6 THEN carry / volatility_21 END AS carry_to_risk
FROM ({RETURNS_WITH_CARRY})
WINDOW m AS ({_CURRENCY_WINDOW} ROWS 20 PRECEDING), q AS ({_CURRENCY_WINDOW} ROWS 64 PRECEDING)
"""

_FORWARD_RETURNS_SQL = " UNION ALL ".join(
    f"""SELECT asof_dt, currency, {days} AS horizon, product(1 + total_return) OVER w - 1 AS outcome
        FROM returns WINDOW w AS ({_CURRENCY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND {days} FOLLOWING)
        QUALIFY count(*) OVER w = {days}"""
    for days in (1, 5, 21)
)

SIGNAL_INFORMATION_COEFFICIENTS_SQL = f"""
WITH returns AS MATERIALIZED ({RETURNS_WITH_CARRY}),
signals AS (
    FROM (FROM ({ROLLING_RETURN_FEATURES_SQL}) JOIN returns USING (asof_dt, currency))
    UNPIVOT (level FOR signal IN (momentum_21, momentum_65, carry_to_risk, carry))),
pairs AS (
    SELECT asof_dt, signal, horizon, round(level, 10) AS x, round(outcome, 10) AS y
    FROM signals JOIN ({_FORWARD_RETURNS_SQL}) USING (asof_dt, currency)
    WHERE isfinite(level) AND isfinite(outcome)),
ranks AS (
    SELECT *, (rank() OVER (g ORDER BY x) + count(*) OVER (g ORDER BY x)) / 2 AS a,
              (rank() OVER (g ORDER BY y) + count(*) OVER (g ORDER BY y)) / 2 AS b
    FROM pairs WINDOW g AS (PARTITION BY asof_dt, signal, horizon))
SELECT asof_dt, signal, horizon, count(*) AS currencies,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS rank_ic
FROM ranks GROUP BY asof_dt, signal, horizon HAVING count(*) >= 3
"""

EWMA_VOLATILITY_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT asof_dt, currency, total_return AS r, row_number() OVER ({_CURRENCY_WINDOW}) AS n
    FROM ({RETURNS})),
steps AS (
    SELECT *, r * r AS v, NULL::DOUBLE AS v0 FROM numbered WHERE n = 1
    UNION ALL
    SELECT b.*, 0.94 * a.v + 0.06 * b.r * b.r, a.v
    FROM steps a JOIN numbered b ON b.currency = a.currency AND b.n = a.n + 1)
SELECT asof_dt, currency, sqrt(260 * v) AS volatility,
       CASE WHEN v0 >= 1e-14 THEN r / sqrt(v0) END AS scaled_return
FROM steps
"""

DOLLAR_FACTOR_BETAS_SQL = f"""
SELECT asof_dt, currency, factor_return,
       CASE WHEN var_samp(factor_return) OVER w >= 1e-14
            THEN regr_slope(total_return, factor_return) OVER w END AS beta,
       avg(total_return) OVER w - beta * avg(factor_return) OVER w AS alpha
FROM (SELECT *, avg(total_return) OVER (PARTITION BY asof_dt) AS factor_return FROM ({RETURNS}))
WINDOW w AS ({_CURRENCY_WINDOW} ROWS 64 PRECEDING) QUALIFY count(*) OVER w = 65
"""

CARRY_RANK_SIGNAL_SQL = """
SELECT asof_dt, currency, carry, (rank() OVER (d ORDER BY carry))::INTEGER AS carry_rank,
       (5 * (carry_rank - 1) // count(*) OVER d + 1)::INTEGER AS quintile,
       CASE WHEN min(carry) OVER d < max(carry) OVER d
            THEN (carry - avg(carry) OVER d) / stddev_samp(carry) OVER d END AS zscore
FROM fx_carry WHERE tenor_days = 90 AND isfinite(carry) WINDOW d AS (PARTITION BY asof_dt)
"""

CARRY_PORTFOLIO_RETURNS_SQL = f"""
WITH sorted AS (
    SELECT currency, date_trunc('month', asof_dt) AS formed, arg_max(quintile, asof_dt) AS quintile
    FROM ({CARRY_RANK_SIGNAL_SQL}) GROUP BY currency, formed),
baskets AS (
    SELECT asof_dt, quintile, count(*) AS members, avg(spot_return) AS spot_return,
           avg(carry_return) AS carry_return, avg(total_return) AS total_return
    FROM ({RETURNS}) JOIN sorted USING (currency)
    WHERE formed + INTERVAL 1 MONTH = date_trunc('month', asof_dt) GROUP BY asof_dt, quintile)
SELECT b.*, b.total_return - low.total_return AS excess_return
FROM baskets b LEFT JOIN baskets low ON low.asof_dt = b.asof_dt AND low.quintile = 1
"""

RETURN_CORRELATION_MATRIX_SQL = f"""
WITH daily AS (SELECT asof_dt, currency, total_return AS r FROM ({RETURNS}))
SELECT a.currency AS currency_a, b.currency AS currency_b, count(*) AS days,
       covar_samp(a.r, b.r) AS covariance,
       CASE WHEN least(var_samp(a.r), var_samp(b.r)) >= 1e-14 THEN corr(a.r, b.r) END AS correlation
FROM daily a JOIN daily b ON a.asof_dt = b.asof_dt AND a.currency < b.currency
GROUP BY a.currency, b.currency HAVING count(*) >= 21
"""

CURRENCY_BLOCS_SQL = f"""
WITH RECURSIVE close AS MATERIALIZED (
    FROM ({RETURN_CORRELATION_MATRIX_SQL}) WHERE correlation >= 0.8 AND days >= 65),
edges AS (
    SELECT currency_a AS a, currency_b AS b FROM close
    UNION ALL SELECT currency_b, currency_a FROM close),
reach AS (
    SELECT DISTINCT currency, currency AS member FROM ({RETURNS})
    UNION SELECT currency, b FROM reach JOIN edges ON a = member)
SELECT currency, min(member) AS bloc, count(*) AS bloc_size,
       (SELECT count(*) FROM edges WHERE a = currency) AS links
FROM reach GROUP BY currency
"""

APPROX_PROXY_CURRENCIES_SQL = f"""
WITH centred AS (
    SELECT asof_dt, currency, total_return - avg(total_return) OVER c AS r FROM ({RETURNS})
    WINDOW c AS (PARTITION BY currency)
    QUALIFY count(*) OVER c >= 21 AND var_samp(total_return) OVER c > 1e-14),
lengths AS (SELECT currency, sqrt(sum(r * r)) AS size FROM centred GROUP BY currency),
dots AS (
    SELECT a.currency, b.currency AS proxy, sum(a.r * b.r) AS dot
    FROM centred a JOIN centred b USING (asof_dt) GROUP BY ALL),
cosines AS (
    SELECT a.currency, b.currency AS proxy,
           round(coalesce(dot, 0) / a.size / b.size, 12) AS similarity
    FROM lengths a JOIN lengths b ON a.currency != b.currency
    LEFT JOIN dots d ON d.currency = a.currency AND d.proxy = b.currency)
SELECT currency,
       (row_number() OVER (PARTITION BY currency ORDER BY similarity DESC, proxy))::INTEGER
           AS proxy_rank,
       proxy, similarity
FROM cosines QUALIFY proxy_rank <= 3
"""
