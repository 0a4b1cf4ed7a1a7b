"""DuckDB SQL equivalents of the queries in ``quality.queries``."""

from tenorlake.plans.sql import STAGE_EXCHANGE_RATES_SQL
from tenorlake.sources.sql import (
    CLEAN_FEED_QUOTES_SQL,
    FILE_LINES_SQL,
    PARSE_QUOTE_FILES_SQL,
)
from tenorlake.sql_parts import (
    IS_INVERTED_SQL,
    MISSING_RETURNS,
    UNITS_PER_USD_SQL,
    RATE_KEY,
    TENORS,
    VALID_RATES,
    VALID_SPOTS,
    carry_sql,
)

QUOTE_FILE_AUDIT_SQL = rf"""
WITH lines AS ({FILE_LINES_SQL}), parsed AS ({PARSE_QUOTE_FILES_SQL})
SELECT file_id,
       regexp_matches(body, '^' || chr(65279) || '? *Date *(,|\r?\n|$)') IS TRUE AS header_ok,
       (SELECT count(asof_dt) FROM lines WHERE file_id = f.file_id) AS accepted_lines,
       (SELECT count(*) FROM lines WHERE file_id = f.file_id AND asof_dt IS NULL AND line != '')
           AS rejected_lines,
       (SELECT count(*) FROM parsed WHERE file_id = f.file_id) AS cells,
       (SELECT count(*) - count(quote_value) FROM parsed WHERE file_id = f.file_id) AS null_cells,
       (SELECT min(asof_dt) FROM lines WHERE file_id = f.file_id) AS first_dt,
       (SELECT max(asof_dt) FROM lines WHERE file_id = f.file_id) AS last_dt,
       CASE WHEN body IS NOT NULL
            THEN nullif(min(file_id) OVER (PARTITION BY kind, body), file_id) END AS copy_of
FROM quote_files f
"""

RECONCILE_FILES_WITH_LAKE_SQL = f"""
WITH files AS ({STAGE_EXCHANGE_RATES_SQL}),
lake AS (FROM exchange_rate WHERE asof_dt IS NOT NULL AND tenor_days IN (0, 90)),
compared AS (
    SELECT {RATE_KEY},
           CASE WHEN isfinite(f.rate) THEN f.rate END AS file_rate,
           CASE WHEN isfinite(l.rate) THEN l.rate END AS lake_rate,
           CASE WHEN l.tenor IS NULL THEN 'only_files'
                WHEN f.tenor IS NULL THEN 'only_lake'
                WHEN (file_rate IS NULL) != (lake_rate IS NULL) THEN 'one_null'
                WHEN abs(file_rate - lake_rate) > 0.001 * abs(lake_rate) THEN 'differs'
           END AS status
    FROM files f FULL JOIN lake l USING ({RATE_KEY}))
SELECT {RATE_KEY}, status, file_rate, lake_rate FROM compared
WHERE status IS NOT NULL
  AND asof_dt BETWEEN (SELECT min(asof_dt) FROM files) AND (SELECT max(asof_dt) FROM files)
  AND asof_dt BETWEEN (SELECT min(asof_dt) FROM lake) AND (SELECT max(asof_dt) FROM lake)
"""

LAKE_COVERAGE_SQL = f"""
SELECT table_name, currency, tenor_days, min(asof_dt) AS first_dt, max(asof_dt) AS last_dt,
       count(*) AS row_count, count(DISTINCT asof_dt) AS date_count,
       count(*) FILTER (amount IS NULL OR isnan(amount)) AS missing_count
FROM (SELECT 'exchange_rate' AS table_name, {RATE_KEY}, units_per_usd AS amount FROM exchange_rate
      UNION ALL SELECT 'fx_carry', {RATE_KEY}, carry FROM fx_carry)
GROUP BY table_name, CUBE (currency, tenor_days)
"""

_VIOLATION_CLAUSES = {
    "undated": "WHERE asof_dt IS NULL",
    "wrong_label": f"ANTI JOIN {TENORS} USING (tenor, tenor_days)",
    "missing_rate": "WHERE rate IS NULL OR isnan(rate)",
    "impossible_rate": "WHERE rate <= 0 OR isinf(rate)",
    "wrong_conversion": f"""WHERE rate > 0 AND isfinite(rate)
        AND (units_per_usd IS NULL OR NOT isfinite(units_per_usd)
             OR abs(units_per_usd - {UNITS_PER_USD_SQL}) > 1e-9 * {UNITS_PER_USD_SQL})""",
    "orphan_forward": """ANTI JOIN (FROM exchange_rate WHERE tenor_days = 0)
        USING (asof_dt, currency) WHERE asof_dt IS NOT NULL AND tenor_days > 0""",
}

RATE_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT {RATE_KEY}, '{rule}' AS rule FROM exchange_rate {clause}"
    for rule, clause in _VIOLATION_CLAUSES.items()
)

CARRY_DRIFT_AUDIT_SQL = f"""
SELECT currency, tenor_days, year(asof_dt)::INTEGER AS year, count(f.carry - s.carry) AS compared,
       count(*) - count(s.carry) AS only_fresh, count(*) - count(f.carry) AS only_stored,
       count(*) FILTER (abs(f.carry - s.carry) > 0.001) AS drifted,
       max(abs(f.carry - s.carry)) AS max_abs_diff,
       min(asof_dt) FILTER (abs(f.carry - s.carry) > 0.001) AS first_drift_dt
FROM (FROM ({carry_sql(tenors="> 0")}) WHERE carry IS NOT NULL) f
FULL JOIN (FROM fx_carry WHERE isfinite(carry)) s USING ({RATE_KEY})
GROUP BY ALL
"""

MISSING_RETURN_REASONS_SQL = MISSING_RETURNS

# Date spine from each currency's first to last valid spot, as-of joined to the latest valid spot.
_SPOT_GRID = f"""
WITH valid AS ({VALID_SPOTS}),
grid AS (
    SELECT asof_dt, currency
    FROM (SELECT DISTINCT asof_dt FROM exchange_rate WHERE tenor_days = 0)
    JOIN (SELECT currency, min(asof_dt) AS since, max(asof_dt) AS until FROM valid GROUP BY ALL)
      ON asof_dt BETWEEN since AND until)
SELECT g.*, v.spot, v.asof_dt AS source_dt
FROM grid g ASOF JOIN valid v ON g.currency = v.currency AND g.asof_dt >= v.asof_dt
"""

SPOT_GAPS_SQL = f"""
SELECT currency, min(asof_dt) AS gap_start, max(asof_dt) AS gap_end, count(*) AS missing_days,
       count(*) - count(tenor_days) AS absent_days
FROM ({_SPOT_GRID}) LEFT JOIN (FROM exchange_rate WHERE tenor_days = 0) USING (asof_dt, currency)
WHERE asof_dt > source_dt GROUP BY currency, source_dt
"""

FILL_SPOT_GAPS_SQL = f"""
SELECT asof_dt, currency, CASE WHEN age <= 5 THEN spot END AS spot, source_dt, age::INTEGER AS age
FROM (SELECT *, row_number() OVER (PARTITION BY currency, source_dt ORDER BY asof_dt) - 1 AS age
      FROM ({_SPOT_GRID}))
"""

STALE_SPOT_RUNS_SQL = f"""
SELECT currency, min(asof_dt) AS run_start, max(asof_dt) AS run_end, count(*) AS observations, spot,
       max(asof_dt) = max(latest) AS ongoing
FROM (SELECT *, max(asof_dt) OVER (PARTITION BY currency) AS latest,
             row_number() OVER (PARTITION BY currency ORDER BY asof_dt)
             - row_number() OVER (PARTITION BY currency, spot ORDER BY asof_dt) AS island
      FROM ({VALID_SPOTS}))
GROUP BY currency, spot, island HAVING count(*) >= 3
"""

SPOT_OUTLIERS_SQL = f"""
SELECT *, median(spot) OVER w AS local_median, ln(spot / local_median) AS deviation
FROM ({VALID_SPOTS})
WINDOW w AS (PARTITION BY currency ORDER BY asof_dt ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER w >= 3 AND abs(deviation) > 0.04
"""

BUILD_PROCESSED_RATES_SQL = f"""
SELECT {RATE_KEY}, tenor, if({IS_INVERTED_SQL}, 1 / units, units) AS rate, units AS units_per_usd, repaired
FROM (
    SELECT {RATE_KEY}, tenors.tenor, o.spot IS NOT NULL AS repaired,
           units_per_usd * coalesce(o.local_median / o.spot, 1) AS units
    FROM ({VALID_RATES}) JOIN {TENORS} USING (tenor_days)
    SEMI JOIN ({VALID_SPOTS}) USING (asof_dt, currency)
    LEFT JOIN ({SPOT_OUTLIERS_SQL}) o USING (asof_dt, currency))
"""

SOURCE_SCORECARD_SQL = f"""
WITH volume AS (
    SELECT source_id, count(*) AS deliveries, count(DISTINCT quote_id) AS messages
    FROM quote_feed GROUP BY source_id),
usable AS (
    SELECT source_id, count(*) AS accepted, count(DISTINCT currency) AS currencies,
           count(*) FILTER (delay > 60) AS late, median(delay) AS median_delay
    FROM (SELECT *, (epoch_us(published_at) - epoch_us(quoted_at)) / 1e6 AS delay
          FROM ({CLEAN_FEED_QUOTES_SQL}))
    GROUP BY source_id)
SELECT source_id, source_name, coalesce(deliveries, 0) AS deliveries,
       coalesce(messages, 0) AS messages, coalesce(accepted, 0) AS accepted,
       coalesce(currencies, 0) AS currencies, coalesce(late, 0) AS late, median_delay
FROM quote_sources FULL JOIN volume USING (source_id) LEFT JOIN usable USING (source_id)
"""

# The exact counts that approx_feed_coverage estimates.
EXACT_FEED_COVERAGE_SQL = f"""
SELECT source_id, month_start, count(*) AS messages,
       count(DISTINCT (currency, tenor_days, date_trunc('minute', quoted_at))) AS slots
FROM (SELECT *, date_trunc('month', asof_dt)::DATE AS month_start FROM ({CLEAN_FEED_QUOTES_SQL}))
GROUP BY CUBE (source_id, month_start) HAVING count(*) > 0
"""

FEED_HEAVY_HITTERS_SQL = """
SELECT source_id, currency, count(*) AS deliveries,
       (sum(count(*)) OVER ())::BIGINT AS total_deliveries
FROM (SELECT source_id, upper(trim(q.currency, ' ')) AS currency FROM quote_feed q
      WHERE regexp_full_match(trim(q.currency, ' '), '[A-Za-z]+'))
GROUP BY source_id, currency QUALIFY deliveries >= 0.0045 * total_deliveries
"""
