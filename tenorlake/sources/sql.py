"""DuckDB SQL equivalents of the queries in ``sources.queries``."""

from tenorlake.sql_parts import (
    LATEST_CORRECTIONS,
    MAJOR_CURRENCIES_SQL,
    UNITS_PER_USD_SQL,
    RATE_COLUMNS,
    RATE_KEY,
    RETURNS,
    TENORS,
    carry_sql,
    dense_grid_sql,
    major_matrix_sql,
    merged,
    panel_sql,
    returns_sql,
    wide_carry,
)

# Data lines of every file with a valid header; asof_dt is null for rejected lines.
FILE_LINES_SQL = r"""
WITH files AS (
    SELECT file_id, kind,
           string_split(replace(body, chr(13) || chr(10), chr(10)), chr(10)) AS lines,
           string_split(regexp_replace(lines[1], '^' || chr(65279), ''), ',') AS header
    FROM quote_files),
split AS (
    SELECT file_id, kind, header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM files WHERE trim(header[1], ' ') = 'Date'),
parsed AS (
    SELECT *, string_split(line, ',') AS fields, trim(fields[1], ' ') AS stamp,
           CASE WHEN regexp_full_match(stamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(stamp, '%Y-%m-%d')
                WHEN regexp_full_match(stamp, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(stamp, '%m/%d/%Y') END::DATE AS any_date,
           CASE WHEN year(any_date) >= 1 THEN any_date END AS line_dt
    FROM split WHERE line_no > 1)
SELECT *, CASE WHEN len(fields) <= len(header) THEN line_dt END AS asof_dt FROM parsed
"""

PARSE_QUOTE_FILES_SQL = rf"""
WITH cells AS (
    SELECT *, generate_subscripts(header, 1)::INTEGER AS column_no
    FROM ({FILE_LINES_SQL}) WHERE asof_dt IS NOT NULL),
texts AS (
    SELECT *, trim(header[column_no], ' ') AS currency, trim(fields[column_no], ' ') AS cell
    FROM cells)
SELECT file_id, line_no, column_no, kind, asof_dt, currency,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS quote_value
FROM texts WHERE column_no > 1 AND currency != ''
"""

CLEAN_FEED_QUOTES_SQL = f"""
SELECT DISTINCT quote_id, source_id, quoted_at::DATE AS asof_dt,
       upper(trim(q.currency, ' ')) AS currency, tenor_days, tenor, quote_value, quoted_at,
       published_at
FROM quote_feed q JOIN {TENORS} USING (tenor)
WHERE regexp_full_match(trim(q.currency, ' '), '[A-Za-z]+') AND quoted_at IS NOT NULL
  AND isfinite(quote_value) AND (tenor != 'spot' OR quote_value > 0)
"""

STORED_RATES_SQL = f"SELECT {RATE_COLUMNS} FROM exchange_rate"

READ_SPOT_SQL = """
SELECT asof_dt, currency, units_per_usd AS spot FROM exchange_rate
WHERE tenor_days = 0 AND asof_dt BETWEEN '2023-01-02' AND '2023-12-29'
"""

MAJOR_MARKET_SPOTS_SQL = f"""
SELECT asof_dt, currency, rate AS spot FROM exchange_rate
WHERE tenor_days = 0 AND asof_dt IS NOT NULL AND currency IN {MAJOR_CURRENCIES_SQL}
"""

READ_FORWARD_SQL = """
SELECT asof_dt, currency, tenor_days, rate AS forward FROM exchange_rate
WHERE tenor_days IN (30, 90, 180) AND asof_dt >= '2023-10-02'
"""

WHOLE_CURVES_SQL = """
SELECT asof_dt, currency, tenor_days, units_per_usd AS forward FROM exchange_rate
WHERE asof_dt IS NOT NULL
"""

READ_CARRY_SQL = "SELECT asof_dt, currency, carry FROM fx_carry WHERE tenor_days = 90"

ONE_MONTH_CARRY_MATRIX_SQL = wide_carry(30)

SPOT_MATRIX_SQL = major_matrix_sql("exchange_rate", "rate", 0)

FORWARD_MATRIX_SQL = major_matrix_sql("exchange_rate", "units_per_usd", 90)

CARRY_MATRIX_SQL = f"""
WITH stored AS ({READ_CARRY_SQL}),
grid AS (FROM (SELECT DISTINCT asof_dt FROM stored), (SELECT DISTINCT currency FROM stored))
SELECT asof_dt, list(carry ORDER BY currency) AS carries
FROM grid LEFT JOIN stored USING (asof_dt, currency) GROUP BY asof_dt
"""

TABLE_OF_CORRECTIONS_SQL = f"SELECT {RATE_COLUMNS} FROM ({LATEST_CORRECTIONS})"

FRESH_OVER_STORED_CARRY_SQL = merged("FROM fx_carry", carry_sql())

FEED_RATES_SQL = f"""
WITH closes AS (
    SELECT * FROM ({CLEAN_FEED_QUOTES_SQL})
    QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY quoted_at DESC, quote_id DESC) = 1)
SELECT *, {UNITS_PER_USD_SQL} AS units_per_usd FROM (
    SELECT asof_dt, currency, c.tenor_days, c.tenor,
           s.quote_value + CASE WHEN c.tenor_days = 0 THEN 0 ELSE c.quote_value END AS rate
    FROM closes c JOIN closes s USING (asof_dt, currency) WHERE s.tenor_days = 0)
"""

_SINCE_BATCH_FILTER = "asof_dt >= (SELECT min(asof_dt) FROM batch)"

NIGHTLY_UPDATE_CTES = f"""
WITH batch AS ({FEED_RATES_SQL}),
new_rates AS ({merged("FROM exchange_rate", "FROM batch")}),
fresh_carry AS (FROM ({carry_sql("FROM new_rates")}) WHERE {_SINCE_BATCH_FILTER}),
new_carry AS ({merged("FROM fx_carry", "FROM fresh_carry")}),
all_returns AS ({returns_sql(panel_sql("FROM new_rates", "FROM new_carry"))}),
new_returns AS ({merged(RETURNS, f"FROM all_returns WHERE {_SINCE_BATCH_FILTER}", "asof_dt, currency")})
"""

EXPORT_PLAIN_LAKE_SQL = f"""{NIGHTLY_UPDATE_CTES}
SELECT 'exchange_rate' AS table_name, * FROM new_rates
UNION ALL BY NAME SELECT 'fx_carry' AS table_name, * FROM new_carry
UNION ALL BY NAME SELECT 'fx_return' AS table_name, * FROM new_returns
"""


def _matrix_cells_sql(
    matrix_name: str, table: str, value_col: str, tenor_days: int
) -> str:
    cells_sql = f"""SELECT asof_dt, currency, {value_col} AS cell_value FROM {table}
                WHERE asof_dt IS NOT NULL AND tenor_days = {tenor_days}"""
    return f"""
    SELECT '{matrix_name}' AS matrix, asof_dt, currency,
           (dense_rank() OVER (ORDER BY currency))::INTEGER AS column_no, cell_value
    FROM ({dense_grid_sql(cells_sql)})
    """


EXPORT_CURRENCY_MATRICES_SQL = f"""
{_matrix_cells_sql("spot", "exchange_rate", "units_per_usd", 0)} UNION ALL
{_matrix_cells_sql("forward", "exchange_rate", "units_per_usd", 90)} UNION ALL
{_matrix_cells_sql("carry", "fx_carry", "carry", 90)}
"""

CLUSTERED_MAJOR_CURVES_SQL = (
    f"SELECT * FROM ({WHOLE_CURVES_SQL}) WHERE currency IN {MAJOR_CURRENCIES_SQL}"
)

TABLE_EXTENTS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, min(asof_dt) AS first_dt, max(asof_dt) AS last_dt,
               count(*) AS rows, count(*) - count(asof_dt) AS undated_rows FROM {table}"""
    for table in ("exchange_rate", "fx_carry")
)
