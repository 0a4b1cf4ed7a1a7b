"""DuckDB SQL fragments shared by each package's ``sql`` module.

Those modules provide a reference implementation of each query, written for clarity rather than
scale. The tests compare Spark results against them. Input tables are referenced by name.
"""

MAJOR_CURRENCIES_SQL = "('AUD', 'CAD', 'CHF', 'EUR', 'GBP', 'JPY', 'MXN', 'NZD')"
IS_INVERTED_SQL = "currency IN ('EUR', 'GBP', 'AUD', 'NZD')"
UNITS_PER_USD_SQL = (
    f"CASE WHEN {IS_INVERTED_SQL} THEN 1 / nullif(rate, 0) ELSE rate END"
)
RATE_COLUMNS = "asof_dt, currency, tenor_days, tenor, rate, units_per_usd"
RATE_KEY = "asof_dt, currency, tenor_days"

TENORS = """(VALUES ('spot', 0, NULL), ('1M', 30, 21), ('3M', 90, 65), ('6M', 180, 130),
                    ('1Y', 360, 260)) tenors(tenor, tenor_days, trading_days)"""

# All IMM dates, generated by checking each day on which a third Wednesday can fall.
IMM_CALENDAR = """
SELECT make_date(y, m, d) AS imm_dt, row_number() OVER (ORDER BY y, m) AS imm_no
FROM range(1, 10000) years(y), range(3, 13, 3) months(m), range(15, 22) days(d)
WHERE isodow(make_date(y, m, d)) = 3
"""

VALID_RATES = """
SELECT * FROM exchange_rate
WHERE asof_dt IS NOT NULL AND tenor_days >= 0 AND units_per_usd > 0 AND isfinite(units_per_usd)
"""

VALID_SPOTS = f"""
SELECT asof_dt, currency, units_per_usd AS spot FROM ({VALID_RATES}) WHERE tenor_days = 0
"""

LATEST_CORRECTIONS = f"""
SELECT correction_id, {RATE_COLUMNS} FROM rate_corrections
QUALIFY row_number() OVER (PARTITION BY {RATE_KEY} ORDER BY correction_id DESC) = 1
"""


def merged(target: str, source: str, key: str = RATE_KEY) -> str:
    """Build a query that returns ``target`` with the rows of ``source`` upserted on ``key``."""
    return f"""
    SELECT * FROM ({target}) ANTI JOIN ({source}) USING ({key})
    UNION ALL BY NAME SELECT * FROM ({source})
    """


def carry_sql(rates: str = "FROM exchange_rate", tenors: str = "= 90") -> str:
    return f"""
    WITH rates AS ({rates})
    SELECT f.asof_dt, f.currency, f.tenor_days,
           CASE WHEN f.units_per_usd > 0 AND isfinite(f.units_per_usd)
                 AND s.units_per_usd > 0 AND isfinite(s.units_per_usd)
                THEN ln(f.units_per_usd / s.units_per_usd) * 360 / f.tenor_days END AS carry
    FROM rates f
    LEFT JOIN rates s ON s.asof_dt = f.asof_dt AND s.currency = f.currency AND s.tenor_days = 0
    WHERE f.asof_dt IS NOT NULL AND f.tenor_days {tenors}
    """


def panel_sql(
    rates: str = "FROM exchange_rate", carry: str = "FROM fx_carry", days: int = 90
) -> str:
    return f"""
    SELECT asof_dt, currency, s.units_per_usd AS spot, c.carry
    FROM ({rates}) s JOIN ({carry}) c USING (asof_dt, currency)
    WHERE s.tenor_days = 0 AND c.tenor_days = {days}
    """


def lagged_panel_sql(panel: str, n_days: int = 1) -> str:
    return f"""
    WITH panel AS ({panel}),
    calendar AS (
        SELECT asof_dt, lag(asof_dt, {n_days}) OVER (ORDER BY asof_dt) AS prev_dt
        FROM (SELECT DISTINCT asof_dt FROM panel)),
    -- Materialized, or DuckDB may join the panel to itself on currency alone.
    dated AS MATERIALIZED (FROM panel JOIN calendar USING (asof_dt))
    SELECT p.*, q.spot AS spot_prev, q.carry AS carry_prev, q.currency IS NOT NULL AS has_prev
    FROM dated p LEFT JOIN panel q ON q.asof_dt = p.prev_dt AND q.currency = p.currency
    """


def returns_sql(panel: str, n_days: int = 1, trading_days: int = 65) -> str:
    return f"""
    SELECT * FROM (
        SELECT asof_dt, currency, spot_prev / spot - 1 AS spot_return,
               1 - exp(carry / 4 * {trading_days - n_days} / {trading_days} - carry_prev / 4)
                   AS carry_return,
               spot_return + carry_return AS total_return, year(asof_dt)::INTEGER AS year
        FROM ({lagged_panel_sql(panel, n_days)})
        WHERE spot > 0 AND isfinite(spot) AND spot_prev > 0 AND isfinite(spot_prev)
          AND isfinite(carry) AND isfinite(carry_prev))
    WHERE isfinite(spot_return) AND isfinite(carry_return) AND isfinite(total_return)
    """


def implied_returns_sql(rates: str) -> str:
    """Build a query that derives daily returns from rates alone."""
    return returns_sql(panel_sql(rates, carry_sql(rates)))


def major_matrix_sql(table: str, value_col: str, tenor_days: int) -> str:
    currencies = MAJOR_CURRENCIES_SQL.strip("()").replace("'", "").split(", ")
    columns = ", ".join(
        f"max({value_col}) FILTER (currency = '{currency}') AS {currency}"
        for currency in currencies
    )
    return f"""
    SELECT asof_dt, {columns} FROM {table}
    WHERE asof_dt IS NOT NULL AND tenor_days = {tenor_days} AND currency IN {MAJOR_CURRENCIES_SQL}
    GROUP BY asof_dt
    """


def wide_carry(tenor_days: int) -> str:
    """Build a query that pivots carry by currency.

    DuckDB cannot pivot an empty table or distinguish currency codes that differ only in case.
    """
    return f"""
    PIVOT (SELECT asof_dt, currency, carry FROM fx_carry WHERE tenor_days = {tenor_days})
    ON currency USING first(carry)
    """


def dense_grid_sql(cells: str) -> str:
    """Build a query that cross joins the dates and currencies in ``cells``, with nulls for missing values."""
    return f"""
    WITH cells AS ({cells})
    SELECT * FROM (FROM (SELECT DISTINCT asof_dt FROM cells), (SELECT DISTINCT currency FROM cells))
    LEFT JOIN cells USING (asof_dt, currency)
    """


PANEL = panel_sql()
RETURNS = returns_sql(PANEL)
RETURNS_WITH_CARRY = f"""
SELECT r.*, c.carry FROM ({RETURNS}) r JOIN fx_carry c USING (asof_dt, currency)
WHERE c.tenor_days = 90
"""

MISSING_RETURNS = f"""
SELECT asof_dt, currency,
       CASE WHEN has_prev IS NULL THEN 'no_carry_row'
            WHEN spot IS NULL OR spot <= 0 OR NOT isfinite(spot) THEN 'bad_spot'
            WHEN carry IS NULL OR NOT isfinite(carry) THEN 'bad_carry'
            WHEN prev_dt IS NULL THEN 'first_date'
            WHEN NOT has_prev THEN 'no_prior_row'
            WHEN spot_prev > 0 AND isfinite(spot_prev) AND isfinite(carry_prev) THEN 'overflow'
            ELSE 'bad_prior' END AS reason
FROM (FROM exchange_rate ANTI JOIN ({RETURNS}) USING (asof_dt, currency))
LEFT JOIN ({lagged_panel_sql(PANEL)}) USING (asof_dt, currency)
WHERE tenor_days = 0 AND asof_dt IS NOT NULL
"""
