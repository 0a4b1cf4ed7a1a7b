"""DuckDB SQL equivalents of ``models.queries`` for the models with a closed-form solution."""

from tenorlake.sql_parts import VALID_RATES, VALID_SPOTS

FORWARD_PREMIUM_REGRESSION_SQL = f"""
WITH spots AS ({VALID_SPOTS}),
pairs AS (
    SELECT s.currency, ln(f.units_per_usd / s.spot) AS x, ln(later.spot / s.spot) AS y
    FROM spots s
    JOIN ({VALID_RATES}) f ON f.asof_dt = s.asof_dt AND f.currency = s.currency AND tenor_days = 90
    ASOF JOIN spots later ON later.currency = s.currency AND s.asof_dt + 90 <= later.asof_dt
    WHERE later.asof_dt <= s.asof_dt + 95)
SELECT currency, count(*) AS samples,
       CASE WHEN var_samp(x) >= 1e-14 THEN regr_slope(y, x) END AS slope,
       CASE WHEN var_samp(x) >= 1e-14 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN least(var_samp(x), var_samp(y)) >= 1e-14 THEN corr(y, x) ** 2 END AS r_squared
FROM pairs GROUP BY currency HAVING count(*) >= 21
"""
