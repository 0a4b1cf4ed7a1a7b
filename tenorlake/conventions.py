"""Market conventions shared by every job. All currencies are quoted against USD."""

# Currencies that the market quotes as USD per unit; all others are quoted as units per USD.
USD_PER_UNIT_CURRENCIES = ("EUR", "GBP", "AUD", "NZD")

MAJOR_CURRENCIES = ("AUD", "CAD", "CHF", "EUR", "GBP", "JPY", "MXN", "NZD")

# Length of each tenor in calendar days and, for forwards, in trading days.
TENOR_DAYS = {"spot": 0, "1M": 30, "3M": 90, "6M": 180, "1Y": 360}
TENOR_TRADING_DAYS = {"1M": 21, "3M": 65, "6M": 130, "1Y": 260}

SPOT_DAYS = TENOR_DAYS["spot"]

# Default forward tenor for carry and returns.
STANDARD_TENOR = "3M"
STANDARD_DAYS = TENOR_DAYS[STANDARD_TENOR]

# Carry is annualized on a money-market year, returns and volatility on a trading year.
DAYS_PER_YEAR = 360
TRADING_DAYS_PER_YEAR = 260

# Below these thresholds a series is treated as constant, and ratios that divide by its variance
# or volatility are null.
MIN_VARIANCE = 1e-14
MIN_VOLATILITY = 1e-6

# Larger daily moves are mostly bad quotes, and would dominate a least-squares or likelihood fit.
MAX_DAILY_RETURN = 0.05


def validate_tenor(tenor: str) -> str:
    """Return ``tenor`` if it is a valid forward tenor label; otherwise raise ``ValueError``."""
    if tenor not in TENOR_TRADING_DAYS:
        raise ValueError(
            f"unknown forward tenor {tenor!r}; use one of {list(TENOR_TRADING_DAYS)}"
        )
    return tenor


def forward_days(tenor: str) -> int:
    return TENOR_DAYS[validate_tenor(tenor)]
