"""Analytics on the data lake: curves, expiries, intraday prices, performance and signals."""
