"""Books of forward positions: maturities, valuation, profit and loss, and risk."""
