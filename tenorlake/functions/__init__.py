"""Column expressions: pricing formulas, futures dates, text parsing and timestamp arithmetic."""
