"""Transformations and lake jobs for the daily pipeline from quotes to rates, carry and returns."""
