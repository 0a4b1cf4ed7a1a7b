"""Tests for rank correlations between signals and subsequent returns. Returns are synthetic."""

import numpy as np
import pytest

from tenorlake.analytics.information import compute_information_coefficients
from tests.plans import get_executed_plan
from tests.sample_tables import day, make_df


def test_signals_are_paired_with_outcomes_after_single_shuffle_by_date(spark):
    cases = {"A": (0.0, 0.1), "B": (-0.0, 0.3), "C": (2.0, 0.2), "D": (3.0, 0.4)}
    cases |= {"E": (None, 0.5), "F": (np.inf, 0.6), "G": (1.0, np.nan)}
    rows = [
        row
        for code, (carry, next_return) in cases.items()
        for row in [
            (day("2024-01-02"), code, 0.0, carry),
            (day("2024-01-03"), code, next_return, 1.0),
            (day("2024-01-04"), code, next_return, 1.0),
        ]
    ]
    returns_df = make_df(
        spark, "asof_dt date, currency string, total_return double, carry double", rows
    )
    actual_df = compute_information_coefficients(returns_df)
    plan = get_executed_plan(actual_df)
    assert (
        not actual_df.inputFiles()
        and "Generate" not in plan
        and plan.count("Exchange") == 2
    )
    tied_rank_correlation = np.corrcoef([1.5, 1.5, 3, 4], [1, 3, 2, 4])[0, 1]
    assert sorted(actual_df.collect()) == [
        (
            day("2024-01-02"),
            "carry",
            1,
            4,
            pytest.approx(tied_rank_correlation, abs=1e-12),
        ),
        (day("2024-01-03"), "carry", 1, 6, None),
    ]
