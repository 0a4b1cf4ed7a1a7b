"""Test the size of the intermediate data written by risk parity. All data is synthetic."""

import itertools
from pathlib import Path

import numpy as np

from tenorlake.portfolio.parity import compute_risk_parity_weights
from tenorlake.runtime import new_scratch_path, scratch_scope
from tests.sample_tables import make_df, make_returns_df
from tests.test_models import assert_equal_risk


def test_return_history_is_not_replicated_for_small_books(spark):
    rng, num_days = np.random.default_rng(4), 1_500
    series = {f"C{n}": rng.standard_normal(num_days - 50 * n) / 100 for n in range(9)}
    books = [*itertools.combinations(series, 3), ["C1"], ["C2", "UNQUOTED"]]
    position_rows = [
        (book_id, code) for book_id, codes in enumerate(books) for code in codes
    ]
    positions = make_df(spark, "book_id bigint, currency string", position_rows)
    returns = make_returns_df(spark, series)
    with scratch_scope(spark):
        result = compute_risk_parity_weights(
            positions, returns, batch_size=4
        ).toPandas()
        scratch_dir = Path(
            new_scratch_path(spark, "probe").removeprefix("file:")
        ).parent
        scratch_bytes = sum(
            file.stat().st_size for file in scratch_dir.rglob("*.parquet")
        )
    assert_equal_risk(result, positions.toPandas(), returns.toPandas())
    assert 0 < scratch_bytes < 3 * 8 * num_days * len(series)
