"""Test that wide CSV rows are deduplicated by date before unpivoting. All files are synthetic."""

from tenorlake.sources.wide_csv import read_quotes_csv
from tests.plans import get_executed_plan
from tests.sample_tables import write_text


def collect_spots_assert_no_cell_sort(spark, path: str) -> dict[str, float | None]:
    quotes = read_quotes_csv(spark, path, "spot")
    post_explode_plan, _pre_explode_plan = get_executed_plan(quotes).split("Generate")
    assert "Sort" not in post_explode_plan and "Exchange" not in post_explode_plan
    rows = quotes.collect()
    assert len({row.currency for row in rows}) == len(rows)
    return {row.currency: row.spot for row in rows}


def test_duplicate_date_keeps_last_row_even_with_missing_fields(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv", "Date,A,A,B\n2024-01-13,7,8,9\n1/13/2024,1,2\n"
    )
    assert collect_spots_assert_no_cell_sort(spark, path) == {"A": 2, "B": None}


def test_format_inference_includes_dropped_duplicate_rows(spark, tmp_path):
    path = write_text(
        tmp_path / "a.csv", "Date;A;B\n13.01.2024;7,5;9\n13-Jan-2024;1.310;\n"
    )
    assert collect_spots_assert_no_cell_sort(spark, path) == {"A": 1310, "B": None}
