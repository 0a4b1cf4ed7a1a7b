"""Test that spot and points pairing uses more tasks for larger CSV input. Files are synthetic."""

from tenorlake import Lake
from tenorlake.plans.jobs import stage_csv
from tests.sample_tables import write_text
from tests.stages import measure_max_shuffle_rows, make_single_partition_session

DAYS, WIDTH = 20, 200
NUM_CELLS = DAYS * WIDTH


def test_stage_csv_limits_shuffle_rows_per_task(spark, tmp_path, monkeypatch):
    def write_history_csv(name: str, quote: str) -> str:
        header = "Date" + "".join(f";C{n}" for n in range(WIDTH))
        lines = [f"{n + 1:02d}.01.2024" + f";{quote}" * WIDTH for n in range(DAYS)]
        return write_text(tmp_path / name, "\n".join([header, *lines]))

    monkeypatch.setattr("tenorlake.plans.jobs.ROWS_PER_TASK", 500, raising=False)
    lake = Lake(make_single_partition_session(spark), str(tmp_path / "lake"))
    paths = write_history_csv("spot.csv", "1,5"), write_history_csv(
        "points.csv", "0,25"
    )
    max_task_rows, rows = measure_max_shuffle_rows(
        spark, lambda: stage_csv(lake, *paths).collect()
    )
    assert 0 < max_task_rows < NUM_CELLS / 4
    assert sorted(row.rate for row in rows) == [1.5] * NUM_CELLS + [1.75] * NUM_CELLS
