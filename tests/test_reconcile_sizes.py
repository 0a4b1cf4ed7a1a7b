"""Test that reconciliation parallelism scales with row count. All files and rates are synthetic."""

from tenorlake.quality.queries import reconcile_files_with_lake
from tests.stages import measure_max_shuffle_rows, make_single_partition_session
from tests.test_merge_sizes import NUM_CELLS, write_restatement_inputs


def test_reconciliation_limits_shuffle_rows_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tenorlake.sources.deliveries.TEXT_BYTES_PER_TASK", 2_000)
    monkeypatch.setattr("tenorlake.quality.files.ROWS_PER_TASK", 500, raising=False)
    session = make_single_partition_session(spark)
    data_dir = write_restatement_inputs(tmp_path)
    max_rows, rows = measure_max_shuffle_rows(
        spark, lambda: reconcile_files_with_lake(session, data_dir).collect()
    )
    assert (
        0 < max_rows < NUM_CELLS / 4
        and [row.status for row in rows] == ["differs"] * NUM_CELLS
    )
