"""Test that task count, not task size, scales with input. All files and rates are synthetic."""

import uuid
from collections.abc import Callable

import pytest
from pyspark.sql import SparkSession

from tenorlake import catalog
from tenorlake.tables import EXCHANGE_RATE, QUOTE_FILES
from tests.sample_tables import day, make_df, parse_timestamp, rate, write_tables

QUERIES = catalog.discover_all_queries()
TASKS = 150


def measure_max_stage_tasks(
    spark: SparkSession, action: Callable[[], list]
) -> tuple[int, list]:
    """Run a Spark action and return the maximum task count of any stage and the result rows."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        rows = action()
    finally:
        sc.removeJobTag(tag)
    tracker = sc.statusTracker()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(stage.numTasks for stage in stages if stage), rows


@pytest.fixture
def delivered(spark, tmp_path, monkeypatch) -> str:
    """Write CSV deliveries sized to fill one task each, stored as one Parquet file per core."""
    bodies = [f"Date,C{n:03d}\n2024-01-02,2" for n in range(TASKS)]
    patch_target = "tenorlake.sources.deliveries.TEXT_BYTES_PER_TASK"
    monkeypatch.setattr(patch_target, len(bodies[0]), raising=False)
    rows = [
        (n, "a.csv", "spot", parse_timestamp("2024-01-03"), body)
        for n, body in enumerate(bodies)
    ]
    files = make_df(spark, QUOTE_FILES, rows).repartition(
        spark.sparkContext.defaultParallelism
    )
    files.write.parquet(str(tmp_path / "quote_files.parquet"))
    return write_tables(
        tmp_path, {EXCHANGE_RATE: [rate(day("2024-01-02"), "C000", 0, 1.0)]}
    )


def test_staging_task_count_scales_with_text_size(spark, delivered):
    num_tasks, rows = measure_max_stage_tasks(
        spark, lambda: QUERIES["stage_exchange_rates"](spark, delivered).collect()
    )
    assert num_tasks >= TASKS and [row.rate for row in rows] == [2] * TASKS


def test_imputation_task_count_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tenorlake.models.imputation.ROWS_PER_TASK", 2, raising=False)
    boundary_dates = day("2024-01-02"), day("2024-01-04")
    rates = [
        rate(date, f"C{n}", 0, 1.0) for n in range(TASKS) for date in boundary_dates
    ]
    data_dir = write_tables(
        tmp_path, {EXCHANGE_RATE: [*rates, rate(day("2024-01-03"), "X", 0, 1.0)]}
    )
    imputed = QUERIES["impute_missing_quotes"](spark, data_dir)
    num_tasks, rows = measure_max_stage_tasks(spark, imputed.collect)
    assert num_tasks >= TASKS and [row.rate for row in rows] == [1] * TASKS


def test_backfill_task_count_scales_with_text_size(spark, delivered):
    num_tasks, rows = measure_max_stage_tasks(
        spark, lambda: QUERIES["backfill_exchange_rates"](spark, delivered).collect()
    )
    assert num_tasks >= TASKS and [row.rate for row in rows] == [2] * TASKS


def test_reconciliation_task_count_scales_with_text_size(spark, delivered):
    num_tasks, rows = measure_max_stage_tasks(
        spark, lambda: QUERIES["reconcile_files_with_lake"](spark, delivered).collect()
    )
    assert num_tasks >= TASKS
    assert sorted(row.status for row in rows) == ["differs"] + ["only_files"] * (
        TASKS - 1
    )
