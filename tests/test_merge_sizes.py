"""Test that backfill deduplication and merge parallelism scale with input size. All data is synthetic."""

from tenorlake.plans.queries import backfill_exchange_rates
from tenorlake.runtime import with_shuffle_partitions_for_load
from tenorlake.tables import EXCHANGE_RATE, QUOTE_FILES
from tests.sample_tables import day, parse_timestamp, rate, write_tables
from tests.stages import measure_max_shuffle_rows, make_single_partition_session

FILES, WIDTH = 100, 40
NUM_CELLS = FILES * WIDTH


def write_restatement_inputs(output_dir) -> str:
    """Write existing rates of 1 and quote files that restate each of them as 2."""
    codes_by_file = [
        [f"C{file_index:02d}{n:02d}" for n in range(WIDTH)]
        for file_index in range(FILES)
    ]
    csv_bodies = [
        f"Date,{','.join(codes)}\n2024-01-02{',2' * WIDTH}" for codes in codes_by_file
    ]
    files = [
        (n, "a.csv", "spot", parse_timestamp("2024-01-03"), body)
        for n, body in enumerate(csv_bodies)
    ]
    rates = [
        rate(day("2024-01-02"), code, 0, 1.0)
        for codes in codes_by_file
        for code in codes
    ]
    return write_tables(output_dir, {QUOTE_FILES: files, EXCHANGE_RATE: rates})


def test_backfill_distributes_shuffle_rows_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tenorlake.sources.deliveries.TEXT_BYTES_PER_TASK", 2_000)
    monkeypatch.setattr("tenorlake.sources.lake.ROWS_PER_TASK", 500, raising=False)
    session = make_single_partition_session(spark)
    data_dir = write_restatement_inputs(tmp_path)
    max_task_rows, rows = measure_max_shuffle_rows(
        spark, lambda: backfill_exchange_rates(session, data_dir).collect()
    )
    assert (
        0 < max_task_rows < NUM_CELLS / 4
        and [row.rate for row in rows] == [2] * NUM_CELLS
    )


def test_shuffle_partition_sizing_preserves_rows_and_caller_session_config(spark):
    session = make_single_partition_session(spark)
    df = session.range(100)
    sized_df = with_shuffle_partitions_for_load(df, 100, 5)
    assert sorted(sized_df.collect()) == df.collect() and sized_df.schema == df.schema
    assert sized_df.selectExpr("id % 7").distinct().rdd.getNumPartitions() == 20
    assert session.conf.get("spark.sql.shuffle.partitions") == "1"
    assert with_shuffle_partitions_for_load(df, 100, 100) is df
