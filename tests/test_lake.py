from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tenorlake import Lake, upsert
from tenorlake.sources.layout import ConcurrentWriteError, TableFiles
from tenorlake.sources.migration import import_parquet
from tenorlake.tables import TableSpec
from tests.faults import stopped_before_commit
from tests.sample_tables import day, make_df

KEY_COLUMNS = ("asof_dt", "currency")
QUOTES = TableSpec(
    "quotes", "raw", "asof_dt date, currency string, rate double", KEY_COLUMNS
)
OLD = day("2023-12-29")
NEW = day("2024-01-02")
NEWER = day("2024-01-03")
STORED_ROWS = [
    (OLD, "JPY", 102.0),
    (NEW, "CHF", 0.92),
    (NEW, "JPY", 101.0),
    (NEW, "MXN", 20.5),
]


def collect_sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(params=["written", "started_from_input"])
def table(request, spark, lake, tmp_path):
    table = lake.table(QUOTES)
    initial_df = make_df(spark, QUOTES, STORED_ROWS)
    if request.param == "written":
        table.upsert(initial_df)
    else:
        initial_df.write.parquet(str(tmp_path / "input"))
        table.start_from(str(tmp_path / "input"))
    return table


def test_upsert_replaces_or_inserts_latest_row_per_key(spark, table):
    rows = [(2, 101.7, "JPY", NEW), (1, 101.5, "JPY", NEW)]
    rows += [(3, None, "CHF", NEW), (4, 1.0, "JPY", NEWER)]
    batch = make_df(spark, "seq int, rate double, currency string, asof_dt date", rows)
    expected = [
        STORED_ROWS[0],
        (NEW, "CHF", None),
        (NEW, "JPY", 101.7),
        STORED_ROWS[3],
        (NEWER, "JPY", 1.0),
    ]
    for _ in range(2):
        table.upsert(batch, order_by=["seq"])
        assert collect_sorted_rows(table.read()) == expected


def test_writes_never_modify_or_delete_existing_files(spark, table, tmp_path):
    original_files = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    snapshot = table.read()
    table.upsert(make_df(spark, QUOTES, [(NEW, "JPY", 1.0)]))
    table.overwrite(make_df(spark, QUOTES, []))
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert collect_sorted_rows(snapshot) == STORED_ROWS
    assert collect_sorted_rows(table.read()) == []


def test_null_keys_never_match(spark, table):
    batch = make_df(
        spark, QUOTES, [(None, "JPY", 1.0), (None, "JPY", 1.0), (NEW, None, 2.0)]
    )
    table.upsert(batch)
    table.upsert(batch)
    assert table.read().count() == len(STORED_ROWS) + 4
    assert table.read(end=NEWER).count() == len(STORED_ROWS) + 2


def test_upsert_of_empty_batch_is_noop(spark, table):
    table.upsert(make_df(spark, QUOTES, []))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_failure_before_commit_preserves_data_and_allows_retry(spark, table):
    batch = make_df(spark, QUOTES, [(NEW, "MXN", 21.0)])
    with stopped_before_commit(QUOTES):
        table.upsert(batch)
    assert collect_sorted_rows(table.read()) == STORED_ROWS
    table.upsert(batch)
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS[:3], (NEW, "MXN", 21.0)]


def test_conflicting_rows_without_order_by_raise_and_preserve_data(spark, table):
    with pytest.raises(Exception, match="conflicting rows"):
        table.upsert(make_df(spark, QUOTES, [(NEW, "JPY", 1.0), (NEW, "JPY", None)]))
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_merge_deletes_from_partitions_outside_batch(spark, table):
    batch = make_df(spark, QUOTES, [(NEWER, "JPY", 1.0)])
    deletes = make_df(spark, QUOTES, STORED_ROWS[:1])
    table.merge(batch, delete=deletes)
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS[1:], (NEWER, "JPY", 1.0)]


def test_replace_dates_deletes_rows_missing_from_batch(spark, table):
    table.replace_dates(
        make_df(spark, QUOTES, [(NEW, "JPY", 1.0), (OLD, "JPY", 1.0)]), {NEW}
    )
    assert collect_sorted_rows(table.read()) == [STORED_ROWS[0], (NEW, "JPY", 1.0)]
    table.replace_dates(make_df(spark, QUOTES, []), {NEW})
    assert table.last_date() == OLD
    table.replace_dates(make_df(spark, QUOTES, []), {OLD})
    assert collect_sorted_rows(table.read()) == []


def test_append_preserves_existing_files(spark, table):
    files = set(table.read().inputFiles())
    table.append(make_df(spark, QUOTES, [(NEWER, "JPY", 1.0)]))
    assert files < set(table.read().inputFiles())
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (NEWER, "JPY", 1.0)]
    assert table.last_date() == NEWER


def test_fold_is_idempotent_per_run(spark, lake, table):
    def sum_rates(df):
        return df.groupBy(*KEY_COLUMNS).agg(F.sum("rate").alias("rate"))

    batch = make_df(spark, QUOTES, [(NEW, "JPY", 1.0), (NEW, "JPY", 2.0)])
    for run_id, total in [("first", 104.0), ("first", 104.0), ("second", 107.0)]:
        updated_df = lake.for_run(run_id, "add").table(QUOTES).fold(batch, sum_rates)
        assert collect_sorted_rows(updated_df) == [(NEW, "JPY", total)]
    assert table.read().count() == len(STORED_ROWS)


def test_each_run_step_is_applied_exactly_once(spark, lake, table):
    for step, value in [("first", 1.0), ("second", 2.0), ("first", 1.0)]:
        batch = make_df(spark, QUOTES, [(None, "A", value), (NEWER, "A", value)])
        lake.for_run("night", step).table(QUOTES).upsert(batch)
    inserted_rows = [(None, "A", 1.0), (None, "A", 2.0), (NEWER, "A", 2.0)]
    assert collect_sorted_rows(table.read()) == sorted(
        STORED_ROWS + inserted_rows, key=str
    )


def test_merge_scans_only_affected_partitions_once(spark, table):
    with patch.object(
        TableFiles, "scan", autospec=True, side_effect=TableFiles.scan
    ) as scan_spy:
        table.merge(make_df(spark, QUOTES, [(NEW, "ZAR", 1.0), STORED_ROWS[1]]))
    assert [call.args[2] for call in scan_spy.call_args_list] == [{202401}]
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (NEW, "ZAR", 1.0)]


def test_merge_scan_pushes_date_filters_down_to_external_parquet(
    spark, lake, tmp_path, capsys
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    make_df(spark, QUOTES, [*STORED_ROWS, (None, "JPY", 1.0)]).write.parquet(
        str(tmp_path / "input")
    )
    lake.table(QUOTES).start_from(str(tmp_path / "input"))
    files = TableFiles(session, lake.table(QUOTES).path)
    scanned_df = files.scan(files.latest(), [201905, 202401, 202402])
    scanned_df.explain()
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(asof_dt,2019-05-01)" in pushed_filters
    assert "LessThan(asof_dt,2024-03-01)" in pushed_filters
    assert collect_sorted_rows(scanned_df) == STORED_ROWS[1:]
    assert collect_sorted_rows(files.scan(files.latest(), [0, 202401])) == [
        (None, "JPY", 1.0),
        *STORED_ROWS[1:],
    ]


def test_concurrent_write_fails_on_later_commit(spark, table):
    pending_append = table.appending(make_df(spark, QUOTES, [(NEW, "A", 1.0)]))
    with pytest.raises(ConcurrentWriteError), pending_append:
        table.append(make_df(spark, QUOTES, [(NEWER, "B", 1.0)]))
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, (NEWER, "B", 1.0)]


@pytest.mark.parametrize(
    "period, label", [("year", 2024), ("month", 202401), ("day", 20240102)]
)
def test_only_affected_partitions_are_read_and_rewritten(
    spark, tmp_path, period, label
):
    lake = Lake(spark, str(tmp_path), daily_period=period)
    table = lake.table(QUOTES)
    table.upsert(make_df(spark, QUOTES, STORED_ROWS))
    old_files = table.read(end=OLD).inputFiles()
    new_files = table.read(start=NEW).inputFiles()
    assert all(f"period={label}/" in path for path in new_files)
    assert table.read_dates([NEW]).inputFiles() == new_files

    table.upsert(make_df(spark, QUOTES, [(NEW, "JPY", 1.0)]))
    assert table.read(end=OLD).inputFiles() == old_files
    assert lake.retired_folders() == [
        str(Path(new_files[0].removeprefix("file://")).parent)
    ]


def test_upsert_rejects_invalid_keys_and_schemas(spark, tmp_path):
    path = str(tmp_path)
    batch = make_df(spark, QUOTES, STORED_ROWS)
    upsert(batch, path, KEY_COLUMNS)
    with pytest.raises(ValueError, match="at least one column"):
        upsert(batch, path, [])
    with pytest.raises(KeyError, match="tenor_days"):
        upsert(batch, path, [*KEY_COLUMNS, "tenor_days"])
    with pytest.raises(ValueError, match="lack the columns"):
        upsert(batch.drop("rate"), path, KEY_COLUMNS)
    with pytest.raises(ValueError, match="has no columns"):
        upsert(batch.withColumn("note", F.lit("")), path, KEY_COLUMNS)


def test_upsert_rejects_existing_plain_parquet_directory(spark, tmp_path):
    batch = make_df(spark, QUOTES, STORED_ROWS)
    path = str(tmp_path / "plain")
    batch.write.parquet(path)
    with pytest.raises(FileExistsError, match="other data"):
        upsert(batch, path, KEY_COLUMNS)


def test_upsert_supports_table_without_date_column(spark, tmp_path):
    schema = "code string, size int"
    upsert(make_df(spark, schema, [("a", 1), ("b", 2)]), str(tmp_path), ["code"])
    table = upsert(
        make_df(spark, schema, [("b", 3), ("c", 4)]), str(tmp_path), ["code"]
    )
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 3), ("c", 4)]


def test_upsert_without_date_in_key_replaces_rows_across_dates(spark, tmp_path):
    upsert(make_df(spark, QUOTES, STORED_ROWS), str(tmp_path), KEY_COLUMNS)
    table = upsert(
        make_df(spark, QUOTES, [(NEWER, "JPY", 1.0)]), str(tmp_path), ["currency"]
    )
    assert collect_sorted_rows(table.read()) == [
        STORED_ROWS[1],
        STORED_ROWS[3],
        (NEWER, "JPY", 1.0),
    ]


def test_upsert_supports_column_named_period(spark, tmp_path):
    rows = [(NEW, "week", 1.0), (NEW, "year", 2.0)]
    batch = make_df(spark, "asof_dt date, period string, rate double", rows)
    assert (
        collect_sorted_rows(upsert(batch, str(tmp_path), ["asof_dt", "period"]).read())
        == rows
    )


def test_missing_table_or_input_raises_file_not_found(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        lake.read(QUOTES)
    with pytest.raises(FileNotFoundError):
        lake.table(QUOTES).start_from(str(tmp_path / "nothing"))


@pytest.mark.parametrize("unit", ["ns", "us"])
def test_import_parquet_casts_pandas_timestamps_and_renames_columns(
    lake, tmp_path, unit
):
    timestamps = pd.to_datetime(["1969-12-31 23:00", "2024-01-02 00:00"]).as_unit(unit)
    source_pdf = pd.DataFrame(
        {"asof_dt": timestamps, "currency": "JPY", "Quote": [1, 2]}, index=[5, 3]
    )
    source_pdf.to_parquet(tmp_path / "other.parquet")
    import_parquet(
        lake.table(QUOTES), str(tmp_path / "other.parquet"), {"Quote": "rate"}
    )
    assert collect_sorted_rows(lake.read(QUOTES)) == [
        (day("1969-12-31"), "JPY", 1.0),
        (NEW, "JPY", 2.0),
    ]
