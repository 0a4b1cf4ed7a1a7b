import pyarrow.parquet as pq
import pytest

from tenorlake import Lake
from tenorlake.plans import jobs
from tenorlake.sources.export import EXPORT_FOLDERS, export_lake, export_matrices
from tenorlake.tables import EXCHANGE_RATE
from tests.comparison import assert_same_rows
from tests.sample_tables import day, make_df, rate

TUESDAY = day("2024-01-02")
WEDNESDAY = day("2024-01-03")


@pytest.fixture
def filled(spark, lake):
    keys = [
        (date, code) for date in (TUESDAY, WEDNESDAY, None) for code in ("EUR", "eur")
    ]
    rows = [rate(*key, days, 0.8) for key in keys for days in (0, 90)]
    lake.table(EXCHANGE_RATE).upsert(make_df(spark, EXCHANGE_RATE, rows))
    jobs.build_carry(lake)
    jobs.build_returns(lake)
    return lake


def test_reexport_writes_current_rows_without_duplicates_or_deleting_files(
    spark, filled, tmp_path
):
    root = tmp_path / "export"
    export_lake(filled, str(root))
    initial_files = {path.name for path in root.rglob("part-*")}
    filled.table(EXCHANGE_RATE).upsert(
        make_df(spark, EXCHANGE_RATE, [rate(TUESDAY, "EUR", 0, 0.5)])
    )
    folders = export_lake(filled, str(root))
    for spec, folder in EXPORT_FOLDERS.items():
        assert_same_rows(pq.read_table(root / folder), filled.read(spec))
    assert initial_files < {path.name for path in root.rglob("part-*")}

    restored_table = Lake(spark, str(tmp_path / "next")).table(EXCHANGE_RATE)
    restored_table.start_from(folders[EXCHANGE_RATE.name])
    restored_table.upsert(make_df(spark, EXCHANGE_RATE, [rate(TUESDAY, "EUR", 0, 0.8)]))
    assert [row.units_per_usd for row in restored_table.read().collect()] == [0.8] * 12


def test_export_matrices_filters_by_date_and_rejects_duplicate_keys(
    spark, filled, tmp_path
):
    export_matrices(filled, str(tmp_path), start=WEDNESDAY, units_per_usd=False)
    expected = [{"asof_dt": WEDNESDAY, "EUR": 1.25, "eur": 0.8}]
    assert pq.read_table(tmp_path / "forward.parquet").to_pylist() == expected

    filled.table(EXCHANGE_RATE).append(
        make_df(spark, EXCHANGE_RATE, [rate(TUESDAY, "EUR", 0, 0.5)])
    )
    with pytest.raises(Exception, match="two rows for the cell"):
        export_matrices(filled, str(tmp_path))
    assert pq.read_table(tmp_path / "spot.parquet").to_pylist() == expected
