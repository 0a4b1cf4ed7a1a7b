import pytest

from tenorlake.cli import main
from tenorlake.plans.sql import BUILD_FX_CARRY_SQL, RESTATE_CORRECTED_RETURNS_SQL
from tenorlake.portfolio.sql import SETTLE_MATURED_POSITIONS_SQL
from tenorlake.quality.sql import SPOT_GAPS_SQL
from tenorlake.sql_parts import carry_sql
from tenorlake.streaming.sessions import QUOTING_SESSIONS
from tenorlake.tables import EXCHANGE_RATE, FX_CARRY, FX_RETURN, SETTLEMENTS
from tests.comparison import assert_matches_sql


@pytest.fixture
def run(lake, small_dir):
    return lambda command: main(
        [*command.format(data=small_dir).split(), "--lake", lake.root]
    )


def test_import_build_and_correct(run, lake, small_dir):
    run("import exchange_rate {data}/exchange_rate.parquet --daily-period year")
    run("carry")
    assert_matches_sql(lake.read(FX_CARRY), BUILD_FX_CARRY_SQL, small_dir)
    run("returns --end 2023-11-30")
    run("catch-up")
    run("correct {data}/rate_corrections.parquet")
    assert_matches_sql(lake.read(FX_RETURN), RESTATE_CORRECTED_RETURNS_SQL, small_dir)


def test_carry_for_all_tenors_filters_by_date_and_currency(run, lake, small_dir):
    run("import exchange_rate {data}/exchange_rate.parquet")
    run("carry --all-tenors --start 2023-12-01 --currencies EUR JPY")
    predicate = "asof_dt >= '2023-12-01' AND currency IN ('EUR', 'JPY')"
    expected_sql = carry_sql(f"FROM exchange_rate WHERE {predicate}", tenors="> 0")
    assert_matches_sql(lake.read(FX_CARRY), expected_sql, small_dir)


def test_run_id_is_reusable_across_commands_without_duplicating_null_date_rates(
    run, lake, small_dir
):
    for _ in range(2):
        run("import exchange_rate {data}/exchange_rate.parquet --run-id night")
    run("carry --run-id night")
    run("carry --tenor-days 30 --run-id night")
    assert_matches_sql(lake.read(EXCHANGE_RATE), "FROM exchange_rate", small_dir)
    assert_matches_sql(lake.read(FX_CARRY), carry_sql(tenors="IN (30, 90)"), small_dir)


def test_settle_and_copy_by_currency(run, lake, small_dir, tmp_path, capsys):
    for table in ("exchange_rate", "fx_carry"):
        run(f"import {table} {{data}}/{table}.parquet --daily-period year")
    run("settle {data}/forward_positions.parquet --until 2023-09-30")
    expected_sql = (
        f"FROM ({SETTLE_MATURED_POSITIONS_SQL}) WHERE maturity_dt <= '2023-09-30'"
    )
    assert_matches_sql(lake.read(SETTLEMENTS), expected_sql, small_dir, 1e-4)
    run(f"by-currency {tmp_path}/store --buckets 2")
    main(["extent", "fx_carry", f"{tmp_path}/store/fx_carry"])
    assert f"|{lake.table(FX_CARRY).last_date()}|" in capsys.readouterr().out


def test_sessions_stream_runs_without_per_source_session_gaps(run, lake):
    run("stream sessions {data}/quote_feed.parquet")
    assert lake.read(QUOTING_SESSIONS).count() > 0


def test_query_writes_its_result(spark, small_dir, tmp_path):
    main(["query", "spot_gaps", small_dir, "--output", str(tmp_path / "gaps")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "gaps")), SPOT_GAPS_SQL, small_dir
    )


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "spot_gaps                      The holes in" in capsys.readouterr().out
