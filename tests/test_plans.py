"""Test the physical plan properties that the jobs rely on at scale."""

import itertools
import re
from unittest.mock import Mock

import pytest

from tenorlake import catalog, runtime
from tenorlake.plans.queries import read_rates_and_carry
from tenorlake.plans.returns import horizon_returns
from tenorlake.storage import Folder

QUERIES = catalog.discover_all_queries()


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def explain(name: str) -> str:
        QUERIES[name](session, small_dir).explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scan_match = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan_of("read_spot")
    )
    pushed_filters, read_schema = scan_match.groups()
    assert (
        "GreaterThanOrEqual(asof_dt,2023-01-02)" in pushed_filters
        and "EqualTo(tenor_days,0)" in pushed_filters
    )
    assert (
        read_schema
        == "struct<asof_dt:date,currency:string,tenor_days:int,units_per_usd:double>"
    )


@pytest.mark.parametrize(
    "name",
    [
        "returns_with_carry",
        "period_returns",
        "total_return_index",
        "currency_performance",
        "ewma_volatility",
        "missing_return_reasons",
    ],
)
def test_per_currency_queries_shuffle_values_once(plan_of, name):
    plan = plan_of(name)
    values_plan, _calendar_plan = plan.split("BroadcastExchange")
    assert re.findall(r"Exchange (\w+\(\w+)", values_plan) == [
        "hashpartitioning(currency"
    ]
    assert "Python" not in plan and "Pandas" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "book_pnl_attribution",
        "carry_portfolio_returns",
        "cross_rates",
        "feed_heavy_hitters",
        "feed_outright_forwards",
        "forward_premium_regression",
    ],
)
def test_plan_has_only_equi_joins_and_no_python_udfs(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas", plan_of(name))


def test_outright_forward_pricing_shuffles_messages_once(plan_of):
    lines = plan_of("feed_outright_forwards").splitlines()
    exchange_inputs = [
        child for line, child in itertools.pairwise(lines) if "Exchange" in line
    ]
    slice_aggregates = [
        child for child in exchange_inputs if re.search(r"max\(|_inherited", child)
    ]
    assert len(exchange_inputs) - len(slice_aggregates) == 1


def test_all_horizons_share_one_sort(spark, small_dir, capsys):
    horizon_returns(*read_rates_and_carry(spark, small_dir)).explain()
    values_plan, _calendar_plan = capsys.readouterr().out.split("BroadcastExchange")
    assert values_plan.count("Sort [") == 1


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    files = runtime.materialize(session.range(3)).inputFiles()
    assert files and all(path.startswith(tmp_path.as_uri()) for path in files)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.new_scratch_path(session, "step")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = runtime.materialize(spark.range(3))
    with runtime.scratch_scope(spark):
        files = [
            df.inputFiles()[0] for df in runtime.materialize_all(outer_df, outer_df)
        ]
        assert all(Folder(spark, path).exists() for path in files)
    assert not any(Folder(spark, path).exists() for path in files)
    assert outer_df.count() == 3
