"""Test that joins on a hot key (half of all rows) split skewed partitions or use a composite key."""

import re

import pytest
from pyspark.sql import DataFrame

from tenorlake.models.bad_quotes import quote_features
from tenorlake.operators import graph
from tenorlake.operators.ranking import with_rank
from tenorlake.portfolio import parity
from tenorlake.portfolio.batches import with_width
from tenorlake.portfolio.positions import mark_to_market
from tenorlake.portfolio.queries import book_pnl_attribution
from tenorlake.tables import EXCHANGE_RATE
from tests.sample_tables import day, make_df, rate

LOW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows usable as positions or messages, with half in one book and currency."""
    session = spark.newSession()
    for key, value in LOW_THRESHOLD_CONF.items():
        session.conf.set(key, value)
    return session.range(20_000, numPartitions=4).selectExpr(
        *("id AS position_id", "id AS quote_id", "1L AS source_id", "0 AS imm_offset"),
        "id % 2 * (id % 200) AS book_id",
        "translate(string(book_id), '0123456789', 'ABCDEFGHIJ') AS currency",
        *(
            "DATE '2024-01-02' AS start_dt",
            "id AS notional_usd",
            "sqrt(id + 1) AS deal_rate",
        ),
        *("'spot' AS tenor", "deal_rate AS quote_value"),
        *("TIMESTAMP_NTZ '2024-01-02' AS quoted_at", "quoted_at AS published_at"),
    )


def valuation(rows: DataFrame) -> DataFrame:
    rates = [rate(day("2024-01-02"), "A", days, 1.0) for days in (0, 90)]
    return mark_to_market(
        rows, make_df(rows.sparkSession, EXCHANGE_RATE, rates), "2024-01-12"
    )


def book_weights(rows: DataFrame) -> DataFrame:
    return parity._normalize_weights(
        rows.selectExpr("*", "deal_rate AS risk", "1D AS volatility")
    )


def links_of_a_hub(rows: DataFrame) -> DataFrame:
    edges_df = rows.selectExpr("book_id AS node", "position_id AS to")
    return graph._large_star(edges_df, graph._compute_neighbourhood_stats(edges_df))


def tied_ranks(rows: DataFrame) -> DataFrame:
    return with_rank(rows, ["start_dt"], "book_id")


@pytest.mark.parametrize(
    "job",
    [valuation, with_width, book_weights, links_of_a_hub, quote_features, tied_ranks],
)
def test_hot_key_triggers_skew_join(rows, job, capsys):
    result_df = job(rows)
    result_df.collect()
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_holdings_join_returns_on_currency_and_month(rows, small_dir, capsys):
    book_pnl_attribution(rows.sparkSession, small_dir).explain()
    join_keys = re.findall(
        r"Join \[(.*?)\]", re.sub(r"#\d+L?", "", capsys.readouterr().out)
    )
    assert join_keys == ["currency, month"]
