"""Tests for CSV field count validation. All lines are synthetic, some deliberately malformed."""

import random

from pyspark.sql import functions as F

from tenorlake.runtime import materialize
from tenorlake.sources.deliveries import SPREADSHEET_DIALECT, classify_lines
from tests.plans import get_executed_plan
from tests.sample_tables import day, make_df


def test_detects_extra_fields_without_unquoting(spark):
    rng = random.Random(3)
    texts = (
        "".join(rng.choices('a,," ', k=rng.randrange(1, 12))) for _ in range(2_000)
    )
    rows = [(2, text, day("2024-01-02")) for text in texts]
    lines_df = make_df(spark, "line_no int, line string, asof_dt date", rows)
    materialized_df = materialize(
        lines_df.withColumn("header", F.lit(["Date", "A", "B"]))
    )
    classified_df = classify_lines(materialized_df, SPREADSHEET_DIALECT)
    assert "zip_with" not in get_executed_plan(classified_df)
    parsable_df = classified_df.filter("status != 'unclosed_quote'")
    status_df = parsable_df.select(
        F.size(SPREADSHEET_DIALECT.fields("line")) > 3, "status"
    ).distinct()
    assert sorted(status_df.collect()) == [
        (False, "accepted"),
        (True, "too_many_fields"),
    ]
