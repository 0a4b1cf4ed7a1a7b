"""Data quality checks for delivered quote files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.conventions import SPOT_DAYS, STANDARD_DAYS
from tenorlake.functions.numeric import finite_or_null
from tenorlake.operators.selection import (
    get_date_bounds,
    filter_tenors,
    filter_date_range,
)
from tenorlake.plans.rates import rates_from_cells
from tenorlake.runtime import ROWS_PER_TASK, materialize, repartition_by_load
from tenorlake.sources.deliveries import parse_file_lines, parse_quote_cells
from tenorlake.tables import RATE_KEY


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Report each file's header validity, line and cell counts, date range and any file it duplicates."""
    line_stats = (
        parse_file_lines(deliveries)
        .groupBy("file_id")
        .agg(
            F.expr("bool_or(status = 'header') AS header_ok"),
            F.expr("count_if(status = 'accepted') AS accepted_lines"),
            F.expr(
                "count_if(status IN ('too_many_fields', 'bad_date')) AS rejected_lines"
            ),
            F.expr("min(asof_dt) FILTER (WHERE status = 'accepted') AS first_dt"),
            F.expr("max(asof_dt) FILTER (WHERE status = 'accepted') AS last_dt"),
        )
    )
    cell_stats = (
        parse_quote_cells(deliveries)
        .groupBy("file_id")
        .agg(F.expr("count(*) AS cells"), F.expr("count(quote_value) AS filled_cells"))
    )
    report = line_stats.join(cell_stats, "file_id", "left").join(
        _find_duplicate_files(deliveries), "file_id", "left"
    )
    return report.selectExpr(
        "file_id",
        "header_ok",
        "accepted_lines",
        "rejected_lines",
        "nvl(cells, 0) AS cells",
        "nvl(cells - filled_cells, 0) AS null_cells",
        "first_dt",
        "last_dt",
        "copy_of",
    )


def _find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    """Return ``file_id, copy_of`` for duplicates, comparing SHA-256 digests to avoid shuffling bodies."""
    files_with_body = deliveries.filter("body IS NOT NULL")
    digests = materialize(
        files_with_body.selectExpr("file_id", "kind", "sha2(body, 256) AS digest")
    )
    originals = digests.groupBy("kind", "digest").agg(F.expr("min(file_id) AS copy_of"))
    matched = digests.join(materialize(originals), ["kind", "digest"])
    return matched.filter("copy_of < file_id").select("file_id", "copy_of")


def reconcile_files(
    deliveries: DataFrame, rates: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return mismatches between the files and the stored rates within their overlapping date range.

    Rates differ if their absolute difference exceeds ``tolerance`` relative to the stored rate.
    """

    def prepare_for_join(df: DataFrame, source: str) -> DataFrame:
        rate = finite_or_null("rate").alias(f"{source}_rate")
        return df.select(*RATE_KEY, rate, F.lit(True).alias(f"in_{source}"))

    delivered = rates_from_cells(parse_quote_cells(deliveries))
    staged = materialize(
        prepare_for_join(delivered, "file"), read_in=deliveries.sparkSession
    )
    stored = prepare_for_join(filter_tenors(rates, [SPOT_DAYS, STANDARD_DAYS]), "lake")
    date_bounds = get_date_bounds(staged).unionByName(get_date_bounds(stored))
    start, end, num_nonempty = date_bounds.selectExpr(
        "max(first_dt)", "min(last_dt)", "count(first_dt)"
    ).first()
    overlap_dfs = [filter_date_range(df, start, end) for df in (staged, stored)]
    row_count = sum(df.count() for df in overlap_dfs)
    file_rates, lake_rates = (
        repartition_by_load(df, row_count, ROWS_PER_TASK, *RATE_KEY)
        for df in overlap_dfs
    )
    joined = file_rates.join(lake_rates, list(RATE_KEY), "full")
    comparison = joined.selectExpr(
        *RATE_KEY,
        f"""CASE WHEN in_lake IS NULL THEN 'only_files'
                 WHEN in_file IS NULL THEN 'only_lake'
                 WHEN (file_rate IS NULL) != (lake_rate IS NULL) THEN 'one_null'
                 WHEN abs(file_rate - lake_rate) > {tolerance}D * abs(lake_rate) THEN 'differs'
            END AS status""",
        "file_rate",
        "lake_rate",
    )
    return (
        comparison.filter("status IS NOT NULL")
        if num_nonempty == 2
        else comparison.limit(0)
    )
