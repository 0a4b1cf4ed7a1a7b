"""Conversions between long and wide formats, with one column per tenor or per currency."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.operators.selection import (
    Currencies,
    as_list,
    filter_currencies,
    select_distinct,
)
from tenorlake.runtime import materialize


def pivot_tenors(df: DataFrame, value_col: str, tenors: Mapping[str, int]) -> DataFrame:
    """Pivot to one row per date and currency, with a column for each named tenor.

    ``has_<name>`` distinguishes a missing row from a row with a null value.
    """
    agg_exprs = [
        expr
        for name, days in tenors.items()
        for expr in (
            f"max({value_col}) FILTER (WHERE tenor_days = {days}) AS {name}",
            f"bool_or(tenor_days = {days}) AS has_{name}",
        )
    ]
    return df.groupBy("asof_dt", "currency").agg(*map(F.expr, agg_exprs))


def unpivot_currencies(
    wide_df: DataFrame,
    value_col: str,
    id_cols: Sequence[str] = ("asof_dt",),
    numbered: bool = False,
) -> DataFrame:
    """Unpivot the currency columns to long format, keeping empty cells as nulls.

    If ``numbered`` is set, add ``column_no``, the 1-based index of the currency column.
    """
    # Select columns by position: codes may differ only by case, and column names are
    # case-insensitive.
    aliases = [
        name if name in id_cols else f"_{index}"
        for index, name in enumerate(wide_df.columns)
    ]
    codes_json = json.dumps([name for name in wide_df.columns if name not in id_cols])
    codes = F.from_json(F.lit(codes_json), "array<string>")
    values = F.expr(
        f"array({', '.join(name for name in aliases if name not in id_cols)})"
    )
    pairs = F.arrays_zip(
        codes.alias("currency"), values.cast("array<double>").alias(value_col)
    )
    long_df = wide_df.toDF(*aliases).select(
        *id_cols, F.posexplode(pairs).alias("_index", "_cell")
    )
    index_cols = [F.expr("_index + 1 AS column_no")] if numbered else []
    return long_df.select(
        *id_cols,
        "_cell.currency",
        *index_cols,
        F.col("_cell")[value_col].alias(value_col),
    )


def pivot_currencies(
    df: DataFrame, value_col: str, currencies: Currencies | None = None
) -> DataFrame:
    """Pivot to one row per date and one column per currency, both sorted.

    ``currencies`` sets the output columns, including currencies with no rows; by default they are
    inferred from the data. The job fails on duplicate date and currency keys.
    """
    requested = as_list(currencies)
    codes = (
        requested
        if requested is not None
        else [code for (code,) in _distinct_currencies(df).collect()]
    )
    pivot_values = sorted(set(codes))
    by_date = _get_unique_cells(filter_currencies(df, requested), value_col).groupBy(
        "asof_dt"
    )
    return (
        by_date.pivot("currency", pivot_values).agg(F.first("value")).orderBy("asof_dt")
    )


def pivot_dense(
    df: DataFrame, value_col: str, array_col: str
) -> tuple[DataFrame, DataFrame]:
    """Pivot to one dense array per date, with an element for every currency in the data.

    An array column avoids the planning cost of one column per currency. Returns the arrays and a
    ``currency, position`` lookup table, with 0-based positions in code point order. The job fails
    on duplicate date and currency keys.
    """
    currency_index = materialize(_with_position(_distinct_currencies(df)))
    sparse_df = (
        _get_unique_cells(df.join(currency_index, "currency"), value_col, "position")
        .groupBy("asof_dt")
        .agg(F.expr("sort_array(collect_list(struct(position, value))) AS cells"))
    )
    num_currencies = currency_index.count()
    # Padding the gap before each cell is linear in array length; a map lookup would be quadratic.
    padded = F.expr(
        f"""concat(
            flatten(transform(cells, (cell, i) -> concat(
                array_repeat(double(NULL), cell.position - nvl(get(cells, i - 1).position, -1) - 1),
                array(cell.value)))),
            array_repeat(double(NULL), {num_currencies} - element_at(cells, -1).position - 1))"""
    )
    return sparse_df.select("asof_dt", padded.alias(array_col)), currency_index


def unpivot_dense(
    dense_df: DataFrame, array_col: str, currency_index: DataFrame, value_col: str
) -> DataFrame:
    """Unpivot the output of :func:`pivot_dense` to long format, keeping empty cells as nulls."""
    exploded_df = dense_df.select(
        "asof_dt", F.posexplode(array_col).alias("position", value_col)
    )
    return exploded_df.join(currency_index, "position").select(
        "asof_dt", "currency", value_col
    )


def _get_unique_cells(df: DataFrame, value_col: str, *extra_cols: str) -> DataFrame:
    """Return one ``value`` per date and currency, failing on duplicate keys.

    The result is partitioned by date to match the pivoted rows.
    """
    duplicate_error = (
        "raise_error(concat('two rows for the cell ', asof_dt, ' ', currency))"
    )
    unique_value = F.expr(
        f"if(count(*) > 1, {duplicate_error}, first(`{value_col}`)) AS value"
    )
    return (
        df.repartition("asof_dt")
        .groupBy("asof_dt", "currency", *extra_cols)
        .agg(unique_value)
    )


def _distinct_currencies(df: DataFrame) -> DataFrame:
    return select_distinct(df, "currency").dropna()


def _with_position(currencies: DataFrame) -> DataFrame:
    """Add each currency's 0-based ``position`` in sort order.

    Codes are ranked within their two-letter prefix, so only the prefixes need a global sort.
    """
    prefixed_df = currencies.withColumn("initials", F.substring("currency", 1, 2))
    offset = F.sum("count").over(Window.orderBy("initials")) - F.col("count")
    offsets = prefixed_df.groupBy("initials").count().withColumn("earlier", offset)
    row_number = F.row_number().over(Window.partitionBy("initials").orderBy("currency"))
    position = (F.col("earlier") + row_number - 1).cast("int")
    return prefixed_df.join(offsets, "initials").select(
        "currency", position.alias("position")
    )
