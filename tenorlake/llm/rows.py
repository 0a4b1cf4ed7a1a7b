"""Shared id and text handling for the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenorlake.runtime import materialize

# Lookup tables up to this size (about three million ids) are broadcast when joined to the corpus.
MAX_BROADCAST_BYTES = 64 << 20


def read_corpus_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def sanitize_text(column: str) -> Column:
    """Cast a column to valid UTF-8, mapping nulls to empty strings and invalid bytes to U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the small side of a join, and broadcast it if its measured size allows.

    Above ``MAX_BROADCAST_BYTES`` the join shuffles both sides, and skewed keys can be split.
    """
    lookup_df = materialize(df)
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(lookup_df) if size_bytes <= MAX_BROADCAST_BYTES else lookup_df


def deduplicate_by_id(df: DataFrame, id_column: str, value_column: str) -> DataFrame:
    """Drop rows with a null id, and keep the row with the maximum ``value_column`` for each id.

    Duplicates are detected from the id column alone, so a table without any is not shuffled.
    """
    valid_df = df.filter(F.col(id_column).isNotNull())
    id_counts = valid_df.groupBy(F.col(id_column).alias("id")).count()
    duplicate_ids = materialize(
        id_counts.filter("count > 1").select(F.col("id").alias(id_column))
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicates = valid_df.join(duplicate_ids, id_column, "left_semi").select(
        F.struct("*").alias("row")
    )
    row = F.col("row")
    max_row = F.max_by(row, F.struct(row[value_column], F.to_json(row))).alias("winner")
    deduplicated_df = duplicates.groupBy(row[id_column]).agg(max_row).select("winner.*")
    return exclude_ids(valid_df, duplicate_ids, id_column).unionByName(deduplicated_df)


def exclude_ids(df: DataFrame, excluded_ids: DataFrame, id_column: str) -> DataFrame:
    """Return rows whose id is not in ``excluded_ids``, preserving the columns and their order."""
    join_condition = F.col(f"candidate.{id_column}") == F.col(f"unwanted.{id_column}")
    return df.alias("candidate").join(
        excluded_ids.alias("unwanted"), join_condition, "left_anti"
    )
