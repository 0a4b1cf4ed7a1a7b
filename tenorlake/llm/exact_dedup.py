"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition is reduced to a run with one entry per distinct text. Runs are then merged
along a binomial tree of radix ``fan_in``: each level clears the next digit of the run number, and
runs with the same resulting number are merged in digest order. As runs get fewer and longer, they
are partitioned into more digest ranges, so the root has as much parallelism as the leaves. Text is
never shuffled through the tree; candidate duplicates are verified against it at the end.
"""

import math
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.llm.rows import prepare_lookup_table, deduplicate_by_id, exclude_ids
from tenorlake.runtime import materialize

KeepStrategy = Literal["smallest", "largest"]

# Entries with the same SHA-256 are merged only if their length and an independent hash also match.
_DEDUP_KEY = ("digest", "text_bytes", "witness")


def find_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept, text_sha256`` for each ``doc_id, text`` document.

    Full texts are compared as is, so normalise the column first if needed. ``keep`` selects whether
    the smallest or largest id in each duplicate group is kept. A null text is treated as empty.
    Rows with a null id are dropped, and duplicate ids keep the greatest text. Empty input returns
    no rows. Other columns are ignored, so they cannot cause name collisions.
    """
    return _resolve_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), keep, fan_in
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`find_exact_duplicates`."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        _resolve_duplicates(docs, keep, fan_in).filter("NOT kept").select("doc_id")
    )
    return exclude_ids(docs, prepare_lookup_table(duplicate_ids), "doc_id")


def verify_duplicates(texts: DataFrame, duplicates: DataFrame) -> None:
    """Raise ``ValueError`` unless documents sharing a ``keep_id`` have byte-identical text.

    Partial aggregation emits each text only once per task, so even large groups are cheap to check.
    """
    distinct_texts = (
        texts.join(duplicates, "doc_id").select("keep_id", "text").distinct()
    )
    collision = distinct_texts.groupBy("keep_id").count().filter("count > 1").first()
    if collision:
        raise ValueError(
            f"different texts have the digests of document {collision.keep_id}"
        )


def merge_runs(entries: DataFrame, runs: int, fan_in: int) -> DataFrame:
    """Merge ``run, digest, text_bytes, witness, rank`` from runs ``0 .. runs - 1`` into one run.

    Returns the minimum ``rank`` and the number of ``copies`` per deduplication key. Each merge
    combines at most ``fan_in`` entries per key, regardless of skew.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    merged = entries.groupBy("run", *_DEDUP_KEY).agg(
        F.min("rank").alias("rank"), F.count("*").alias("copies")
    )
    num_leaves = 1
    while num_leaves < runs:
        num_leaves *= fan_in
        merged = _merge_level(merged, num_leaves)
    return merged.drop("run")


def _merge_level(entries: DataFrame, num_leaves: int) -> DataFrame:
    """Merge the runs under each tree node that spans ``num_leaves`` partitions."""
    prefix_bytes = 1 + math.ceil(math.log(num_leaves, 256))
    rekeyed = entries.withColumns(
        {
            "run": F.expr(f"run - run % {num_leaves}"),
            "range": F.substring("digest", 1, prefix_bytes),
        }
    )
    range_window = Window.partitionBy("run", "range").orderBy(*_DEDUP_KEY)
    same_key_window = range_window.rangeBetween(Window.currentRow, Window.currentRow)
    dedup_key = F.struct(*_DEDUP_KEY)
    merged = rekeyed.select(
        "run",
        *_DEDUP_KEY,
        F.min("rank").over(same_key_window).alias("rank"),
        F.sum("copies").over(same_key_window).alias("copies"),
        F.lag(dedup_key)
        .over(range_window)
        .eqNullSafe(dedup_key)
        .alias("verified_repeat"),
    )
    return merged.filter("NOT verified_repeat").drop("verified_repeat")


def _resolve_duplicates(docs: DataFrame, keep: KeepStrategy, fan_in: int) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")

    def apply_keep_order(column: str) -> Column:
        """Convert ids to ranks or back, so that the id to keep has the smallest rank."""
        return F.bitwise_not(column) if keep == "largest" else F.col(column)

    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT)", "nvl(CAST(text AS STRING), '') AS text"
    )
    digests = materialize(
        texts.select(
            "doc_id",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.octet_length("text").alias("text_bytes"),
            F.xxhash64("text").alias("witness"),
            F.spark_partition_id().alias("run"),
        )
    )
    num_runs = 1 + (digests.agg(F.max("run")).first()[0] or 0)
    merged = merge_runs(
        digests.withColumn("rank", apply_keep_order("doc_id")), num_runs, fan_in
    )
    members = digests.join(merged.filter("copies > 1"), list(_DEDUP_KEY))
    duplicates = prepare_lookup_table(
        members.select("doc_id", apply_keep_order("rank").alias("keep_id"), "copies")
    )
    verify_duplicates(texts, duplicates)
    keep_id = F.coalesce("keep_id", "doc_id")
    return digests.join(duplicates, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
