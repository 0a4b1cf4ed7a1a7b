"""Exact prefix filtering for texts that collide on shared boilerplate, after Xiao et al. (2008).

Each text's n-grams are sorted in one global order, rarest first. Two similar texts overlap enough
that their first common n-gram comes early in both: within the short indexing prefix of the smaller
text and the longer probing prefix of the other. Boilerplate sorts last, so it only appears in the
prefix of a text that is almost entirely boilerplate. There are no false negatives.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import lengths_to_offsets, byte_slices
from tenorlake.llm.minhash import ngram_hashes
from tenorlake.llm.rows import prepare_lookup_table
from tenorlake.runtime import materialize

# Tolerance on the bounds, so that rounding cannot exclude a pair exactly at the threshold.
_EPSILON = 1e-9
_NGRAM_SET_SCHEMA = "id long, grams array<long>"


def build_prefix_buckets(texts: DataFrame, n: int, threshold: float) -> DataFrame:
    """Assign ``id, text`` rows to buckets so that similar texts share at least one.

    Returns ``id, bucket, least``, where ``least`` is the bucket's minimum id before size filtering.
    Each bucket is keyed by an n-gram. It keeps only texts whose size allows a match with a text
    that has that n-gram in its indexing prefix.
    """
    ngram_sets = materialize(
        texts.mapInArrow(functools.partial(_compute_ngram_sets, n), _NGRAM_SET_SCHEMA)
    )
    ngrams = ngram_sets.selectExpr(
        "id", "size(grams) AS size", "explode(grams) AS bucket"
    )
    # An n-gram unique to one text cannot match, so it only counts towards that prefix's length.
    shared_ngrams = prepare_lookup_table(
        ngrams.groupBy("bucket").count().filter("count > 1")
    )
    rarest_first = F.expr(
        "sort_array(collect_list(struct(count, bucket))).bucket AS shared"
    )
    sorted_ngrams = (
        ngrams.join(shared_ngrams, "bucket").groupBy("id", "size").agg(rarest_first)
    )
    min_similarity = threshold - _EPSILON

    def prefix_length_sql(overlap_ratio: float) -> str:
        """Return SQL for how many shared n-grams a prefix needs to detect this overlap ratio."""
        return f"greatest(size(shared) - int(ceil({overlap_ratio}D * size)) + 1, 0)"

    probe_prefix_sql = f"posexplode(slice(shared, 1, {prefix_length_sql(min_similarity)})) AS (place, bucket)"
    with_index_length = sorted_ngrams.withColumn(
        "hosts", F.expr(prefix_length_sql(2 / (1 + 1 / min_similarity)))
    )
    prefixes = materialize(
        with_index_length.selectExpr("id", "size", "hosts", probe_prefix_sql)
    )
    indexed_size = F.when(F.expr("place < hosts"), F.col("size"))
    bucket_stats = prefixes.groupBy("bucket").agg(
        F.count("*").alias("texts"),
        F.min("id").alias("least"),
        F.min(indexed_size).alias("smallest"),
        (F.max(indexed_size) / min_similarity).alias("largest"),
    )
    candidates = prefixes.join(
        prepare_lookup_table(bucket_stats.filter("texts > 1 AND smallest > 0")),
        "bucket",
    )
    return candidates.filter("size BETWEEN smallest AND largest").select(
        "id", "bucket", "least"
    )


def _compute_ngram_sets(
    n: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in (batch[rows] for rows in byte_slices(batch["text"])):
            hashes, offsets = ngram_hashes(sub_batch["text"], n)
            ngram_sets = [
                np.unique(hashes[start:end])
                for start, end in itertools.pairwise(offsets)
            ]
            set_offsets = lengths_to_offsets(
                [len(ngrams) for ngrams in ngram_sets]
            ).astype(np.int32)
            list_array = pa.ListArray.from_arrays(
                set_offsets, np.concatenate(ngram_sets).view(np.int64)
            )
            yield pa.record_batch({"id": sub_batch["id"], "grams": list_array})
