"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Compute each text's fingerprint and band hashes in one pass, and collapse exact duplicates.
2. Shuffle on band hashes, without the texts, to find buckets that contain multiple documents.
3. Refine oversized buckets, where boilerplate makes dissimilar texts collide, with the exact
   filters in :mod:`tenorlake.llm.prefix_filter`.
4. Group candidates into blocks of bounded size, co-locating near-duplicates. Two blocks that share
   a bucket form a tile, which receives only the texts in their shared buckets.
5. Verify each tile's pairs on full n-gram sets, and return one row per text rather than per pair.

Each pair belongs to exactly one tile, so buckets are not capped and no match is counted twice.
"""

import functools
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenorlake.llm.arrays import byte_slices, make_group_udf, to_list_array
from tenorlake.llm.linkage import (
    propagate_to_duplicates,
    connected_component_labels,
    with_components,
)
from tenorlake.llm.minhash import Banding, band_hashes, choose_banding, ngram_hashes
from tenorlake.llm.prefix_filter import build_prefix_buckets
from tenorlake.llm.rows import (
    prepare_lookup_table,
    deduplicate_by_id,
    sanitize_text,
    exclude_ids,
)
from tenorlake.runtime import materialize, materialize_all, repartition_across_cores

_SKETCH_SCHEMA = "id long, fingerprint binary, grams long, buckets array<long>"
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class JaccardJoin:
    """Settings for matching texts whose word ``n``-gram similarity is at least ``threshold``.

    Using at most ``max_hashes`` MinHash values, a pair at the threshold is found with probability
    ``recall``, and more similar pairs with higher probability. A bucket with more than ``crowd``
    texts is oversized. ``crowd``, ``block_texts`` and ``block_grams`` only control task sizing.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    crowd: int = 32
    block_texts: int = 512
    block_grams: int = 1 << 20
    seed: int = 0

    @property
    def banding(self) -> Banding:
        return choose_banding(self.threshold, self.recall, self.max_hashes)


def find_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return ``doc_id, class_id, n_links, kept`` for each ``doc_id, text`` document.

    ``n_links`` is the number of other similar documents, including exact duplicates. ``class_id``
    is the smallest id in the connected component, and the document with that id is ``kept``.

    Texts are lowercased, split on whitespace and compared without truncation. A text with fewer
    than ``n`` words only matches texts with the same words, and null or blank texts never match.
    Rows with a null id are dropped, and rows that share an id are deduplicated to the one with the
    maximum text. Other columns are not read, so their names cannot collide. Empty input returns no
    rows.
    """
    return _cluster_near_duplicates(
        deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text"), join
    )


def drop_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return one row, with all columns, per document kept by :func:`find_near_duplicates`."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        _cluster_near_duplicates(docs, join).filter("NOT kept").select("doc_id")
    )
    return exclude_ids(docs, prepare_lookup_table(duplicate_ids), "doc_id")


def _cluster_near_duplicates(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text("text")).toDF(
        "id", "text"
    )
    sketch_batches = functools.partial(_compute_sketches, join, join.banding)
    sketches = materialize(texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA))
    representatives = materialize(
        sketches.filter("grams > 0")
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("grams").alias("grams"),
            F.first("buckets").alias("buckets"),
        )
    )
    tiles = _plan_tiles(_find_shared_buckets(texts, representatives, join), join)
    tiled_texts = (
        texts.join(
            prepare_lookup_table(tiles.select("id").distinct()), "id", "left_semi"
        )
        .join(tiles.hint("shuffle_hash"), "id")
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    verified = (
        repartition_across_cores(tiled_texts, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            make_group_udf(_verify_candidates, join), "id long, links long, root long"
        )
    )
    aggregations = [F.sum("links").alias("links"), F.collect_set("root").alias("roots")]
    components = with_components(materialize(verified.groupBy("id").agg(*aggregations)))
    clusters = propagate_to_duplicates(
        sketches, representatives.join(components, "id", "left")
    )
    return clusters.selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "id = component AS kept"
    )


def _compute_sketches(
    join: JaccardJoin, banding: Banding, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in batches:
        for chunk in (batch[rows] for rows in byte_slices(batch["text"])):
            grams, offsets = ngram_hashes(chunk["text"], join.n)
            fingerprints = [
                xxhash.xxh3_128_digest(grams[start:end]) if end > start else None
                for start, end in itertools.pairwise(offsets)
            ]
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "fingerprint": pa.array(fingerprints, pa.binary()),
                    "grams": np.diff(offsets),
                    "buckets": to_list_array(
                        band_hashes(grams, offsets, banding, join.seed)
                    ),
                }
            )


def _find_shared_buckets(
    texts: DataFrame, representatives: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Return ``id, copies, grams, bucket`` and the minimum id, ``least``, per shared bucket member.

    Aggregates are materialized before being joined back so that Spark can split skewed keys.
    """
    banded = representatives.select(
        "id", "copies", "grams", F.explode("buckets").alias("bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("id").alias("least"), F.count("*").alias("texts")
    )
    members = materialize(
        banded.join(prepare_lookup_table(buckets.filter("texts > 1")), "bucket")
    )
    small_buckets = members.filter(F.col("texts") <= join.crowd).drop("texts")
    oversized_buckets = members.filter(F.col("texts") > join.crowd)
    if oversized_buckets.isEmpty():
        return small_buckets
    docs_to_refine = prepare_lookup_table(
        oversized_buckets.select("id", "copies", "grams").distinct()
    )
    prefix_buckets = build_prefix_buckets(
        texts.join(docs_to_refine, "id", "left_semi"), join.n, join.threshold
    )
    return small_buckets.unionByName(prefix_buckets.join(docs_to_refine, "id"))


def _plan_tiles(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``id, copies, block, other`` for each text and each block it shares a bucket with."""
    # Near-duplicates share the minimum id across their buckets, so use it as the blocking key.
    candidates = materialize(
        members.groupBy("id", "copies", "grams").agg(
            F.min("least").alias("anchor"), F.collect_list("bucket").alias("buckets")
        )
    )
    load_factor = F.greatest(
        F.count("*") / join.block_texts, F.sum("grams") / join.block_grams
    )
    block_counts = candidates.groupBy("anchor").agg(F.ceil(load_factor).alias("blocks"))
    block_id = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1)))
    )
    assignments = candidates.join(
        materialize(block_counts.filter("blocks > 1")), "anchor", "left"
    ).select(
        "id", "copies", block_id.alias("block"), F.explode("buckets").alias("bucket")
    )
    # Most of a text's buckets contain the same set of blocks, so join each distinct set only once.
    bucket_blocks = assignments.select(
        "bucket", F.col("block").alias("other")
    ).distinct()
    block_set_keys = materialize(
        bucket_blocks.groupBy("bucket").agg(F.bit_xor("other").alias("company"))
    )
    docs_by_set = assignments.join(block_set_keys, "bucket").drop("bucket").distinct()
    blocks_by_set = (
        bucket_blocks.join(block_set_keys, "bucket").drop("bucket").distinct()
    )
    docs_by_set, blocks_by_set = materialize_all(docs_by_set, blocks_by_set)
    return materialize(
        docs_by_set.join(blocks_by_set, "company").drop("company").distinct()
    )


def _verify_candidates(tile: pa.Table, join: JaccardJoin) -> pa.Table:
    """Return ``id, links, root`` for each text with a match on the other side of the tile."""
    tile = tile.sort_by("id")
    ids, copies, block_ids = (
        tile[name].to_numpy() for name in ("id", "copies", "block")
    )
    low, high = (
        np.flatnonzero(block_ids == tile[side][0].as_py()) for side in ("low", "high")
    )
    grams, offsets = ngram_hashes(tile["text"].combine_chunks(), join.n)
    sizes, overlaps = _compute_overlaps(grams, offsets, low, high)
    is_match = overlaps / (sizes[low, None] + sizes[high] - overlaps) >= join.threshold
    rows, columns = np.nonzero(np.triu(is_match, 1) if low[0] == high[0] else is_match)
    left, right = low[rows], high[columns]
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[connected_component_labels(len(ids), left, right)]
    return pa.table({"id": ids, "links": links.astype(np.int64), "root": roots}).filter(
        links > 0
    )


def _compute_overlaps(
    grams: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the intersection size of each ``low, high`` pair.

    Intersections are a product of incidence matrices over the n-grams found in multiple texts.
    """
    num_texts = len(offsets) - 1
    _, gram_ids = np.unique(grams, return_inverse=True)
    cells = np.sort(
        gram_ids * num_texts + np.repeat(np.arange(num_texts), np.diff(offsets))
    )
    gram_ids, text_indices = np.divmod(cells[np.diff(cells, prepend=-1) > 0], num_texts)
    sizes = np.bincount(text_indices, minlength=num_texts)
    is_shared = np.bincount(gram_ids) > 1
    shared_mask = is_shared[gram_ids]
    columns = (np.cumsum(is_shared) - 1)[gram_ids[shared_mask]]
    text_indices = text_indices[shared_mask]
    overlaps = np.zeros((len(low), len(high)))
    num_shared = is_shared.sum()
    step = _MATRIX_CELLS // num_texts
    for start in range(0, num_shared, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        incidence = np.zeros((num_texts, min(step, num_shared - start)), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        overlaps += incidence[low] @ incidence[high].T
    return sizes, overlaps
