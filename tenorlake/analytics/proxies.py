"""Proxy hedges: approximate nearest neighbours by cosine similarity of centred returns.

Series are sorted by a random-hyperplane LSH signature, which tends to keep similar series adjacent,
then split into blocks and compared pairwise within each block. Blocks are equally sized however
many series are similar, so each ordering takes linear time. More orderings are added until an audit
against exact results on a sample shows that enough proxies are within tolerance.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenorlake.analytics.comovement import normalize_return_series
from tenorlake.operators.matrix import BLOCK_SIZE, collect_days, iter_blocks, to_matrix
from tenorlake.operators.numbering import with_row_number
from tenorlake.runtime import materialize, repartition_across_cores

_CANDIDATE_COLUMNS = "currency string, proxy string, similarity double"
_PLANES = 48
_MAX_ORDERINGS_PER_ROUND = 16


def find_proxies(
    returns: DataFrame,
    proxies: int = 3,
    block_size: int = BLOCK_SIZE,
    good_share: float = 0.96,
    tolerance: float = 0.01,
    audit_series: int = 256,
) -> DataFrame:
    """Return each currency's approximate top ``proxies`` matches, with rank and exact similarity.

    A proxy is a hit if its similarity is within ``tolerance`` of the exact result at the same rank.
    The search stops when the hit rate reaches ``good_share`` on a deterministic sample of
    ``audit_series`` series. Only that sample is broadcast and compared with all series.
    """
    # Blocks may be only half full and must still fit a currency and all its proxies.
    block_size = max(block_size, 2 * (proxies + 1))
    series = materialize(normalize_return_series(returns))
    total, days = series.count(), collect_days(series)
    ground_truth = _find_exact_proxies(series, days, proxies, audit_series)
    top_k, num_orderings = None, 0
    while True:
        orderings = range(
            num_orderings,
            num_orderings + min(max(num_orderings, 1), _MAX_ORDERINGS_PER_ROUND),
        )
        candidates = _find_candidates_in_blocks(
            series, _blocks(series, days, orderings, total, block_size), proxies
        )
        merged = (
            candidates
            if top_k is None
            else candidates.unionByName(top_k.drop("proxy_rank"))
        )
        top_k = materialize(_rank(merged, proxies))
        num_orderings = orderings.stop
        audited = ground_truth.join(top_k, ["currency", "proxy_rank"], "left")
        is_hit = F.col("similarity") >= F.col("best") - max(tolerance, 1e-11)
        hit_count, row_count = audited.agg(F.count_if(is_hit), F.count("*")).first()
        if hit_count >= min(good_share, 1) * row_count:
            return top_k


def _find_exact_proxies(
    series: DataFrame, days: np.ndarray, proxies: int, sample_size: int
) -> DataFrame:
    """Compute exact ``currency, proxy_rank, best`` rows for a sample by brute force."""
    sample = (
        series.orderBy(F.xxhash64("currency")).limit(sample_size).toArrow().to_pandas()
    )
    sc = series.sparkSession.sparkContext
    broadcast_sample = sc.broadcast(
        (sample["currency"].to_numpy(), to_matrix(sample, days))
    )

    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        currencies, vectors = broadcast_sample.value
        for block in iter_blocks(batches):
            similarities = vectors @ to_matrix(block, days).T
            yield _top_k_per_row(
                similarities, currencies, block["currency"].to_numpy(), proxies
            )

    ranked = _rank(series.mapInPandas(score_batches, _CANDIDATE_COLUMNS), proxies)
    return materialize(
        ranked.selectExpr("currency", "proxy_rank", "similarity AS best")
    )


def _blocks(
    series: DataFrame, days: np.ndarray, orderings: range, total: int, block_size: int
) -> DataFrame:
    """Assign each currency one block per ordering, sorting only currency codes and signatures."""

    def compute_signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planes = [
            np.random.default_rng(seed).standard_normal((len(days), _PLANES))
            for seed in orderings
        ]
        for block in iter_blocks(batches):
            vectors = to_matrix(block, days)
            for ordering, normals in zip(orderings, planes):
                signature = (vectors @ normals > 0) @ (1 << np.arange(_PLANES))
                yield block[["currency"]].assign(ordering=ordering, signature=signature)

    signatures = materialize(
        series.mapInPandas(
            compute_signatures, "currency string, ordering int, signature long"
        )
    )
    tiebreaker = F.xxhash64("ordering", "currency")
    numbered = with_row_number(signatures, "place", "ordering", "signature", tiebreaker)
    num_blocks = math.ceil(total / block_size)
    return numbered.selectExpr(
        "currency", f"place * {num_blocks} DIV {max(total, 1)} AS block"
    )


def _find_candidates_in_blocks(
    series: DataFrame, blocks: DataFrame, proxies: int
) -> DataFrame:
    def score_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("currency")
        vectors = to_matrix(block)
        currencies = block["currency"].to_numpy()
        return _top_k_per_row(vectors @ vectors.T, currencies, currencies, proxies)

    members = repartition_across_cores(series.join(blocks, "currency"), "block")
    return members.groupBy("block").applyInPandas(score_block, _CANDIDATE_COLUMNS)


def _rank(candidates: DataFrame, proxies: int) -> DataFrame:
    pairs = candidates.groupBy("currency", "proxy").agg(
        F.max("similarity").alias("similarity")
    )
    window = Window.partitionBy("currency").orderBy(F.desc("similarity"), "proxy")
    rank = F.row_number().over(window).alias("proxy_rank")
    return pairs.select("currency", rank, "proxy", "similarity").where(
        f"proxy_rank <= {proxies}"
    )


def _top_k_per_row(
    similarities: np.ndarray,
    query_codes: np.ndarray,
    candidate_codes: np.ndarray,
    count: int,
) -> pd.DataFrame:
    # Round so that identical series tie exactly; the stable sort preserves the order of ties.
    similarities = np.round(similarities, 12)
    # Take one extra candidate, since a currency may match itself.
    top_indices = np.argsort(-similarities, axis=1, kind="stable")[:, : count + 1]
    matches = pd.DataFrame(
        {
            "currency": np.repeat(query_codes, top_indices.shape[1]),
            "proxy": candidate_codes[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
    )
    return matches[matches["currency"] != matches["proxy"]]
