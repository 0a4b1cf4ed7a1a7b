"""Vectorised word n-gram hashing, MinHash signatures and LSH banding for batches of texts."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tenorlake.llm.arrays import lengths_to_offsets

# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Sized so that a batch stays in the CPU cache while every hash function is applied to it.
_NGRAMS_PER_BATCH = 1 << 16


class Banding(NamedTuple):
    """LSH layout of ``bands * rows`` MinHash values. Texts that match on a band are candidates."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity matches on any band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Pick the longest bands (fewest false positives) that reach ``recall`` at ``threshold``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            p_match = threshold**rows
            bands = (
                1
                if p_match == 1
                else math.ceil(math.log1p(-recall) / math.log1p(-p_match))
            )
            return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams in order, and the offsets of each text.

    Words are lower-cased and split on whitespace. A text with at least one word but fewer than
    ``n`` yields a single n-gram.
    """
    words, counts = _word_hashes(texts)
    # Pad each text with zeros so that n-grams do not cross text boundaries.
    positions = np.arange(len(words)) + np.repeat(
        np.arange(len(counts)) * (n - 1), counts
    )
    padded = np.zeros(len(words) + (len(counts) + 1) * (n - 1), np.uint64)
    padded[positions] = words
    hashes = _combine_hashes(
        np.lib.stride_tricks.sliding_window_view(padded, len(padded) - n + 1)
    )
    ngram_counts = np.where(counts > 0, np.maximum(counts - n + 1, 1), 0)
    run_lengths = np.column_stack([ngram_counts, counts + n - 1 - ngram_counts]).ravel()
    return hashes[
        np.repeat(np.tile([True, False], len(counts)), run_lengths)
    ], lengths_to_offsets(ngram_counts)


def band_hashes(
    ngrams: np.ndarray, offsets: np.ndarray, banding: Banding, seed: int
) -> np.ndarray:
    """Return a matrix with one row per text and one 64-bit hash per MinHash signature band."""
    rng = np.random.default_rng(seed)
    multipliers = rng.integers(0, 1 << 32, banding.bands * banding.rows, np.uint32) | 1
    keys = (ngrams >> np.uint64(32)).astype(np.uint32) | 1
    text_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    signatures = np.full(
        (len(multipliers), len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
    )
    for batch_start in range(0, len(keys), _NGRAMS_PER_BATCH):
        batch = slice(batch_start, batch_start + _NGRAMS_PER_BATCH)
        text_starts = np.flatnonzero(np.diff(text_ids[batch], prepend=-1))
        minima = [
            np.minimum.reduceat(keys[batch] * factor, text_starts)
            for factor in multipliers
        ]
        batch_text_ids = text_ids[batch][text_starts]
        signatures[:, batch_text_ids] = np.minimum(
            signatures[:, batch_text_ids], minima
        )
    band_rows = signatures.reshape(banding.rows, banding.bands, -1)
    band_ids = np.arange(banding.bands, dtype=np.uint64)[:, None]
    return _combine_hashes([*band_rows, band_ids]).view(np.int64).T


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word in order, and the word count of each text."""
    tokens = pc.utf8_split_whitespace(texts)
    words = tokens.flatten().dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary).cast(pa.binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    # Drop the empty tokens produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(hashes == np.uint64(xxhash.xxh3_64_intdigest(b"")))
    offsets = tokens.offsets.to_numpy()
    return np.delete(hashes, empty_idx), np.diff(
        offsets - np.searchsorted(empty_idx, offsets)
    )


def _combine_hashes(arrays: np.ndarray | list[np.ndarray]) -> np.ndarray:
    """Combine several arrays elementwise into an order-dependent 64-bit hash."""
    combined = np.zeros(arrays[0].shape, np.uint64)
    for array in arrays:
        combined += array
        combined *= _HASH_MULTIPLIERS[0]
        combined ^= combined >> np.uint64(31)
    return combined * _HASH_MULTIPLIERS[1]
