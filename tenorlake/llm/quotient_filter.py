"""Lossless counting quotient filters over n-grams of word ids, based on Pandey et al. (2017).

Each n-gram is packed into a single key and permuted by an invertible hash to distribute the keys.
The leading bits of the result are the quotient, which is implicit in the key's position in the
filter. All other bits are stored as the remainder, so there are no false positives and every
n-gram can be recovered.

Filters are bulk-built and immutable, so runs are stored contiguously with no empty slots. Entries
are sorted by quotient and remainder, so filters can be split by prefix and merged in sorted order.
"""

import itertools
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np

# SplitMix64 finaliser multipliers. Both are odd, so they are invertible modulo any power of 2.
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
# Header fields: prefix, prefix bit width, entry count, counter bit width.
_HEADER_FORMAT = "<QBIB"


@dataclass(frozen=True)
class KeySpace:
    """Key encoding for n-grams of ``words`` ids, as columns of 64-bit limbs. Limb 0 is the head."""

    words: int
    word_bits: int

    @property
    def limb_bits(self) -> list[int]:
        bits = self.words * self.word_bits
        return [min(64, bits - offset) for offset in range(0, bits, 64)]

    def permute(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Encode n-grams, given as one id array per position, into permuted keys."""
        keys = np.zeros((len(self.limb_bits), len(ids[0])), np.uint64)
        for position, column in enumerate(ids):
            limb, shift = divmod(position * self.word_bits, 64)
            keys[limb] |= column.astype(np.uint64) << shift
            if shift + self.word_bits > 64:
                keys[limb + 1] |= column.astype(np.uint64) >> (64 - shift)
        head, bits = keys[0], self.limb_bits[0]
        head ^= _tail_hash(keys)
        for multiplier in _MULTIPLIERS:
            head ^= head >> (bits + 1) // 2
            head *= np.uint64(multiplier)
            head &= _bit_mask(bits)
        return keys

    def invert(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys into a matrix with one row of ids per n-gram."""
        keys = keys.copy()
        head, bits = keys[0], self.limb_bits[0]
        for multiplier in reversed(_MULTIPLIERS):
            head *= np.uint64(pow(multiplier, -1, 1 << 64))
            head &= _bit_mask(bits)
            head ^= head >> (bits + 1) // 2
        head ^= _tail_hash(keys)
        ids = np.zeros((keys.shape[1], self.words), np.uint64)
        for position in range(self.words):
            limb, shift = divmod(position * self.word_bits, 64)
            ids[:, position] = keys[limb] >> shift
            if shift + self.word_bits > 64:
                ids[:, position] |= keys[limb + 1] << (64 - shift)
        return (ids & _bit_mask(self.word_bits)).astype(np.int64)

    def slots(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Return non-negative :class:`BitmapFilter` slots derived from the keys' head limbs."""
        return (self.permute(ids)[0] >> 1).view(np.int64)


@dataclass(frozen=True)
class BitmapFilter:
    """A filter without remainders: one bit per slot, in any number of ``occupied`` 64-bit words."""

    space: KeySpace
    occupied: np.ndarray

    def may_hold(self, ids: Sequence[np.ndarray]) -> np.ndarray:
        """Test n-gram membership. Slot collisions cause false positives, never false negatives."""
        slots = self.space.slots(ids)
        return (
            self.occupied.take((slots >> 6) % len(self.occupied)) >> (slots & 63) & 1
        ) == 1


@dataclass(frozen=True)
class CountingFilter:
    """Sorted distinct ``keys`` and their ``counts``. All keys share the bit prefix ``prefix``."""

    space: KeySpace
    keys: np.ndarray
    counts: np.ndarray
    prefix: int = 0
    prefix_bits: int = 0

    @classmethod
    def of(cls, space: KeySpace, ids: Sequence[np.ndarray]) -> "CountingFilter":
        """Build a filter by counting n-grams, given as one id array per position."""
        keys = space.permute(ids)
        return cls(
            space,
            *_sum_counts_by_key(keys, np.ones(keys.shape[1], np.int64), "quicksort")
        )

    @classmethod
    def merged(cls, filters: Sequence["CountingFilter"]) -> "CountingFilter":
        """Sum the counts of filters with the same prefix. The stable sort merges presorted runs."""
        keys = np.concatenate([cqf.keys for cqf in filters], axis=1)
        keys, counts = _sum_counts_by_key(
            keys, np.concatenate([cqf.counts for cqf in filters]), "stable"
        )
        return replace(filters[0], keys=keys, counts=counts)

    def split(self, bits: int) -> Iterator["CountingFilter"]:
        """Yield non-empty partitions, extending the prefix by ``bits`` up to the full head limb."""
        prefix_bits = min(self.prefix_bits + bits, self.space.limb_bits[0])
        prefixes = self.keys[0] >> (self.space.limb_bits[0] - prefix_bits)
        for start, end in itertools.pairwise(
            [*_find_run_starts(prefixes[None]), len(prefixes)]
        ):
            keys = self.keys[:, start:end]
            counts = self.counts[start:end]
            yield CountingFilter(
                self.space, keys, counts, int(prefixes[start]), prefix_bits
            )

    def frequent(self, min_count: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams that occur at least ``min_count`` times, and their counts."""
        is_frequent = self.counts >= min_count
        return self.space.invert(self.keys[:, is_frequent]), self.counts[is_frequent]

    def to_bytes(self) -> bytes:
        """Serialise as a header, three bit vectors, the remainders, and the counts above one.

        The bit vectors mark occupied quotients, entries that end a quotient's run, and entries
        that have an explicit counter.
        """
        n_entries = len(self.counts)
        has_counter = self.counts > 1
        quotient_bits, remainder_bits = _layout(self.space, self.prefix_bits, n_entries)
        quotients = (
            self.keys[0] >> remainder_bits[0] & _bit_mask(quotient_bits)
        ).astype(np.int64)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        run_ends = np.diff(quotients, append=len(occupied)) > 0
        counter_bits = int(self.counts.max(initial=0)).bit_length()
        return b"".join(
            [
                struct.pack(
                    _HEADER_FORMAT,
                    self.prefix,
                    self.prefix_bits,
                    n_entries,
                    counter_bits,
                ),
                np.packbits(
                    np.concatenate([occupied, run_ends, has_counter])
                ).tobytes(),
                *map(_narrowed, self.keys, remainder_bits),
                _narrowed(self.counts[has_counter].astype(np.uint64), counter_bits),
            ]
        )

    @classmethod
    def from_bytes(cls, space: KeySpace, buffer: bytes) -> "CountingFilter":
        prefix, prefix_bits, n_entries, counter_bits = struct.unpack_from(
            _HEADER_FORMAT, buffer
        )
        quotient_bits, remainder_bits = _layout(space, prefix_bits, n_entries)
        data = np.frombuffer(buffer, "u1")[struct.calcsize(_HEADER_FORMAT) :]
        n_slots = 1 << quotient_bits
        flags = np.unpackbits(data, count=n_slots + 2 * n_entries).view(bool)
        occupied, run_ends, has_counter = np.split(
            flags, [n_slots, n_slots + n_entries]
        )
        data = data[-(-len(flags) // 8) :]
        keys = np.empty((len(remainder_bits), n_entries), np.uint64)
        for limb, bits in enumerate(remainder_bits):
            keys[limb], data = _unpack_values(data, n_entries, bits)
        # The entries of the i-th run belong to the i-th occupied quotient.
        quotients = np.flatnonzero(occupied)[np.cumsum(run_ends) - run_ends].astype(
            np.uint64
        )
        keys[0] |= (quotients | np.uint64(prefix << quotient_bits)) << remainder_bits[0]
        counts = np.ones(n_entries, np.int64)
        counts[has_counter], _ = _unpack_values(
            data, int(has_counter.sum()), counter_bits
        )
        return cls(space, keys, counts, prefix, prefix_bits)


def _layout(space: KeySpace, prefix_bits: int, n_entries: int) -> tuple[int, list[int]]:
    """Return the quotient width (sized for one slot per entry) and each limb's remainder width."""
    head_bits, *tail_bits = space.limb_bits
    quotient_bits = min(n_entries.bit_length(), head_bits - prefix_bits)
    return quotient_bits, [head_bits - prefix_bits - quotient_bits, *tail_bits]


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray, sort_kind: str
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys[0], kind=sort_kind)
    sorted_keys = keys.take(order, axis=1)
    starts = _find_run_starts(sorted_keys)
    if len(keys) > 1 and len(starts) > len(_find_run_starts(sorted_keys[:1])):
        # Distinct keys collide on the head limb, so sort by all limbs to make equal keys adjacent.
        order = np.lexsort(keys[::-1])
        sorted_keys = keys.take(order, axis=1)
        starts = _find_run_starts(sorted_keys)
    return sorted_keys.take(starts, axis=1), np.add.reduceat(counts.take(order), starts)


def _find_run_starts(keys: np.ndarray) -> np.ndarray:
    is_start = np.ones(keys.shape[1], bool)
    is_start[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def _tail_hash(keys: np.ndarray) -> np.ndarray | np.uint64:
    """Hash the tail limbs to XOR into the head. The tail is unchanged, so the XOR is reversible."""
    hash_value = np.uint64(0)
    for limb in keys[1:]:
        hash_value = (hash_value + limb) * np.uint64(_MULTIPLIERS[0])
        hash_value ^= hash_value >> 31
    return hash_value


def _bit_mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _narrowed(values: np.ndarray, bits: int) -> bytes:
    """Pack the low ``bits`` of each value into byte planes, rounding up to whole bytes."""
    planes = (
        (values & _bit_mask(bits))
        .astype("<u8", copy=False)
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    return planes[: -(-bits // 8)].tobytes()


def _unpack_values(
    data: np.ndarray, values: int, bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values :func:`_narrowed` packed at the start of ``data``, and the unread bytes."""
    n_planes = -(-bits // 8)
    padded = np.zeros((values, 8), np.uint8)
    padded.T[:n_planes] = data[: n_planes * values].reshape(n_planes, values)
    return padded.view("<u8").ravel(), data[n_planes * values :]
