"""Merkle trees whose parent nodes cache the SHA-256 midstate before each child.

Digests are hashed as lowercase hex, which is 64 bytes or exactly one SHA-256 block, so a cached
midstate has already compressed all children to the left of its slot. Replacing a child resumes from
that midstate and hashes only the replacement and its right siblings.
"""

import hashlib
import itertools
from collections.abc import Iterable, Sequence

DIGEST_CHARS = 64


class ParentNode:
    """An internal node that hashes its children in order and caches the midstate before each."""

    def __init__(self, children: Sequence[bytes]):
        self.joined, self.states = b"".join(children), []
        state = hashlib.sha256()
        for child in children:
            self.states.append(state.copy())
            state.update(child)
        self.digest = state.hexdigest().encode()

    def left_of(self, slot: int) -> bytes:
        return self.joined[: slot * DIGEST_CHARS]

    def right_of(self, slot: int) -> bytes:
        return self.joined[(slot + 1) * DIGEST_CHARS :]

    def fold(self, slot: int, replacement: bytes) -> bytes:
        """Return this node's digest, recomputed with ``replacement`` as the child in ``slot``."""
        state = self.states[slot].copy()
        state.update(replacement + self.right_of(slot))
        return state.hexdigest().encode()


class Subtree:
    """A Merkle subtree over consecutive nodes, with one root and at least ``height`` parent levels."""

    def __init__(self, nodes: Sequence[bytes], arity: int, height: int = 0):
        self.arity = arity
        self.levels = []
        self.ancestors = []
        while len(nodes) > 1 or len(self.levels) < height:
            self.levels.append(
                [ParentNode(children) for children in itertools.batched(nodes, arity)]
            )
            nodes = [parent.digest for parent in self.levels[-1]]
        (self.top,) = nodes

    def attach(self, path: Iterable[tuple[bytes, bytes]]) -> None:
        """Extend the tree upwards along a proof path of ``(left, right)`` sibling digests."""
        for left, right in path:
            joined = left + self.top + right
            offsets = range(0, len(joined), DIGEST_CHARS)
            ancestor = ParentNode(
                [joined[start : start + DIGEST_CHARS] for start in offsets]
            )
            self.ancestors.append((ancestor, len(left) // DIGEST_CHARS))
            self.top = ancestor.digest

    def fold(self, position: int, replacement: bytes) -> bytes:
        """Return the root digest, recomputed with ``replacement`` as the node at ``position``."""
        for level in self.levels:
            position, slot = divmod(position, self.arity)
            replacement = level[position].fold(slot, replacement)
        for ancestor, slot in self.ancestors:
            replacement = ancestor.fold(slot, replacement)
        return replacement
