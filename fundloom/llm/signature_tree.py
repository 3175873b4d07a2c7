"""Set similarity search within a single task, using dual-tree traversal of a signature tree.

Each node stores the bitwise OR of its sets' token bitmaps and their size range. The bits shared by
two nodes give an upper bound on the overlap between any two sets in their subtrees, so node pairs
that cannot reach the threshold are pruned without comparing their sets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SIGNATURE_BITS = 1 << 15


class Member(NamedTuple):
    """An input set with its current group, its full size, and the tokens that may occur in other sets."""

    group: int
    size: int
    tokens: np.ndarray


class Link(NamedTuple):
    """An edge between two groups (smaller ID first), with the similarity of the member pair that connected `other`."""

    group: int
    other: int
    similarity: float


@dataclass
class Node:
    """A tree node with the combined signature and bounds of all sets in its subtree."""

    bitmap: int
    least_size: int
    most_size: int
    most_tokens: int
    most_hidden: int  # Maximum number of bit collisions within a single set
    group: (
        int | None
    )  # Group shared by all sets in the subtree, or None until there is one
    children: tuple["Node", ...] = ()
    tokens: np.ndarray | None = None


class SignatureTree:
    """Single-use index for finding members of different groups with Jaccard similarity of at least `threshold`."""

    def __init__(
        self, members: Sequence[Member], threshold: Fraction, bits: int = SIGNATURE_BITS
    ):
        self._part, self._whole = threshold.as_integer_ratio()
        self._parents = {member.group: member.group for member in members}
        self._root = _build_subtree(_build_leaves(members, bits))

    def pairs(self) -> Iterator[Link]:
        """Return an iterator over all similar pairs."""
        return self._search_within(self._root)

    def links(self) -> Iterator[Link]:
        """Return a link from the minimum group ID in each connected component to every other group in it.

        Groups are merged (union-find) as soon as a pair matches, which prunes the rest of the search.
        """
        matches = []
        for link in self._search_within(self._root):
            self._parents[link.other] = link.group
            matches.append(link)
        return (link._replace(group=self._find(link.group)) for link in matches)

    def _search_within(self, node: Node) -> Iterator[Link]:
        if self._group_of(node) is None:
            for child in node.children:
                yield from self._search_within(child)
            yield from self._search_between(*node.children)

    def _search_between(self, left: Node, right: Node) -> Iterator[Link]:
        stack = [(left, right)]
        while stack:
            left, right = stack.pop()
            groups = self._group_of(left), self._group_of(right)
            if groups[0] is not None and groups[0] == groups[1]:
                continue
            overlap_bound = (left.bitmap & right.bitmap).bit_count() + min(
                left.most_hidden, right.most_hidden
            )
            if not self._may_match(
                left, right, min(overlap_bound, left.most_tokens, right.most_tokens)
            ):
                continue
            if left.children or right.children:
                stack += product(left.children or (left,), right.children or (right,))
                continue
            overlap = len(np.intersect1d(left.tokens, right.tokens, assume_unique=True))
            if self._may_match(left, right, overlap):
                yield Link(
                    min(groups),
                    max(groups),
                    overlap / (left.least_size + right.least_size - overlap),
                )

    def _may_match(self, left: Node, right: Node, overlap: int) -> bool:
        """Return whether the nodes pass the size filter and `overlap` meets the threshold for their smallest sets."""
        if self._whole * min(left.most_size, right.most_size) < self._part * max(
            left.least_size, right.least_size
        ):
            return False
        return self._whole * overlap >= self._part * (
            left.least_size + right.least_size - overlap
        )

    def _group_of(self, node: Node) -> int | None:
        if node.group is None:
            left, right = node.children
            if (
                left.group is None
                or right.group is None
                or self._find(left.group) != self._find(right.group)
            ):
                return None
            node.group = left.group
        return self._find(node.group)

    def _find(self, group: int) -> int:
        parents = self._parents
        while parents[group] != group:
            parents[group] = parents[parents[group]]
            group = parents[group]
        return group


def _build_leaves(members: Sequence[Member], bits: int) -> list[Node]:
    """Build one leaf per member, clustered by group and sorted by size. Tokens unique to one member are dropped."""
    token_ids = (
        pa.array(np.concatenate([member.tokens for member in members]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_shared = np.bincount(token_ids) > 1
    dense_ids = np.cumsum(is_shared) - 1
    width = min(bits, int(is_shared.sum()))
    leaves, min_sizes, start = [], {}, 0
    for group, size, tokens in members:
        member_token_ids = token_ids[start : start + len(tokens)]
        start = start + len(tokens)
        tokens = dense_ids[member_token_ids[is_shared[member_token_ids]]]
        flags = np.zeros(width, bool)
        flags[tokens % bits] = True
        bitmap = int.from_bytes(np.packbits(flags).tobytes())
        leaves.append(
            Node(
                bitmap,
                size,
                size,
                len(tokens),
                len(tokens) - bitmap.bit_count(),
                group,
                tokens=tokens,
            )
        )
        min_sizes[group] = min(size, min_sizes.get(group, size))
    return sorted(
        leaves, key=lambda leaf: (min_sizes[leaf.group], leaf.group, leaf.least_size)
    )


def _build_subtree(leaves: Sequence[Node]) -> Node:
    if len(leaves) == 1:
        return leaves[0]
    left = _build_subtree(leaves[: len(leaves) // 2])
    right = _build_subtree(leaves[len(leaves) // 2 :])
    return Node(
        left.bitmap | right.bitmap,
        min(left.least_size, right.least_size),
        max(left.most_size, right.most_size),
        max(left.most_tokens, right.most_tokens),
        max(left.most_hidden, right.most_hidden),
        left.group if left.group == right.group else None,
        (left, right),
    )
