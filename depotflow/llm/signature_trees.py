"""Set similarity join of two bounded blocks, using a dual traversal of their signature trees."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FAN_OUT = 4
# Number of 64-bit bitmap words compared per traversal step.
_STEP_WORDS = 1 << 18


class TreeLevel(NamedTuple):
    """One tree level, holding each node's OR-ed token bitmaps and its min and max set size.

    Bitmaps may omit tokens absent from the other block; sizes count all tokens.
    """

    bitmaps: np.ndarray
    min_sizes: np.ndarray
    max_sizes: np.ndarray


def build_signature_tree(bitmaps: np.ndarray, sizes: np.ndarray) -> list[TreeLevel]:
    """Build the levels from leaves to root. Pruning works best when similar sets are adjacent."""
    levels = [TreeLevel(bitmaps, sizes, sizes)]
    while len((child_level := levels[-1]).bitmaps) > 1:
        group_starts = np.arange(0, len(child_level.bitmaps), _FAN_OUT)
        reductions = zip((np.bitwise_or, np.minimum, np.maximum), child_level)
        levels.append(
            TreeLevel(
                *(ufunc.reduceat(values, group_starts) for ufunc, values in reductions)
            )
        )
    return levels


def find_similar_pairs(
    left: list[TreeLevel], right: list[TreeLevel], threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of left and right sets with Jaccard similarity >= ``threshold_pct``.

    A node pair and its subtrees are pruned if the upper bound on their overlap is too low even for
    their smallest sets. At the leaves, this bound is the exact overlap. A self-join yields each
    pair of distinct sets once.
    """
    root = np.zeros(1, np.int64)
    batch_size = max(1, _STEP_WORDS // max(1, left[0].bitmaps.shape[1]))
    stack = [(len(left) - 1, len(right) - 1, root, root)]
    while stack:
        left_height, right_height, left_idx, right_idx = stack.pop()
        left_level = left[left_height]
        right_level = right[right_height]
        shared_bits = np.bitwise_count(
            left_level.bitmaps[left_idx] & right_level.bitmaps[right_idx]
        ).sum(1, dtype=np.int64)
        max_overlap = np.minimum(
            shared_bits,
            np.minimum(
                left_level.max_sizes[left_idx], right_level.max_sizes[right_idx]
            ),
        )
        min_union = (
            left_level.min_sizes[left_idx]
            + right_level.min_sizes[right_idx]
            - max_overlap
        )
        is_candidate = 100 * max_overlap >= threshold_pct * min_union
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
        if left_height == right_height == 0:
            yield (
                (left_idx[left_idx < right_idx], right_idx[left_idx < right_idx])
                if left is right
                else (left_idx, right_idx)
            )
            continue
        if left_height:
            left_height -= 1
            left_idx, right_idx = _expand_children(
                left_idx, right_idx, left[left_height]
            )
        if right_height:
            right_height -= 1
            right_idx, left_idx = _expand_children(
                right_idx, left_idx, right[right_height]
            )
        if left is right:
            left_idx, right_idx = (
                left_idx[left_idx <= right_idx],
                right_idx[left_idx <= right_idx],
            )
        for i in range(0, len(left_idx), batch_size):
            stack.append(
                (
                    left_height,
                    right_height,
                    left_idx[i : i + batch_size],
                    right_idx[i : i + batch_size],
                )
            )


def _expand_children(
    nodes: np.ndarray, paired_nodes: np.ndarray, child_level: TreeLevel
) -> tuple[np.ndarray, ...]:
    children = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
    in_bounds = children < len(child_level.bitmaps)
    return children[in_bounds], np.repeat(paired_nodes, _FAN_OUT)[in_bounds]
