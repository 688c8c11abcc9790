"""Simple tree matching (Yang, 1991): the maximum top-down, order-preserving mapping of two trees.

Matching operates on shapes. A shape is a label and a tuple of child shapes. Runs of paragraphs,
list items and the like are deduplicated by shape, since their length reflects content, not layout.
"""

from __future__ import annotations

import functools
import itertools
import json
import math
from collections.abc import Iterator

import numpy as np

from farelane.llm.dom import REPEATING_TAGS, Node, get_tag

Shape = tuple[str, tuple]
# The path from the root to a node, as the child index at each level.
Path = tuple[int, ...]


def compute_shape(node: Node, child_indices: dict[Node, int]) -> Shape:
    """Return a tree's shape, storing each node's index in its parent shape in ``child_indices``."""
    children: list[Shape] = []
    run_indices: dict[Shape, int] = {}
    for child in node.children:
        shape = compute_shape(child, child_indices)
        if get_tag(child.label) not in REPEATING_TAGS:
            run_indices = {}
        if shape not in run_indices:
            run_indices[shape] = len(children)
            children.append(shape)
        child_indices[child] = run_indices[shape]
    return node.label, tuple(children)


@functools.lru_cache(maxsize=256)
def template_text(shape: Shape) -> str:
    """Serialize a shape to JSON."""
    return json.dumps(shape, separators=(",", ":"))


@functools.lru_cache(maxsize=256)
def template_shape(text: str) -> Shape:
    """Deserialize a shape from the JSON produced by ``template_text``."""

    def to_shape(parsed: list) -> Shape:
        return parsed[0], tuple(map(to_shape, parsed[1]))

    return to_shape(json.loads(text))


def _iter_alignment_rows(
    left: tuple, right: tuple, dp_row: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield, per prefix of ``left``, a DP row of maximum match sizes with each prefix of ``right``.

    The first row is ``dp_row``, which defaults to the row for the empty prefix.
    """
    shape_ids: dict[Shape, int] = {}
    columns = np.array(
        [shape_ids.setdefault(shape, len(shape_ids)) for shape in right], np.int64
    )
    dp_row = np.zeros(len(right) + 1, np.int64) if dp_row is None else dp_row
    yield dp_row
    for shape in left:
        sizes = np.array([_match_size(shape, other) for other in shape_ids], np.int64)[
            columns
        ]
        dp_row = np.maximum.accumulate(
            np.maximum(dp_row, np.append(0, dp_row[:-1] + sizes))
        )
        yield dp_row


def _common_prefix_length(left: tuple, right: tuple) -> int:
    """Count the equal leading shapes. Pairing these is always optimal."""
    return sum(itertools.takewhile(bool, (a == b for a, b in zip(left, right))))


@functools.lru_cache(maxsize=4096)
def _match_size(first: Shape, second: Shape) -> int:
    if first[0] != second[0]:
        return 0
    prefix_len = _common_prefix_length(first[1], second[1])
    left = first[1][prefix_len:]
    right = second[1][prefix_len:]
    suffix_score = (
        max(dp_row[-1] for dp_row in _iter_alignment_rows(left, right))
        if left and right
        else 0
    )
    return (
        1
        + sum(_match_size(child, child) for child in first[1][:prefix_len])
        + int(suffix_score)
    )


def _align_children(left: tuple, right: tuple) -> Iterator[tuple[int, int]]:
    prefix_len = _common_prefix_length(left, right)
    yield from zip(range(prefix_len), range(prefix_len))
    left = left[prefix_len:]
    right = right[prefix_len:]
    if not left or not right:
        return
    # A full DP table for long lists would exhaust memory, so recompute rows from checkpoints.
    stride, column = math.isqrt(len(left)), len(right)
    checkpoints = list(
        itertools.islice(_iter_alignment_rows(left, right), 0, None, stride)
    )
    for start in reversed(range(0, len(left), stride)):
        dp = list(
            _iter_alignment_rows(
                left[start : start + stride], right, checkpoints[start // stride]
            )
        )
        row = len(dp) - 1
        while row and column:
            if dp[row][column] == dp[row - 1][column]:
                row -= 1
            elif dp[row][column] == dp[row][column - 1]:
                column -= 1
            else:
                row, column = row - 1, column - 1
                yield prefix_len + start + row, prefix_len + column


def _match_trees(first: Shape, second: Shape) -> list[tuple[Path, Path]]:
    if first[0] != second[0]:
        return []
    pairs: list[tuple[Path, Path]] = [((), ())]
    for row, column in _align_children(first[1], second[1]):
        child_pairs = _match_trees(first[1][row], second[1][column])
        pairs += [((row, *left), (column, *right)) for left, right in child_pairs]
    return pairs


@functools.lru_cache(maxsize=256)
def match_shapes(page: Shape, template: Shape) -> dict[Path, Path]:
    """Map the path of each matched node in ``page`` to its path in ``template``."""
    return dict(_match_trees(page, template))


def assign_slots(root: Node, template: Shape) -> dict[Node, str]:
    """Assign each page node a slot name from its path in the template, such as "/2/0/".

    An unmatched node's label is appended to its parent's slot name, so a slot name is always
    prefixed by those of its ancestors.
    """
    child_indices: dict[Node, int] = {}
    matches = match_shapes(compute_shape(root, child_indices), template)
    slots, stack = {root: "/"}, [(root, ())]
    while stack:
        node, path = stack.pop()
        for child in node.children:
            child_path = (*path, child_indices[child])
            segment = (
                matches[child_path][-1]
                if child_path in matches
                else child.label.replace("/", "")
            )
            slots[child] = f"{slots[node]}{segment}/"
            stack.append((child, child_path))
    return slots
