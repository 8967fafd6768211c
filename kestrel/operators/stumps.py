"""Boosted decision stumps by row reweighting (SAMME), one pass over the rows per round.

Every task keeps its rows as cells of their feature values.  A row's weight
follows from the stumps so far, so no weights are stored between the rounds.
A pass sums the weights by label, feature and cell; from these few sums come
the next stump and its weighted error alike.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.boosting import Block, binned_blocks, bundled, cell_sums, first_cells, merge_depth

BINS = 64


class Stump(NamedTuple):
    """Predicts ``left`` up to a cell or threshold of a feature and ``right`` beyond; ``alpha`` is its say."""

    feature: int
    cut: int
    threshold: float
    left: int
    right: int
    alpha: float


def row_weights(block: Block, stumps: list[Stump]) -> np.ndarray:
    """The product of exp(alpha) over the stumps that a row's label contradicts."""
    positive, total = block.label > 0, np.zeros(len(block.label))
    for stump in stumps:
        said = (block.cells[:, stump.feature] > stump.cut) == (stump.right > stump.left) if stump.left != stump.right else stump.left > 0
        total += (said != positive) * stump.alpha
    return np.exp(total)


def _weight_sums(blocks: Iterator[Block], stumps: list[Stump], begins: np.ndarray) -> Iterator[np.ndarray]:
    """Weights of all rows and of those with label 1, by cell."""
    sums = np.zeros((2, int(begins[-1])))
    for block in blocks:
        weight = row_weights(block, stumps)
        every = np.arange(len(weight))
        sums += cell_sums(bundled(block.cells, begins), begins, every, np.zeros(len(weight), np.int64), 1, (weight, weight * block.label))[0]
    yield sums


def best_stump(sums: np.ndarray, edges: list[np.ndarray]) -> tuple[Stump, float]:
    """The stump of least Gini impurity and its weighted error; without a useful split it predicts one label."""
    begins = first_cells(edges)
    whole = sums[:, :begins[1]].sum(axis=1)
    running = np.concatenate([np.zeros((2, 1)), sums.cumsum(axis=1)], axis=1)
    left = running[:, 1:] - np.repeat(running[:, begins[:-1]], np.diff(begins), axis=1)
    right = whole[:, None] - left

    def purity(part: np.ndarray) -> np.ndarray:
        return (part[1] ** 2 + (part[0] - part[1]) ** 2) / np.maximum(part[0], 1e-300)

    gain = purity(left) + purity(right) - purity(whole[:, None])
    least = whole[0] * 1e-12
    gain[(left[0] <= least) | (right[0] <= least)] = 0
    cut = int((gain >= gain.max() * (1 - 1e-9)).argmax())  # equal but for rounding: the first
    if gain[cut] <= least:
        says = int(2 * whole[1] > whole[0])
        return Stump(0, 0, 0.0, says, says, 1.0), float(min(whole[1], whole[0] - whole[1]) / whole[0])
    feature = int(np.searchsorted(begins, cut, "right") - 1)
    sides = left[:, cut], right[:, cut]
    error = sum(min(ones, total - ones) for total, ones in sides) / whole[0]
    says = [int(2 * ones > total) for total, ones in sides]
    return Stump(feature, cut, float(edges[feature][cut - begins[feature]]), *says, 1.0), float(max(error, 0.0))


def boosted_stumps(rows: DataFrame, rounds: int, rate: float) -> list[Stump]:
    """Up to ``rounds`` stumps for ``row_id``, ``label`` (0 or 1) and ``prepared``; stops at zero or chance-level error."""
    state, edges, _ = binned_blocks(rows.select(
        F.lit(0).alias("fold"), "row_id", "label", F.lit(False).alias("held_out"), "prepared"), 0, BINS)
    begins, stumps = first_cells(edges[0]), []
    for _ in range(rounds):
        sums = state.mapPartitions(partial(_weight_sums, stumps=stumps, begins=begins)).treeReduce(np.add, merge_depth(state))
        stump, error = best_stump(sums, edges[0])
        if error <= 1e-12 or error >= 0.5:
            if error < 0.5 or not stumps:
                stumps.append(stump)
            break
        stumps.append(stump._replace(alpha=rate * math.log((1 - error) / error)))
    state.unpersist()
    return stumps
