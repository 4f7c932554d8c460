"""Shared code for large-scale random forests and boosting: feature binning, split finding and array-based trees.

Trees use a binary heap layout: node 1 is the root, and node n routes a row to 2n + 1 if its bin in ``slot[n]``
exceeds ``cut[n]``, otherwise to 2n. A node without a split passes all its rows and its value to 2n.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from holdfast.models.blocks import Weights
from holdfast.operators.encoding import Encoder

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTE_VALUES = 256
NO_SPLIT = BYTE_VALUES - 1

# As in MLlib, bin edges are computed from a bounded sample. The histograms still count every row.
EDGE_SAMPLE_ROWS = 100_000

MAX_TASK_ROWS = 4_000_000
MAX_UNPACKED_BYTES = 32 << 20

# Up to this depth, a row bitmap per node is cheaper than looking up the split for each row.
BITMAP_LEVELS = 7


class Bins:
    """Bins for each slot of the model matrix, and their positions in a bit-packed row.

    A feature has either ``edges`` or a number of ``indicators``. Up to 255 indicators share one bit field.
    """

    def __init__(
        self, indicators: Sequence[int | None], edges: Sequence[Sequence[float]]
    ) -> None:
        self.edges = list(map(np.asarray, edges))
        self._fields = []
        self._slots = []
        used_bits, n_bins = [0], []
        for feature, size in enumerate(indicators):
            for first_code in (
                [None] if size is None else range(0, size, BYTE_VALUES - 1)
            ):
                max_level = (
                    len(edges[feature])
                    if size is None
                    else min(size - first_code, BYTE_VALUES - 1)
                )
                n_bits = max(1, max_level.bit_length())
                if min(used_bits) + n_bits > 8:
                    used_bits.append(0)
                byte = next(
                    byte for byte, used in enumerate(used_bits) if used + n_bits <= 8
                )
                levels = [None] if size is None else range(1, max_level + 1)
                self._fields.append(
                    (feature, first_code, max_level, byte, used_bits[byte])
                )
                self._slots += [
                    (byte, used_bits[byte], (1 << n_bits) - 1, level)
                    for level in levels
                ]
                n_bins += [max_level + 1] if size is None else [2] * max_level
                used_bits[byte] += n_bits
        self.n_bytes = len(used_bits)
        self.sizes = np.array(n_bins)

    def byte_of(self, slot: int) -> int:
        return self._slots[slot][0]

    def pack(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        """Bin and bit-pack a block's inputs into an array of shape ``(n_bytes, n_rows)``."""
        packed = np.zeros((self.n_bytes, len(inputs[0])), np.uint8)
        for feature, first_code, max_level, byte, shift in self._fields:
            if first_code is None:
                level = np.searchsorted(self.edges[feature], inputs[feature])
            else:
                level = inputs[feature].astype(np.int32) - (first_code - 1)
                level *= (level > 0) & (level <= max_level)
            packed[byte] |= level.astype(np.uint8) << shift
        return packed

    def unpack(self, packed: np.ndarray, slots: Sequence[int]) -> np.ndarray:
        """Unpack rows into an array of bin indices with shape ``(len(slots), n_rows)``."""
        matrix = np.empty((len(slots), packed.shape[1]), np.uint8)
        for slot_bins, slot in zip(matrix, slots, strict=True):
            byte, shift, mask, level = self._slots[slot]
            field = packed[byte] & (mask << shift)
            slot_bins[:] = (
                field // (1 << shift)
                if level is None
                else (field == level << shift).view(np.uint8)
            )
        return matrix

    def unpacked_parts(self, packed: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield row slices with their bins for all slots, chunked so that a wide matrix fits in memory."""
        chunk_size = max(1, MAX_UNPACKED_BYTES // len(self.sizes))
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, packed.shape[1], chunk_size)
        ):
            yield chunk, self.unpack(packed[:, chunk], range(len(self.sizes)))


def bin_edges(
    sample: np.ndarray, sample_weight: np.ndarray, max_bins: int
) -> np.ndarray:
    """Compute weighted quantile bin edges, placed at midpoints between adjacent distinct values."""
    values, inverse = np.unique(sample, return_inverse=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= max_bins:
        return midpoints
    edge_indices = []
    stride = sample_weight.sum() / max_bins
    for index, (cumsum, next_cumsum) in enumerate(
        pairwise(np.bincount(inverse, sample_weight).cumsum().tolist())
    ):
        if cumsum + next_cumsum > 2 * stride * (len(edge_indices) + 1):
            edge_indices.append(index)
    return midpoints[edge_indices]


def fit_bins(
    ordered_df: DataFrame,
    encoder: Encoder,
    n_rows: int,
    weights: Weights,
    max_bins: int,
    seed: int,
) -> Bins:
    sample_df = ordered_df.sample(min(1.0, EDGE_SAMPLE_ROWS / n_rows), seed=seed)
    label, *inputs = (
        encoder.with_inputs(sample_df)
        .select("label", *encoder.input_columns)
        .toArrow()
        .columns
    )
    sample_weight = np.take(weights, label.to_numpy())
    edges = [
        bin_edges(column.to_numpy(), sample_weight, max_bins) if size is None else []
        for column, size in zip(inputs, encoder.indicators, strict=True)
    ]
    return Bins(encoder.indicators, edges)


class BinnedSet(NamedTuple):
    """A training set's row blocks and fitted bins."""

    blocks: RDD
    bins: Bins
    n_rows: int


def build_packed_blocks(datasets: Sequence[BinnedSet], min_task_rows: int) -> RDD:
    """Pack all rows into ``(dataset_index, key, labels, packed)`` blocks, partitioned evenly across the cores.

    ``dataset_index`` is the position of the block's training set in ``datasets``.
    """
    sc = datasets[0].blocks.context
    n_rows = sum(dataset.n_rows for dataset in datasets)
    n_cores = sc.defaultParallelism
    n_tasks = min(
        math.ceil(n_rows / min_task_rows),
        n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS)),
    )

    def pack_block(
        dataset_index: int, bins: Bins, n_partitions: int, block: tuple
    ) -> tuple:
        (partition_id, block_index), labels, inputs = block
        key = block_index * n_partitions + partition_id
        return key + dataset_index, (dataset_index, key, labels, bins.pack(inputs))

    packed_rdds = [
        blocks.map(partial(pack_block, dataset_index, bins, blocks.getNumPartitions()))
        for dataset_index, (blocks, bins, _) in enumerate(datasets)
    ]
    return reduce(RDD.union, packed_rdds).partitionBy(n_tasks, int).values()


def feature_subset_size(strategy: str, n_slots: int) -> int:
    """Return the number of candidate slots per split for an MLlib ``featureSubsetStrategy`` value."""
    subset_sizes = {
        "all": n_slots,
        "sqrt": math.sqrt(n_slots),
        "log2": math.log2(n_slots),
        "onethird": n_slots / 3,
    }
    if strategy in subset_sizes:
        return max(1, math.ceil(subset_sizes[strategy]))
    return min(
        n_slots,
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * n_slots),
    )


def seeded_rng(seed: int, *spawn_key: int) -> np.random.Generator:
    """Create a deterministic random generator, so that a retried task draws the same sample."""
    return np.random.default_rng(
        np.random.SeedSequence(seed % (1 << 64), spawn_key=spawn_key)
    )


class TreeRouter:
    """Routes rows through ``(slot, cut)`` trees. Splits shared by their top levels are evaluated only once."""

    def __init__(self, trees: Sequence[tuple[np.ndarray, np.ndarray]]) -> None:
        # Order each level with all left children first, so that they reuse their parents' positions.
        levels = [np.ones(1, int)]
        while len(levels) < BITMAP_LEVELS:
            levels.append(np.concatenate([2 * levels[-1], 2 * levels[-1] + 1]))
        node_order = np.concatenate([[0], *levels])
        top_splits = [
            (slot.astype(np.int64) << 16 | cut)[node_order[: len(slot)]]
            for slot, cut in trees
        ]
        unique_splits = np.unique(np.concatenate(top_splits))
        self._splits = [divmod(split, 1 << 16) for split in unique_splits.tolist()]
        self._trees = trees
        self._tests = [
            np.searchsorted(unique_splits, tree_splits) for tree_splits in top_splits
        ]

    def over(self, matrix: np.ndarray) -> Callable[..., np.ndarray]:
        """Return a function that maps a tree index and rows of ``matrix`` (default: all) to the nodes they reach.

        Node indices are zero-based within the level below the last one in ``slot``.
        """
        goes_right = np.array(
            [np.packbits(matrix[slot] > cut) for slot, cut in self._splits]
        )
        bitmaps = np.empty((max(map(len, self._tests)), goes_right.shape[1]), np.uint8)
        return partial(self._descend, matrix, goes_right, bitmaps)

    def _descend(
        self,
        matrix: np.ndarray,
        goes_right: np.ndarray,
        bitmaps: np.ndarray,
        tree: int,
        rows: np.ndarray | None = None,
    ) -> np.ndarray:
        (slot, cut), split_indices, n_rows = (
            self._trees[tree],
            self._tests[tree],
            matrix.shape[1],
        )
        widths = [1 << level for level in range(len(slot).bit_length() - 1)]
        node = np.zeros(n_rows, np.uint8)
        bitmaps[0] = BYTE_VALUES - 1
        for width in widths[:BITMAP_LEVELS]:
            left = bitmaps[:width]
            right = bitmaps[width : 2 * width]
            goes_right.take(
                split_indices[width : 2 * width], axis=0, out=right, mode="wrap"
            )
            right &= left
            left ^= right
            node += node
            node += np.unpackbits(np.bitwise_or.reduce(right), count=n_rows)
        node = (node if rows is None else node.take(rows, mode="wrap")).astype(np.intp)
        for width in widths[BITMAP_LEVELS:]:
            rows = np.arange(n_rows) if rows is None else rows
            flat_indices = (slot[width : 2 * width].astype(np.intp) * n_rows).take(
                node, mode="wrap"
            )
            flat_indices += rows
            right = matrix.take(flat_indices, mode="wrap") > cut[width:].take(
                node, mode="wrap"
            )
            node += node
            node += right
        return node


class GrowingTree:
    """A regression tree grown level by level from per-bin histograms."""

    def __init__(self, bins: Bins, n_candidates: int, rng: np.random.Generator) -> None:
        self._sizes = bins.sizes
        self._n_offered = n_candidates
        self._random = rng
        self.slot = np.zeros(1, np.int32)
        self.cut = np.full(1, NO_SPLIT, np.uint8)
        self.gain = np.zeros(len(bins.sizes))
        # Per-node state for the deepest level.
        self.value = np.zeros(1)
        self.weight = np.zeros(1)
        self.is_open = np.ones(1, bool)

    def offer(self) -> np.ndarray:
        """Sample candidate split slots, sorted ascending, for each node on the deepest level."""
        n_slots = len(self._sizes)
        n_candidates = self._n_offered
        open_nodes = np.flatnonzero(self.is_open)
        candidates = np.full(
            (len(self.is_open), n_candidates), self._sizes.argmin(), np.int32
        )
        for chunk in np.array_split(
            open_nodes, 1 + 8 * len(open_nodes) * n_slots // MAX_UNPACKED_BYTES
        ):
            order = self._random.random((len(chunk), n_slots)).argpartition(
                n_candidates - 1
            )
            candidates[chunk] = np.sort(order[:, :n_candidates])
        return candidates

    def grow(
        self,
        slot: np.ndarray,
        cut: np.ndarray,
        gain: np.ndarray,
        weight: np.ndarray,
        total: np.ndarray,
    ) -> None:
        """Add one level to the tree from the output of ``best_splits``."""
        should_split = self.is_open & (gain > 0)
        if len(self.slot) == 1 and weight.any():
            self.value[0] = total.sum() / weight.sum()
        self.slot = np.concatenate([self.slot, slot])
        self.cut = np.concatenate(
            [self.cut, np.where(should_split, cut, NO_SPLIT).astype(np.uint8)]
        )
        self.gain += np.bincount(slot[should_split], gain[should_split], len(self.gain))
        self.is_open, self.weight = should_split.repeat(2), weight.ravel()
        self.value = np.divide(
            total.ravel(), self.weight, out=self.value.repeat(2), where=self.is_open
        )


def best_splits(
    hist: np.ndarray, scale: np.ndarray, slots: np.ndarray, n_bins: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each node's best ``slot, cut, gain`` by squared error reduction, and its children's ``weight, total``.

    ``hist`` has two rows of sums, with one column per bin of each node's candidate ``slots``. The ``scale`` matrix
    converts a pair of sums into a weight and a weighted total. Ties go to the first split.
    """
    widths = n_bins[slots].ravel()
    ends = widths.cumsum()
    starts = ends - widths
    prefix_sums = np.pad(hist.cumsum(axis=1), [(0, 0), (1, 0)])
    left = prefix_sums[:, 1:] - prefix_sums[:, starts].repeat(widths, axis=1)
    right = prefix_sums[:, ends].repeat(widths, axis=1) - prefix_sums[:, 1:]
    first_sum, second_sum = np.stack([left, right], axis=1)
    weight, total = (a * first_sum + b * second_sum for a, b in scale)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = total / weight
        gain = np.where(
            weight.all(axis=0),
            weight.prod(axis=0) / weight.sum(axis=0) * (mean[0] - mean[1]) ** 2,
            0,
        )
    node_starts = starts[:: slots.shape[1]]
    max_indices = np.flatnonzero(
        gain == np.maximum.reduceat(gain, node_starts).repeat(n_bins[slots].sum(axis=1))
    )
    best = max_indices[np.searchsorted(max_indices, node_starts)]
    slot_index = np.searchsorted(ends, best, side="right")
    return (
        slots.ravel()[slot_index],
        best - starts[slot_index],
        gain[best],
        weight[:, best].T,
        total[:, best].T,
    )


class Ensemble(NamedTuple):
    """Trees as ``(slot, cut, leaf values)`` whose predictions sum to the margin, with gain importances per slot."""

    bins: Bins
    trees: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]]
    shares: np.ndarray
    boosted: bool

    def margins(self, inputs: Sequence[np.ndarray]) -> np.ndarray:
        margin = np.zeros(len(inputs[0]))
        router = TreeRouter([(slot, cut) for slot, cut, _ in self.trees])
        for chunk, matrix in self.bins.unpacked_parts(self.bins.pack(inputs)):
            find_leaves = router.over(matrix)
            for tree_index, (*_, leaf_values) in enumerate(self.trees):
                margin[chunk] += leaf_values.take(find_leaves(tree_index), mode="wrap")
        return margin


def normalise_gain(gain: np.ndarray) -> np.ndarray:
    return gain / (gain.sum() or 1.0)
