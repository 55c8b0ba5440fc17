"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is predicted as eight binary decisions. Each decision has a tree of contexts: the previous
byte, the previous two, and so on. A node holds the Krichevsky-Trofimov (KT) estimate for its bit
and averages it with the product of its children, which mixes all context lengths at once.

The KT estimate depends only on counts, not on symbol order, so the weighted tree for a corpus can
be computed from its n-gram counts, where an n-gram is a byte plus its context. The subtrees under
each two-byte context are independent and are weighted in separate tasks. Only the top levels above
them, at most 257 x 255 nodes, are broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import shiftright

from reelmart.llm.arrays import (
    TextItems,
    get_utf8_buffers,
    sizes_to_offsets,
    rebatch_by_key,
)
from reelmart.llm.item_models import ItemModel, count_items
from reelmart.session import materialize

DEFAULT_DEPTH = 4
# Neither byte occurs in UTF-8. END_BYTE terminates each text; START_BYTE pads its initial context.
END_BYTE, START_BYTE = 0xFE, 0xFF

_SUBTREE_DEPTH = 2
_MAX_DEPTH = 6


class _TreeLevel(NamedTuple):
    """The sorted nodes at one tree depth.

    A node key encodes the context, followed by a sentinel 1 bit and the byte's preceding bits.
    ``log_weighted`` is the log probability of all bits observed at a node, and ``own_share`` is the
    posterior weight of the node's KT estimate relative to its children.
    """

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray
    own_share: np.ndarray | None = None


def fit_context_tree(
    docs: DataFrame, is_training: Column, depth: int = DEFAULT_DEPTH
) -> ItemModel:
    """Fit a context tree on the training texts and score every n-gram in ``docs``.

    The 256 byte probabilities sum to one in every context, including unseen ones. A task holds one
    subtree at a time, which has at most ``256 ** (depth - 1)`` n-grams regardless of corpus size.
    """
    if not _SUBTREE_DEPTH <= depth <= _MAX_DEPTH:
        raise ValueError(f"depth must lie between {_SUBTREE_DEPTH} and {_MAX_DEPTH}")
    split_fn = partial(grams_of, depth=depth)
    counts_df = count_items(docs, is_training, split_fn, "bigint")
    subtree_key = shiftright("item", 8 * (depth - _SUBTREE_DEPTH)) % 256**_SUBTREE_DEPTH
    ngrams_df = (
        counts_df.withColumn("tree", subtree_key)
        .repartition("tree")
        .sortWithinPartitions("tree")
    )

    def compute_root_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for subtrees in rebatch_by_key(batches, "tree"):
            for bit in range(8):
                roots, *_ = _weight_subtrees(subtrees, depth, bit)
                columns = [
                    _get_parent_nodes(roots.nodes),
                    roots.zeros,
                    roots.ones,
                    roots.log_weighted,
                ]
                yield pa.record_batch(columns, names=["node", "zeros", "ones", "below"])

    roots_df = ngrams_df.mapInArrow(
        compute_root_stats, "node bigint, zeros double, ones double, below double"
    )
    node_totals = roots_df.groupBy("node").sum("zeros", "ones", "below").toArrow()
    order1_level, _ = _build_weighted_level(
        *(column.to_numpy() for column in node_totals.columns)
    )
    order0_level, _ = _build_parent_level(order1_level)
    top_levels_bc = docs.sparkSession.sparkContext.broadcast(
        [(*order1_level,), (*order0_level,)]
    )

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtrees in rebatch_by_key(batches, "tree"):
            log10p = np.zeros(len(subtrees))
            for bit in range(8):
                level, node_idx, is_one, probability = _weight_subtrees(
                    subtrees, depth, bit
                )
                for parent in map(_TreeLevel._make, top_levels_bc.value):
                    node_idx = np.searchsorted(
                        parent.nodes, _get_parent_nodes(level.nodes)
                    )[node_idx]
                    level = parent
                    probability = _mix_probabilities(
                        parent, node_idx, is_one, probability
                    )
                log10p += np.log10(probability)
            yield from subtrees.drop_columns("tree").append_column(
                "log10p", [log10p]
            ).to_batches()

    scores_df = ngrams_df.mapInArrow(
        predict, "item bigint, uses bigint, count bigint, log10p double"
    )
    return ItemModel(split_fn, materialize(scores_df))


def grams_of(texts: pa.Array, depth: int) -> TextItems:
    """Encode each byte and end-of-text marker, after its context, as a little-endian integer."""
    data, offsets = get_utf8_buffers(texts)
    sizes = np.diff(offsets) + 1
    padded = np.pad(np.insert(data, offsets[1:], END_BYTE), (depth, 7))
    ngrams = np.ndarray(sizes.sum(), "<i8", padded, strides=1) & 256 ** (depth + 1) - 1
    starts = sizes_to_offsets(sizes)[:-1]
    for position in range(depth):
        ngrams[starts[sizes > position] + position] |= int.from_bytes(
            [START_BYTE] * (depth - position)
        )
    return TextItems(pa.array(ngrams), np.repeat(np.arange(len(sizes)), sizes))


def _weight_subtrees(
    subtrees: pa.Table, depth: int, bit: int
) -> tuple[_TreeLevel, np.ndarray, np.ndarray, np.ndarray]:
    """Weight complete subtrees bottom-up for one of the eight bit positions.

    Returns the root level and, for each n-gram, its root index, bit value and bit probability.
    """
    symbols, contexts = np.divmod(subtrees["item"].to_numpy(), 256**depth)
    counts = subtrees["count"].to_numpy()
    is_one = symbols >> 7 - bit & 1 == 1
    leaves = contexts << 8 | (256 | symbols) >> 8 - bit
    level, node_idx = _build_weighted_level(
        leaves, counts * ~is_one, counts * is_one, None
    )
    probability = _mix_probabilities(level, node_idx, is_one, 0.0)
    for _ in range(depth - _SUBTREE_DEPTH):
        level, parent_idx = _build_parent_level(level)
        node_idx = parent_idx[node_idx]
        probability = _mix_probabilities(level, node_idx, is_one, probability)
    return level, node_idx, is_one, probability


def _get_parent_nodes(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent key by dropping the oldest byte of its context."""
    return nodes >> 16 << 8 | nodes & 255


def _build_parent_level(level: _TreeLevel) -> tuple[_TreeLevel, np.ndarray]:
    return _build_weighted_level(
        _get_parent_nodes(level.nodes), level.zeros, level.ones, level.log_weighted
    )


def _build_weighted_level(
    nodes: np.ndarray,
    zeros: np.ndarray,
    ones: np.ndarray,
    child_log_probs: np.ndarray | None,
) -> tuple[_TreeLevel, np.ndarray]:
    """Aggregate the inputs by node and compute each node's weighted probability.

    ``child_log_probs`` is None for leaves. Returns the level and each input row's index in it.
    """
    nodes, node_idx = np.unique(nodes, return_inverse=True)
    zeros = np.bincount(node_idx, zeros)
    ones = np.bincount(node_idx, ones)
    log_kt = (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
    )
    log_kt -= math.log(math.pi)
    if child_log_probs is None:
        return _TreeLevel(nodes, zeros, ones, log_kt, np.ones(len(nodes))), node_idx
    log_total = np.logaddexp(log_kt, np.bincount(node_idx, child_log_probs))
    return (
        _TreeLevel(
            nodes, zeros, ones, log_total - math.log(2), np.exp(log_kt - log_total)
        ),
        node_idx,
    )


def _mix_probabilities(
    level: _TreeLevel,
    node_idx: np.ndarray,
    is_one: np.ndarray,
    child_prob: np.ndarray | float,
) -> np.ndarray:
    """Mix each bit's KT estimate at its node with the prediction from longer contexts."""
    zeros = level.zeros[node_idx]
    ones = level.ones[node_idx]
    weight = level.own_share[node_idx]
    return (
        weight * (np.where(is_one, ones, zeros) + 0.5) / (zeros + ones + 1)
        + (1 - weight) * child_prob
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma using Stirling's series at ``x + 10``, which is accurate to ten decimals."""
    z = x + 10
    rising_factorial = math.prod(x + i for i in range(10))
    series = (1 / 12 - (1 / 360 - 1 / 1260 / z**2) / z**2) / z
    return (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - np.log(rising_factorial)
    )
