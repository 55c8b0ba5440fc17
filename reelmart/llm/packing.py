"""Sequence packing for document pieces, using best-fit decreasing and swap-based local search.

Pieces are hash-partitioned into shards of bounded size, so each shard has the length distribution
of the corpus and packs nearly as tightly as the full dataset would. Each shard is first packed with
best-fit decreasing. Underfull bins then swap pieces to move tokens from emptier to fuller bins.
Every swap increases the sum of squared bin loads, so the search terminates. Emptied bins are dropped.
"""

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from reelmart.llm.tokenizing import SEQUENCE_TOKENS
from reelmart.session import materialize

PIECES_PER_SHARD = 2**15
# A sequence ID has the shard number in its high bits and the index within the shard in these low bits.
_SHARD_SHIFT = 32


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous 0-based ``offset``.

    Every row is packed, including duplicates. Raises ValueError if a length is null or not between
    1 and ``capacity``. Existing ``sequence_id`` and ``offset`` columns are replaced; other columns
    pass through. Each task packs the lengths of about ``shard_pieces`` rows at a time.
    """
    # Row IDs distinguish duplicate rows; materializing them keeps them stable across task retries.
    indexed_df = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("number"),
        "length",
        struct("*").alias("row"),
    )
    materialized_df = materialize(indexed_df)
    is_valid = col("length").between(1, capacity)
    total_count, valid_count = materialized_df.agg(
        count("*"), count_if(is_valid)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length between 1 and {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        lengths = shard["length"].to_pylist()
        first_id = shard["shard"][0].as_py() << _SHARD_SHIFT
        bins = improve_by_swaps(
            best_fit_decreasing(lengths, capacity), lengths, capacity
        )
        sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for sequence_id, members in enumerate(bins, first_id):
            offset = 0
            for member in members:
                sequence_ids[member], offsets[member] = sequence_id, offset
                offset += lengths[member]
        return pa.table(
            {"number": shard["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    shard_id = pmod(xxhash64("number"), max(1, -(-total_count // shard_pieces))).alias(
        "shard"
    )
    shards = materialized_df.select("number", "length", shard_id).groupBy("shard")
    assignments_df = shards.applyInArrow(
        pack_shard, "number bigint, sequence_id bigint, offset bigint"
    )
    return materialized_df.join(assignments_df, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``.

    The offsets mark the document boundaries that attention must not cross.
    """
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = aggregate("members.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Return bins of indexes into ``lengths``, placing items longest first in the tightest fit."""
    bins: list[list[int]] = []
    gaps: list[int] = []
    bins_by_gap = defaultdict(list)
    for member in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        gap_index = bisect_left(gaps, lengths[member])
        if gap_index == len(gaps):
            gap, best_bin = capacity, []
            bins.append(best_bin)
        else:
            gap = gaps[gap_index]
            best_bin = bins_by_gap[gaps[gap_index]].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        best_bin.append(member)
        if remaining := gap - lengths[member]:
            if not bins_by_gap[remaining]:
                insort(gaps, remaining)
            bins_by_gap[remaining].append(best_bin)
    return bins


def improve_by_swaps(
    bins: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Improve a packing with moves, one-for-one swaps and two-for-one swaps until none applies.

    Each pass visits the bins emptiest first and transfers tokens to bins that are at least as full.
    """
    full_bins = [
        members for members in bins if sum(lengths[m] for m in members) == capacity
    ]
    underfull = [
        _Bin(b, lengths, capacity)
        for b in bins
        if sum(lengths[m] for m in b) < capacity
    ]
    improved = True
    while improved:
        improved = False
        full_bins += [b.members for b in underfull if not b.gap]
        underfull = sorted(
            (b for b in underfull if 0 < b.gap < capacity), key=lambda b: b.gap
        )
        prefix_masks = [0, *accumulate((target.wants for target in underfull), or_)]
        gaps = [b.gap for b in underfull]
        for source in reversed(underfull):
            num_targets = bisect_right(gaps, source.gap)
            for target in (
                underfull[:num_targets]
                if source.offers & prefix_masks[num_targets]
                else ()
            ):
                while (
                    source.offers & target.wants
                    and target.gap <= source.gap
                    and target is not source
                ):
                    target.take_from(source)
                    improved = True
    return full_bins + [b.members for b in underfull]


class _Bin:
    """A bin that encodes its possible swaps as bitsets, so a single ``&`` checks a pair of bins.

    Bit n represents one piece of n tokens; bit ``capacity`` + n represents two pieces totaling n.
    """

    __slots__ = (
        "_capacity",
        "_lengths",
        "_ones",
        "_twos",
        "gap",
        "members",
        "offers",
        "wants",
    )

    def __init__(
        self, members: list[int], lengths: Sequence[int], capacity: int
    ) -> None:
        self._lengths, self._capacity = lengths, capacity
        self._hold(members)

    def take_from(self, source: "_Bin") -> None:
        """Apply the move or swap with ``source`` that adds the most tokens to this bin."""
        at_most_one = {0: (), **self._ones}
        _, incoming, outgoing = max(
            (in_size - out_size, incoming, outgoing)
            for in_options, out_options in (
                (source._ones, self._twos | at_most_one),
                (source._twos, at_most_one),
            )
            for in_size, incoming in in_options.items()
            for out_size, outgoing in out_options.items()
            if 0 < in_size - out_size <= self.gap
        )
        self._hold(
            [*(member for member in self.members if member not in outgoing), *incoming]
        )
        source._hold(
            [
                *(member for member in source.members if member not in incoming),
                *outgoing,
            ]
        )

    def _hold(self, members: list[int]) -> None:
        self.members, self.gap, self._ones, self._twos = members, self._capacity, {}, {}
        for member in members:
            length = self._lengths[member]
            self._twos |= {
                size + length: (*single, member) for size, single in self._ones.items()
            }
            self._ones[length] = (member,)
            self.gap -= length
        self.offers = sum(1 << size for size in self._ones)
        self.offers |= sum(1 << size for size in self._twos) << self._capacity
        # Swapping out n tokens is only an improvement if n + 1 to n + gap tokens are swapped in.
        gain_mask = single_mask = (1 << self.gap + 1) - 2
        for size in self._ones:
            single_mask |= gain_mask << size
        self.wants = single_mask | single_mask << self._capacity
        for size in self._twos:
            self.wants |= gain_mask << size
