"""Near-duplicate detection with SimHash and covering locality-sensitive hashing (Pagh, 2016).

Two fingerprints within the Hamming radius are equal under at least one mask of a covering family,
so grouping by masked fingerprint has no false negatives. Fingerprints are deduplicated first,
skewed buckets are split into tiles that are compared pairwise, and each task emits only its local
connected components rather than all matching pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reelmart.llm.arrays import (
    hash_strings,
    sizes_to_offsets,
    apply_text_udf,
    concat_ranges,
    rebatch_by_key,
    split_words,
)
from reelmart.llm.documents import row_identity_key
from reelmart.operators.components import connected_components
from reelmart.operators.joins import lookup_join
from reelmart.session import materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4

_HASH_SEED = 42
_TILE_ROWS = 1024
_LINKS_PER_TASK = 2**19
_MEMBERSHIP_SCHEMA = "node bigint, link bigint"
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def cluster_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row.

    Documents are linked if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest ID in the connected component. Text that is null or has no
    words gets fingerprint zero and is linked as usual. Duplicate rows are preserved. Rows with a
    null ID can link other rows but do not supply the component ID. Other columns are ignored.
    """
    members_df = _assign_components(docs_df, shingle_words, radius)
    component_ids_df = members_df.groupBy("component").agg(
        F.min("doc.doc_id").alias("component_id")
    )
    return lookup_join(members_df, component_ids_df, ["component"]).select(
        "doc.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per near-duplicate cluster, preserving the schema.

    A row with a null ID is kept only if its cluster has no non-null ID.
    """
    sort_key = struct(isnull("doc.doc_id"), "doc")
    clusters = _assign_components(docs_df, shingle_words, radius).groupBy("component")
    # A flat join key lets the join reuse the deduplication shuffle, so texts are shuffled only once.
    representatives_df = clusters.agg(
        F.min(sort_key)["doc"].cast("string").alias("doc")
    )
    keyed_df = docs_df.select(
        row_identity_key().cast("string").alias("doc"), struct("*").alias("row")
    )
    return (
        keyed_df.dropDuplicates(["doc"]).join(representatives_df, "doc").select("row.*")
    )


def fingerprints_of(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """Compute each text's signed 64-bit SimHash: the bits set in over half of its shingle hashes.

    Shingles are ASCII-lowercased word n-grams. A text shorter than n words is a single shingle.
    """
    words = split_words(pc.ascii_lower(texts))
    word_counts = np.bincount(words.owners, minlength=len(texts))
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    starts = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    sizes = np.repeat(widths, shingle_counts)
    shingle_tokens = words.values.take(concat_ranges(starts, sizes))
    shingles = pa.LargeListArray.from_arrays(sizes_to_offsets(sizes), shingle_tokens)
    hashes = hash_strings(
        pc.binary_join(shingles, pa.scalar(" ", texts.type)), _HASH_SEED
    ).astype("<u8")

    # Per-byte histograms take 8 passes, versus 64 for counting each bit separately.
    histogram_offsets = 256 * np.repeat(np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(
            histogram_offsets + byte_values, minlength=256 * len(texts)
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def build_covering_masks(radius: int) -> list[int]:
    """Build ``2 ** (radius + 1) - 1`` signed masks such that any ``radius`` bits are all 0 in one.

    Each bit is assigned a non-zero vector over GF(2) of dimension ``radius`` + 1, and each such
    vector defines a mask of the bits not orthogonal to it. Any ``radius`` vectors share an
    orthogonal vector. Vectors are assigned round-robin, so every mask keeps about half of the bits.
    """
    vectors = np.arange(1, 2 ** (radius + 1))
    mask_bits = np.bitwise_count(vectors[:, None] & np.resize(vectors, 64)) & 1
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def cluster_fingerprints(
    fingerprints_df: DataFrame,
    radius: int = HAMMING_RADIUS,
    tile_rows: int = _TILE_ROWS,
) -> DataFrame:
    """Return ``fingerprint, component`` for distinct fingerprints with a neighbor within ``radius``.

    Each task compares about twice ``tile_rows`` fingerprints at a time, regardless of bucket skew.
    """
    masks = explode(lit(build_covering_masks(radius)).cast("array<bigint>")).alias(
        "mask"
    )
    bucket = xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias(
        "bucket"
    )
    # Fix the partition count: AQE would size tasks by their input, before the masks are exploded.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned_df = fingerprints_df.repartition(
        num_partitions, xxhash64("fingerprint")
    )
    bucketed_df = repartitioned_df.select("fingerprint", masks).select(
        "fingerprint", bucket
    )
    tile_counts = bucketed_df.groupBy("bucket").agg(
        ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tiled_df = bucketed_df.join(
        materialize(tile_counts.filter(col("tiles") > 1)), "bucket", "left"
    )

    tile_counts = coalesce("tiles", lit(1))
    tile = pmod(xxhash64("fingerprint"), tile_counts)
    other_tile = (tile + col("step")) % tile_counts
    cell = xxhash64(
        "bucket", least(tile, other_tile), greatest(tile, other_tile)
    ).alias("cell")
    steps = explode(sequence(lit(1), greatest(tile_counts - 1, lit(1))))
    cells_df = tiled_df.withColumn("step", steps).select(cell, "fingerprint")

    def cluster_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "cell"):
            yield _find_local_components(
                batch["cell"].to_numpy(), batch["fingerprint"].to_numpy(), radius
            )

    sorted_df = cells_df.repartition("cell").sortWithinPartitions("cell")
    links = materialize(
        sorted_df.mapInArrow(cluster_partition, _MEMBERSHIP_SCHEMA).distinct()
    )
    # Contract bounded groups of links in memory first to save connected-components iterations.
    num_groups = max(1, -(-links.count() // _LINKS_PER_TASK))
    grouped_links = links.groupBy(pmod(xxhash64("node"), num_groups))
    memberships_df = materialize(
        grouped_links.applyInArrow(_contract_links, _MEMBERSHIP_SCHEMA).distinct()
    )
    return connected_components(memberships_df).withColumnRenamed("node", "fingerprint")


def _assign_components(
    docs_df: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return each row's ``doc`` key, ``fingerprint`` and ``component`` (a representative fingerprint)."""
    fingerprint_fn = partial(fingerprints_of, shingle_words=shingle_words)
    fingerprint = apply_text_udf(docs_df.sparkSession, fingerprint_fn, "bigint")
    fingerprints_df = materialize(
        docs_df.select(
            row_identity_key().alias("doc"), fingerprint.alias("fingerprint")
        )
    )
    components_df = cluster_fingerprints(
        fingerprints_df.select("fingerprint").distinct(), radius
    )
    members_df = lookup_join(fingerprints_df, components_df, ["fingerprint"], "left")
    return materialize(
        members_df.withColumn("component", coalesce("component", "fingerprint"))
    )


def _find_local_components(
    cells: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Map each ``node`` with a neighbor in its cell to its component's smallest node, ``link``."""
    is_same_cell = cells[1:] == cells[:-1]
    has_candidates = np.append(is_same_cell, False) | np.insert(is_same_cell, 0, False)
    cells = cells[has_candidates]
    bits = fingerprints[has_candidates].view(np.uint64)
    nodes, node_indices = np.unique(bits.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))

    rows = np.arange(len(cells))
    cell_ends = np.searchsorted(cells, cells, side="right")
    for offset in count(1):
        rows = rows[rows + offset < cell_ends[rows]]
        if not len(rows):
            break
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])
    is_linked = np.bincount(roots)[roots] > 1
    return pa.record_batch({"node": nodes[is_linked], "link": nodes[roots[is_linked]]})


def _contract_links(links: pa.Table) -> pa.Table:
    """Return every endpoint as ``node``, with the smallest node in its component as ``link``."""
    endpoints = np.concatenate([links["node"].to_numpy(), links["link"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    _union_sets(roots, *np.split(node_indices, 2))
    return pa.table({"node": nodes, "link": nodes[roots]})


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. ``roots`` is fully path-compressed on entry and exit."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
