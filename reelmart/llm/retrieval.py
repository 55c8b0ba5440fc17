"""Exact top-k maximum inner product search over large sets of integer vectors.

Candidates are partitioned by L2 norm into evenly sized shards. Every query first searches the shard
with the largest norms to get a lower bound on its k-th best score. It is then routed only to shards
whose norms are large enough to reach that bound, and shards with no queries are never shuffled.
Each block of queries and candidates is searched with ``norm_buckets``.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    lit,
    log1p,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    try_element_at,
    xxhash64,
)

from reelmart.llm.norm_buckets import NORM_TOLERANCE, NO_SCORE, find_top_k_products
from reelmart.operators.joins import lookup_join
from reelmart.operators.picking import top_n_per_key
from reelmart.session import materialize, run_concurrently

QUANTIZATION_SCALE = 64

# Maximum vector components per block (32 MB), and minimum rows to justify the overhead of a task.
_BLOCK_COMPONENTS = 2**22
_MIN_BLOCK_ROWS = 1024
# Norms stay below 2 ** 31 so that inner products fit in 64 bits. This allows about 2,150 bands.
_MAX_NORM = 2.0**31
_BAND_RATIO = 1.01


def quantize_embeddings(
    embeddings_df: DataFrame, scale: float = QUANTIZATION_SCALE
) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Rows with a null ID or vector, or a null or non-finite component, are dropped. So are vectors
    with a scaled norm of 2 ** 31 or more, whose inner products could overflow a bigint.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    valid_df = embeddings_df.filter(
        col("vec_id").isNotNull() & (_l2_norm(scaled) < _MAX_NORM)
    )
    vector = transform(scaled, lambda x: floor(x))
    return valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, count: int, block_rows: int | None = None
) -> DataFrame:
    """Return up to ``count`` top candidates per query as ``query_id, rank, vec_id, score``.

    Both inputs come from ``quantize_embeddings``. A candidate with the query's own ID is excluded,
    and ties are broken by the smaller ``vec_id``. Vectors with fewer dimensions are zero-padded.
    Duplicate IDs are deduplicated, keeping the lexicographically smallest vector. Other columns are
    ignored. Each task holds about ``block_rows`` queries and as many candidates. The default is the
    largest size that keeps all cores busy and fits in memory, since doubling it halves the shuffle.
    """
    queries_df, candidates_df = run_concurrently(
        queries.sparkSession,
        lambda: _with_norm(queries),
        lambda: _with_norm(candidates),
    )
    block_rows = block_rows or _choose_block_rows(candidates_df)
    sharded_df, band_bounds = _shard_by_norm(candidates_df, block_rows)
    initial_probes_df = queries_df.withColumns(
        {"floor": lit(int(NO_SCORE)), "shard": lit(0)}
    )
    initial_results_df = materialize(
        _search_shards(initial_probes_df, sharded_df, count, block_rows)
    )

    kth_best_df = _rank_results(initial_results_df, count).filter(col("rank") == count)
    thresholds_df = kth_best_df.select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    threshold = coalesce("floor", lit(int(NO_SCORE)))
    bounded_df = lookup_join(queries_df, thresholds_df, ["vec_id"], "left").withColumn(
        "floor", threshold
    )
    eligible_bands = F.filter(
        band_bounds, lambda band: band["top"] * col("length") >= col("floor")
    )
    last_shard = try_element_at(eligible_bands, lit(-1))["last_shard"]
    routed_df = materialize(bounded_df.withColumn("last_shard", last_shard)).filter(
        "last_shard > 0"
    )
    probes_df = routed_df.withColumn("shard", explode(sequence(lit(1), "last_shard")))
    return _rank_results(
        initial_results_df.union(
            _search_shards(probes_df, sharded_df, count, block_rows)
        ),
        count,
    )


def _l2_norm(vector: Column | str) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def _with_norm(vectors_df: DataFrame) -> DataFrame:
    deduplicated_df = vectors_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return materialize(deduplicated_df.withColumn("length", _l2_norm("vector")))


def _choose_block_rows(vectors_df: DataFrame) -> int:
    num_rows, dimensions = vectors_df.agg(F.count("*"), F.max(size("vector"))).first()
    rows_per_core = math.ceil(
        num_rows / vectors_df.sparkSession.sparkContext.defaultParallelism
    )
    return min(
        max(rows_per_core, _MIN_BLOCK_ROWS),
        math.ceil(_BLOCK_COMPONENTS / (dimensions or 1)),
    )


def _shard_by_norm(vectors_df: DataFrame, block_rows: int) -> tuple[DataFrame, Column]:
    """Return the vectors with a ``shard``, and each band's norm bound ``top`` and ``last_shard``.

    Bands are laid out contiguously in descending norm order. Vectors are positioned within a band
    by hash, so any number of vectors with equal norms can spread across shards without skew.
    """
    band = ceil(log1p("length") / math.log(_BAND_RATIO)).alias("band")
    band_sizes = sorted(vectors_df.groupBy(band).count().collect(), reverse=True) or [
        (0, 1)
    ]
    bands, counts = np.array(band_sizes).T
    end_offsets = np.cumsum(counts)

    def lookup_by_band(values: np.ndarray) -> Column:
        lookup_table = np.ones(bands[0] - bands[-1] + 1, np.int64)
        lookup_table[bands - bands[-1]] = values
        return lit(lookup_table)[(band - int(bands[-1])).cast("int")]

    position = lookup_by_band(end_offsets - counts) + pmod(
        xxhash64("vec_id"), lookup_by_band(counts)
    )
    max_norms = lit((_BAND_RATIO**bands - 1) * NORM_TOLERANCE).alias("top")
    last_shards = lit((end_offsets - 1) // block_rows).alias("last_shard")
    sharded_df = vectors_df.withColumn("shard", floor(position / block_rows))
    return sharded_df, arrays_zip(max_norms, last_shards)


def _search_shards(
    probes_df: DataFrame, sharded_df: DataFrame, count: int, block_rows: int
) -> DataFrame:
    """Return each query's top candidates from every ``shard`` that it probes."""

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_ids = queries["vec_id"].to_numpy()
        candidates = candidates.sort_by("vec_id")
        matrix = _to_padded_matrix(
            pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
        )
        query_matrix, candidate_matrix = np.split(matrix, [len(queries)])
        # Fetch one extra result, since one of them may be the query itself.
        query_idx, candidate_idx, scores = find_top_k_products(
            query_matrix, queries["floor"].to_numpy(), candidate_matrix, count + 1
        )
        candidate_ids = candidates["vec_id"].to_numpy()[candidate_idx]
        results = pa.table(
            {"query_id": query_ids[query_idx], "vec_id": candidate_ids, "score": scores}
        )
        return results.filter(query_ids[query_idx] != candidate_ids)

    probes_df = probes_df.withColumn("shard", col("shard").cast("bigint"))
    num_blocks = ceil(F.count("*") / block_rows).alias("blocks")
    block_counts_df = materialize(probes_df.groupBy("shard").agg(num_blocks))
    query_block = pmod(xxhash64("vec_id"), "blocks").alias("block")
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    queries_df = probes_df.join(block_counts_df, "shard").select(
        "shard", query_block, "vec_id", "vector", "floor"
    )
    candidates_df = sharded_df.join(block_counts_df, "shard").select(
        "shard", all_blocks, "vec_id", "vector"
    )
    cogrouped = queries_df.groupBy("shard", "block").cogroup(
        candidates_df.groupBy("shard", "block")
    )
    return cogrouped.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score bigint"
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    sizes = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _rank_results(results_df: DataFrame, count: int) -> DataFrame:
    top_k_df = top_n_per_key(
        results_df, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")
