"""Mix sources to target weights using Poisson resampling.

Each source gets the sampling rate needed to reach its share of the mixture. A document's copy count
is Poisson distributed with that mean, drawn by inverse transform sampling on the document's hash.
Documents are sampled independently, so task retries produce the same result.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from reelmart.llm.arrays import sanitized_text
from reelmart.llm.documents import row_identity_key
from reelmart.operators.joins import lookup_join
from reelmart.session import materialize

_UNIFORM_BITS = 53
# The tail mass beyond this many standard deviations is below the resolution of the uniform draw.
_CDF_STDDEVS = 10
_COPIES_PER_RUN = 32
_CDF_TYPE = "struct<least: bigint, steps: array<double>>"


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, target ``share`` and sampling ``rate`` of each ``source``.

    A document's size is its character count plus one for the end-of-text marker, and the mixture is
    ``epochs`` times the corpus size. Shares are proportional to ``weights``: unlisted sources get
    zero weight, and sources without documents are ignored. Without ``weights``, shares are
    proportional to ``size ** (1 / temperature)``, which upsamples small sources. A null source is
    treated like any other.
    """
    numeric_args = (epochs, temperature, *(weights or {}).values())
    if temperature == 0 or not all(0 <= value < math.inf for value in numeric_args):
        raise ValueError(
            "weights and epochs must be finite and not negative, temperature positive"
        )
    sizes_df = materialize(
        docs.groupBy("source").agg(F.sum(length(sanitized_text()) + 1).alias("size"))
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _get_source_weight(weights)
    )
    total_size, total_weight = sizes_df.agg(F.sum("size"), F.sum(weight)).first()
    if total_size and not total_weight:
        raise ValueError("no source that has documents has a weight")
    share = weight / lit(total_weight)
    # Round so that the rate does not depend on floating-point summation order.
    rate = F.round(share * epochs * lit(total_size) / col("size"), 12)
    return sizes_df.select("source", "size", share.alias("share"), rate.alias("rate"))


def resample_documents(
    docs: DataFrame, rates: DataFrame, seed: int = 0, numbered: bool = True
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle globally.

    ``rates`` must have one row per ``source`` with its mean ``rate``; missing sources are dropped.
    If ``numbered`` is set, a zero-based ``copy`` index and the ``shuffle_key`` used for sorting are
    added, overwriting existing columns with those names. The result depends on ``seed``, ``doc_id``
    and ``text`` (both columns may be null), but not on partitioning. Duplicate rows each get the
    same copies.
    """
    # A struct makes the join key null-safe. Spark broadcasts the materialized table if it is small.
    source_key = struct("source").alias("source")
    cdf = arrow_udf(_compute_poisson_cdfs, _CDF_TYPE)(col("rate").cast("double"))
    cdfs_df = materialize(
        rates.filter(col("rate") > 0).select(source_key, "rate", cdf.alias("cdf"))
    )
    row_hash = xxhash64(row_identity_key(), lit(seed)).alias("draw")
    hashed_df = docs.select(source_key, row_hash, struct("*").alias("row"))

    uniform = shiftrightunsigned("draw", 64 - _UNIFORM_BITS) / 2.0**_UNIFORM_BITS
    num_copies = col("cdf.least") + size(
        F.filter("cdf.steps", lambda cum_prob: cum_prob <= uniform)
    )

    def explode_copy_runs(source_cdfs_df: DataFrame) -> DataFrame:
        counts_df = lookup_join(hashed_df, source_cdfs_df, ["source"]).select(
            "row", "draw", num_copies.alias("count")
        )
        run_starts = sequence(lit(0), col("count") - 1, lit(_COPIES_PER_RUN))
        return counts_df.withColumn(
            "first", explode(when(col("count") > 0, run_starts))
        )

    # Repartition heavily upsampled sources to avoid skew. Otherwise the few tasks that read a small
    # source would write all of its copies.
    is_high_rate = col("rate") > _COPIES_PER_RUN
    runs_df = explode_copy_runs(cdfs_df.filter(~is_high_rate))
    if not cdfs_df.filter(is_high_rate).isEmpty():
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        runs_df = runs_df.union(
            explode_copy_runs(cdfs_df.filter(is_high_rate)).repartition(
                num_partitions, "draw", "first"
            )
        )

    last_copy = least(col("first") + _COPIES_PER_RUN, "count") - 1
    copies_df = runs_df.select(
        "row", "draw", explode(sequence("first", last_copy)).alias("copy")
    )
    keyed_df = copies_df.select(
        "row", "copy", xxhash64("draw", "copy").alias("shuffle_key")
    )
    row = col("row")
    for name in ("copy", "shuffle_key") if numbered else ():
        row = row.withField(name, col(name))
    return keyed_df.orderBy("shuffle_key").select(row.alias("row")).select("row.*")


def _get_source_weight(weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_weights)), lit(list(named_weights.values()))
    )
    source_weight = try_element_at(
        weight_map.cast("map<string, double>"), col("source").cast("string")
    )
    return when(isnull("source"), weights.get(None, 0.0)).otherwise(
        zeroifnull(source_weight)
    )


def _compute_poisson_cdfs(rates: pa.Array) -> pa.Array:
    """Compute the Poisson CDF for each rate, truncated to the range of counts that can be drawn.

    Probabilities are accumulated in log space because exp(-rate) underflows for high rates.
    """
    cdfs = []
    for rate in rates.to_pylist():
        margin = _CDF_STDDEVS * (math.sqrt(rate) + 1)
        min_count = max(0, math.floor(rate - margin))
        pmf_ratios = rate / np.arange(min_count + 1, math.ceil(rate + margin) + 1)
        log_masses = np.concatenate([[0], np.cumsum(np.log(pmf_ratios))])
        cum_masses = np.cumsum(np.exp(log_masses - log_masses.max()))
        cdfs.append({"least": min_count, "steps": cum_masses / cum_masses[-1]})
    return pa.array(
        cdfs, pa.struct({"least": pa.int64(), "steps": pa.list_(pa.float64())})
    )
