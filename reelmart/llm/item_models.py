"""Count corpus items, such as words or byte n-grams, and sum their scores per text.

Item tables grow with the corpus, so they stay distributed. During scoring, only items above a fixed
relative frequency are broadcast, which bounds the broadcast size and keeps hot keys out of the
shuffle. The remaining rare items are joined, so the sums are exact.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from reelmart.llm.arrays import (
    TextItems,
    limit_arrow_batch_size,
    sizes_to_offsets,
    apply_text_udf,
    iter_chunk_slices,
    sanitized_text,
)
from reelmart.session import materialize

MAX_COMMON_ITEMS = 2**22

_MAX_COMMON_ITEM_LENGTH = 32
_COUNT_BUFFER_BYTES = 2**24


class ItemModel(NamedTuple):
    """A ``split`` function that tokenizes texts, and a ``table`` of ``item, uses, count, log10p``."""

    split: Callable[[pa.Array], TextItems]
    table: DataFrame


def count_items(
    docs: DataFrame,
    is_training: Column,
    split_fn: Callable[[pa.Array], TextItems],
    item_type: str,
) -> DataFrame:
    """Count each distinct ``item`` in all texts (``uses``) and in training texts (``count``)."""

    def merge_counts(count_tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(count_tables).group_by("item", use_threads=False)
        totals = grouped.aggregate([("uses", "sum"), ("count", "sum")])
        return totals.rename_columns({"uses_sum": "uses", "count_sum": "count"})

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["text"])
        ):
            items = split_fn(chunk["text"])
            encoded = pc.dictionary_encode(items.values)
            training_mask = chunk["is_training"].to_numpy(zero_copy_only=False)[
                items.owners
            ]
            bin_idx = 2 * encoded.indices.to_numpy() + training_mask
            counts = np.bincount(
                bin_idx, minlength=2 * len(encoded.dictionary)
            ).reshape(-1, 2)
            columns = {
                "item": encoded.dictionary,
                "uses": counts.sum(axis=1),
                "count": counts[:, 1],
            }
            buffer.append(pa.table(columns))
            if sum(table.nbytes for table in buffer) > _COUNT_BUFFER_BYTES:
                yield from merge_counts(buffer).to_batches()
                buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(sanitized_text(), is_training.eqNullSafe(True)).toDF(
        "text", "is_training"
    )
    partial_counts_df = texts_df.mapInArrow(
        count_partition, f"item {item_type}, uses bigint, count bigint"
    )
    agg_exprs = (F.sum(name).alias(name) for name in ("uses", "count"))
    return materialize(partial_counts_df.groupBy("item").agg(*agg_exprs))


def sum_scores(
    docs: DataFrame,
    passthrough_col: Column,
    max_common_items: int = MAX_COMMON_ITEMS,
    **models: ItemModel,
) -> DataFrame:
    """Score each row, returning one ``items, known, log10p`` struct column per model.

    The fields are the number of items in the text, the number of those seen in training, and the
    sum of their log probabilities. ``passthrough_col`` is returned as the ``kept`` column. The
    models must have been built from the same documents.
    """
    partial_scores_df = materialize(
        docs.select(
            monotonically_increasing_id().alias("row_number"),
            passthrough_col.alias("kept"),
            *(
                _sum_common_item_scores(model, max_common_items).alias(name)
                for name, model in models.items()
            ),
        )
    )
    scored_df = partial_scores_df.withColumns(
        {name: col(name).dropFields("rare") for name in models}
    )
    for name, model in models.items():
        rare_items_df = partial_scores_df.select(
            "row_number", explode(col(name)["rare"]).alias("item")
        )
        rare_scores_df = (
            rare_items_df.join(model.table, "item")
            .groupBy("row_number")
            .agg(
                count_if(col("count") > 0).alias("known"),
                F.sum("log10p").alias("log10p"),
            )
        )
        total = col(name)
        for field in ("known", "log10p"):
            total = total.withField(field, col(name)[field] + zeroifnull(field))
        joined_df = scored_df.join(rare_scores_df, "row_number", "left")
        scored_df = joined_df.withColumn(name, total).drop("known", "log10p")
    return scored_df.drop("row_number")


def _sum_common_item_scores(model: ItemModel, max_common_items: int) -> Column:
    """Sum each text's common item scores by broadcast lookup, and collect the rest in ``rare``."""
    [total_uses] = model.table.agg(zeroifnull(F.sum("uses"))).first()
    is_short = octet_length(col("item").cast("string")) <= _MAX_COMMON_ITEM_LENGTH
    common_df = model.table.filter(
        (col("uses") > total_uses // max_common_items) & is_short
    )
    lookup_df = common_df.select("item", (col("count") > 0).alias("known"), "log10p")
    lookup_bc = common_df.sparkSession.sparkContext.broadcast(
        lookup_df.toArrow().combine_chunks()
    )
    split_fn = model.split

    def score_batch(texts: pa.Array) -> pa.Array:
        items, lookup = split_fn(texts), lookup_bc.value
        lookup_idx = (
            pc.index_in(items.values, lookup["item"]).fill_null(len(lookup)).to_numpy()
        )
        is_rare = lookup_idx == len(lookup)

        def sum_per_text(name: str) -> np.ndarray:
            return np.bincount(
                items.owners, np.append(lookup[name], 0.0)[lookup_idx], len(texts)
            )

        rare_offsets = sizes_to_offsets(
            np.bincount(items.owners[is_rare], minlength=len(texts))
        )
        fields = {
            "items": np.bincount(items.owners, minlength=len(texts)),
            "known": sum_per_text("known").astype(np.int64),
            "log10p": sum_per_text("log10p").astype(np.float64),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, items.values.filter(is_rare)
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    rare_type = f"array<{model.table.schema['item'].dataType.simpleString()}>"
    result_schema = f"items bigint, known bigint, log10p double, rare {rare_type}"
    return apply_text_udf(common_df.sparkSession, score_batch, result_schema)
