"""Language model likelihood scores for separating fluent prose from noise and boilerplate."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, struct, zeroifnull

from reelmart.llm.arrays import TextItems, split_words
from reelmart.llm.context_tree import DEFAULT_DEPTH, fit_context_tree
from reelmart.llm.item_models import (
    MAX_COMMON_ITEMS,
    ItemModel,
    count_items,
    sum_scores,
)
from reelmart.session import run_concurrently


def score_texts(
    docs_df: DataFrame,
    is_training: Column,
    depth: int = DEFAULT_DEPTH,
    most_common: int = MAX_COMMON_ITEMS,
) -> DataFrame:
    """Score each full ``text`` with two language models fitted on the ``is_training`` rows.

    Returns one row per input row, with its ``doc_id``, a ``held_out`` flag, and:

    - ``score``: the log10 probability of its bytes and end-of-text marker under context-tree
      weighting with ``depth`` bytes of context. ``bits_per_byte`` is the corresponding code length.
    - ``base_score``: the log10 probability of its ``n_tokens`` tokens under a unigram model with
      add-one smoothing. Tokens are the ASCII-lowercased words plus an end-of-text token.
      ``n_known`` counts those seen in training, and ``train_tokens`` is the training token total.

    Null text is treated as empty, leaving only the end-of-text marker. Rows with a null
    ``is_training`` are held out. Duplicate rows and rows with a null ID are all counted and
    returned. With no training rows, all bytes are equally likely. Other columns are ignored.
    ``most_common`` limits the broadcast size and does not affect the result.
    """
    is_training = is_training.eqNullSafe(True)
    tree_model, word_counts_df = run_concurrently(
        docs_df.sparkSession,
        lambda: fit_context_tree(docs_df, is_training, depth),
        lambda: count_items(docs_df, is_training, _tokenize_words, "string"),
    )
    total_tokens, vocab_size = word_counts_df.agg(
        zeroifnull(F.sum("count")), count_if(col("count") > 0)
    ).first()
    log10p = log10((col("count") + 1) / (total_tokens + vocab_size + 1))
    unigram_model = ItemModel(
        _tokenize_words, word_counts_df.withColumn("log10p", log10p)
    )

    passthrough = struct("doc_id", (~is_training).alias("held_out"))
    return sum_scores(
        docs_df, passthrough, most_common, words=unigram_model, tree=tree_model
    ).select(
        "kept.*",
        col("words.items").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(total_tokens).cast("bigint").alias("train_tokens"),
        col("words.log10p").alias("base_score"),
        col("tree.log10p").alias("score"),
        (col("tree.log10p") / -math.log10(2) / col("tree.items")).alias(
            "bits_per_byte"
        ),
    )


def _tokenize_words(texts: pa.Array) -> TextItems:
    """Split each text into lowercased words, appending an empty string as the end-of-text token."""
    words = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays(
        [words.values, pa.repeat("", len(texts)).cast(words.values.type)]
    )
    text_indices = pa.concat_arrays([pa.array(words.owners), pa.arange(0, len(texts))])
    order = pc.sort_indices(text_indices)
    return TextItems(tokens.take(order), text_indices.take(order).to_numpy())
