"""Arrow and NumPy helpers that process texts and groups in chunks to bound task memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

_CHUNK_BYTES = 2**20
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class TextItems(NamedTuple):
    """Flattened items of several texts, in order. ``owners`` holds each item's text index."""

    values: pa.Array
    owners: np.ndarray


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about 1 MiB plus at most one text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    split_indices = np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1
    return (
        slice(start, stop) for start, stop in pairwise([0, *split_indices, len(texts)])
    )


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce("text", lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size at a few chunks, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, where Spark does not track them.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, str(4 * _CHUNK_BYTES))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, one chunk at a time."""
    limit_arrow_batch_size(spark)

    @arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return text_udf(sanitized_text())


def flatten_lists(lists: pa.ListArray) -> TextItems:
    """Flatten one list per text, recording the text index of each element."""
    sizes = pc.list_value_length(lists).to_numpy()
    return TextItems(lists.flatten(), np.repeat(np.arange(len(lists)), sizes))


def drop_empty_items(items: TextItems) -> TextItems:
    """Filter out empty strings."""
    is_non_empty = pc.binary_length(items.values).to_numpy() > 0
    return TextItems(items.values.filter(is_non_empty), items.owners[is_non_empty])


def split_words(texts: pa.Array) -> TextItems:
    """Split texts into words on ASCII whitespace."""
    return drop_empty_items(flatten_lists(pc.ascii_split_whitespace(texts)))


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's start offset, plus the end offset."""
    binary_array = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array, seed: int) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(seed)), np.uint64, len(encoded)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, plus the end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.Table]:
    """Regroup batches sorted by the integer ``key_col`` so that no group spans two tables.

    Unlike a grouped map, this yields many small groups at once. The caller must bound group size.
    """
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key_col].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (
            buffered and buffered[-1][key_col][-1].as_py() != keys[0]
        ):
            yield pa.Table.from_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -log_odds))
