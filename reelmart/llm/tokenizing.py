"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tiktoken import Encoding
from tokenizers import Tokenizer

from reelmart.llm.arrays import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    iter_chunk_slices,
    concat_ranges,
    sanitized_text,
)

SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2

_DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")
_SAFE_SPLIT_PATTERN = re.compile(r"[ \n]\w")
# tiktoken can overflow or take quadratic time on longer chunks with no word boundary.
_MAX_CHUNK_CHARS = 2**15


def tokenize_into_pieces(
    docs_df: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id`` and split into pieces of up to ``capacity`` ids.

    Returns ``doc_id, piece, start, length, ids``. Only documents longer than ``capacity`` are
    split, and only their first piece may be partial. ``start`` is the piece's token offset within
    the document, and ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer_file`` is a
    ``tokenizers`` JSON file that is only needed on the driver. It defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Special token strings are encoded as ordinary text. A null or empty text yields only
    ``eos_token_id``. Each row is tokenized independently, even if its id is null or duplicated.
    Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER))
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = build_encoder(tokenizer_broadcast.value)
        eos = np.array([eos_token_id], np.uint32)
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                encoded = [
                    encode(text) for text in batch["text"][chunk_slice].to_pylist()
                ]
                token_ids = np.concatenate(
                    [part for text_ids in encoded for part in (text_ids, eos)]
                )
                doc_lengths = np.array([len(text_ids) + 1 for text_ids in encoded])
                yield _split_into_pieces(
                    batch["doc_id"][chunk_slice], token_ids, doc_lengths, capacity
                )

    limit_arrow_batch_size(docs_df.sparkSession)
    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), sanitized_text().alias("text")
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECE_SCHEMA)


def build_encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text to token ids from a tokenizer's JSON definition.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids several times faster.
    The two libraries support different Unicode versions, so text with recent or rare characters
    falls back to ``tokenizers``, as does every other tokenizer type.
    """

    @cache
    def load_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(
            load_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    ranks = _extract_merge_ranks(json.loads(tokenizer_json))
    if not ranks:
        return encode_fallback
    fast_encoder = Encoding(
        "bpe", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode_chunk(chunk: str) -> np.ndarray:
        is_short = len(chunk) <= _MAX_CHUNK_CHARS
        if is_short and all(
            map(_is_stable_unicode_char, set(_NON_LATIN_1_PATTERN.findall(chunk)))
        ):
            return fast_encoder.encode_to_numpy(chunk, disallowed_special=())
        return encode_fallback(chunk)

    return lambda text: np.concatenate(
        [encode_chunk(chunk) for chunk in _iter_text_chunks(text)]
    )


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks of a text, splitting only at guaranteed pre-tokenization boundaries."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + _MAX_CHUNK_CHARS // 2):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _is_stable_unicode_char(character: str) -> bool:
    """Return whether a character existed in Unicode 3.2 with its current major category."""
    old_category = unicodedata.ucd_3_2_0.category(character)
    return (
        old_category != "Cn" and old_category[0] == unicodedata.category(character)[0]
    )


def _extract_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to ids for plain byte-level BPE with ids in merge order, else return {}."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if not (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and all(token["special"] for token in config.get("added_tokens", ()))
        and "merges" in model
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
    ):
        return {}
    vocabulary = model["vocab"]
    base_tokens = sorted(
        (token for token in vocabulary if len(token) == 1), key=vocabulary.get
    )
    tokens = base_tokens + [
        "".join(merge).replace(" ", "") for merge in model["merges"]
    ]
    if len(base_tokens) != 256 or list(map(vocabulary.get, tokens)) != list(
        range(len(tokens))
    ):
        return {}
    # The vocabulary stores printable bytes as is and maps the rest to code points from 256 up.
    non_printable = [byte for byte in range(256) if chr(byte) not in vocabulary]
    byte_decoder = dict(enumerate(non_printable, 256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = map(
        pa.py_buffer,
        (4 * sizes_to_offsets(lengths), token_ids.astype("<u4", copy=False)),
    )
    packed_ids = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, *buffers])
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": packed_ids.cast(pa.binary()),
        }
    )
