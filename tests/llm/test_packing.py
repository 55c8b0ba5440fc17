import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations, permutations
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmart.llm.jobs import pack_documents
from reelmart.llm.packing import (
    best_fit_decreasing,
    improve_by_swaps,
    assemble_sequences,
    pack_pieces,
)
from reelmart.llm.tokenizing import build_encoder, tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *((n, generate_text(n, 7 * n)) for n in range(80)),
    (99, generate_text(9, 20_000)),
    *EDGE_CASE_DOCUMENTS,
]
ROWS += [(500 + extra, " the" * (1022 + extra)) for extra in range(3)]


def read_tokenizer_definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def encode_with_reference_tokenizer(texts, filename="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(filename))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def check_sequence_lengths(packed_rows):
    """Assert that each sequence's pieces are contiguous and return the token count per sequence."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(name):
    rng = random.Random(3)
    fragments = [
        *" \n\t\r\x1c\x85  ᠎'.a7é²",
        "'s",
        "'LL",
        " the",
        "<|endoftext|>",
        "  ",
    ]
    texts = ["".join(rng.choices(fragments, k=size)) for size in [*range(300), 60_000]]
    characters = filter(str.isprintable, map(chr, range(0x100, 0x20000, 7)))
    texts += [f"a{c}'s 1{c}'s !{c}'s" for c in characters]
    texts += ["\U00010d50's", " " * 40_000 + "x", "z" * 40_000]
    encode = build_encoder(read_tokenizer_definition(name))
    assert [encode(text).tolist() for text in texts] == encode_with_reference_tokenizer(
        texts, name
    )


def test_only_first_piece_of_document_can_be_below_capacity(spark, tmp_path):
    expected = Counter()
    for (doc_id, _), token_ids in zip(
        ROWS, encode_with_reference_tokenizer([text or "" for _, text in ROWS])
    ):
        token_ids = np.array([*token_ids, 2], "<u4")
        end_offsets = range((len(token_ids) - 1) % 1024 + 1, len(token_ids) + 1, 1024)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(token_ids[start:end]),
            ] += 1
    make_documents_df(spark, ROWS).write.parquet(str(tmp_path / "documents.parquet"))
    packed_rows = pack_documents(spark, str(tmp_path)).collect()
    assert Counter(piece[:5] for piece in packed_rows) == expected
    assert max(check_sequence_lengths(packed_rows)) <= 1024


def test_assembled_sequences_contain_piece_token_ids(spark, like_a_cluster):
    pieces_df = tokenize_into_pieces(make_documents_df(spark, ROWS), capacity=256)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=256, shard_pieces=100
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_sequence_count_is_near_lower_bound_on_sample_data(spark, sample_dir):
    sequence_lengths = check_sequence_lengths(
        pack_documents(spark, sample_dir).collect()
    )
    assert len(sequence_lengths) <= 1.005 * sum(sequence_lengths) / 1024


def test_swaps_reduce_best_fit_bin_count():
    lengths = [4, 4, 3, 3, 3, 3]
    bins = best_fit_decreasing(lengths, 10)
    assert len(bins) == 3 and len(improve_by_swaps(bins, lengths, 10)) == 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=25), st.booleans())
def test_swap_search_converges_to_local_optimum(lengths, use_singleton_bins):
    initial_bins = (
        [[n] for n in range(len(lengths))]
        if use_singleton_bins
        else best_fit_decreasing(lengths, 60)
    )
    bins = improve_by_swaps(initial_bins, lengths, 60)
    assert sorted(sum(bins, [])) == list(range(len(lengths))) and len(bins) <= len(
        initial_bins
    )
    lengths_by_bin = [[lengths[i] for i in indices] for indices in bins]
    assert all(0 < sum(item_lengths) <= 60 for item_lengths in lengths_by_bin)
    for target, source in permutations(lengths_by_bin, 2):
        for num_in, num_out in ((1, 0), (1, 1), (2, 1), (1, 2)) * (
            sum(target) >= sum(source)
        ):
            incoming, outgoing = combinations(source, num_in), list(
                combinations(target, num_out)
            )
            assert not any(
                0 < sum(a) - sum(b) <= 60 - sum(target)
                for a in incoming
                for b in outgoing
            )


def test_identical_rows_are_distributed_across_shards(spark):
    packed_rows = pack_pieces(
        spark.range(3000).selectExpr("512 AS length"), shard_pieces=500
    ).collect()
    assert max(Counter(piece.sequence_id >> 32 for piece in packed_rows).values()) < 600
    assert len(check_sequence_lengths(packed_rows)) <= 1503


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert (
        pack_pieces(tokenize_into_pieces(make_documents_df(spark, []))).collect() == []
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(None,), (0,), (1025,), (5,)], "length bigint")
        )
