"""Tests for bin packing bounds against exact optima, and for packed sequences against their source documents."""

import random
from collections import defaultdict
from zlib import crc32

import numpy as np
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from statloom.llm.bin_packing import best_fit_decreasing, lower_bound
from statloom.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    tokenise,
)
from statloom.llm.queries import packed_sequences
from statloom.llm.tokenizer import pack_token_ids
from tests.llm.support import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.llm.test_bpe import encode_with_reference
from tests.support import assert_same_rows


def compute_min_bins(
    lengths: list[int], capacity: int, bin_loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    placements = (
        bin_loads[:n] + (load + first,) + bin_loads[n + 1 :]
        for n, load in enumerate(bin_loads)
        if load + first <= capacity
    )
    return min(
        compute_min_bins(rest, capacity, next_loads)
        for next_loads in {*placements, (*bin_loads, first)}
    )


def validate_and_count_sequences(packed_rows, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


@given(
    st.integers(1, 30).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
@hypothesis_settings(max_examples=500, deadline=None)
def test_best_fit_matches_reference_and_lower_bound_is_valid(case):
    capacity, lengths = case
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        if feasible_loads := [load for load in bin_loads if load + length <= capacity]:
            bin_loads.remove(max(feasible_loads))
        bin_loads.append(max(feasible_loads, default=0) + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, int), capacity)
    assert sorted(filter(None, np.bincount(bin_ids, lengths))) == sorted(bin_loads)
    assert (
        sum(lengths) / capacity
        <= lower_bound(np.array(lengths, int), capacity)
        <= compute_min_bins(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([34] * 30), 100) == 15
    assert lower_bound(np.array([80] * 10 + [25] * 8), 100) == 12


def test_sample_document_packing_is_lossless_and_near_optimal(spark, sample_dir):
    packed_rows = packed_sequences(spark, sample_dir).collect()
    expected = []
    for doc_id, text in load_sample_texts(sample_dir).items():
        token_ids = [*encode_with_reference(text), 0]
        for piece_idx, start in enumerate(range(0, len(token_ids), 2048)):
            expected.append(
                (
                    doc_id,
                    piece_idx,
                    start,
                    len(piece := token_ids[start : start + 2048]),
                    crc32(pack_token_ids(piece)),
                )
            )
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= lower_bound(np.array([row.length for row in packed_rows]), 2048) + 1
    )


def test_exchanges_reduce_sequence_count(spark):
    rng = random.Random(0)
    pieces_df = spark.createDataFrame(
        [(rng.randint(15, 60),) for _ in range(6000)], "length int"
    )
    counts = [
        validate_and_count_sequences(
            pack_pieces(pieces_df, 100, 300, exchanges).collect(), 100
        )
        for exchanges in (0, 3)
    ]
    assert counts[1] < counts[0]


def test_packs_identical_rows_across_partitions_with_zero_optimality_gap(spark):
    packed_rows = pack_pieces(
        spark.range(3000).selectExpr("34 AS length"), 100, partition_size=500
    ).collect()
    assert len(packed_rows) == 3000 and {row.gap for row in packed_rows} == {0}
    assert validate_and_count_sequences(packed_rows, 100) <= 1503


def test_sequences_preserve_tokens_of_edge_case_rows(spark, cluster_like):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, generate_text(1, 9))] * 2,
        (4, "a " * 63),
        (5, generate_text(2, 20_000)),
    ]
    packed_df = pack_pieces(
        split_into_pieces(
            tokenise(
                with_conflicting_columns(
                    create_documents_df(spark, rows), "length", "offset"
                )
            ),
            64,
        ),
        64,
    )
    sequences = {
        row.sequence_id: row.tokens for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect(), key=lambda row: row.start)
    tokens_by_doc = defaultdict(bytes)
    for row in pieces:
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            4 * row.offset : 4 * (row.offset + row.length)
        ]
    assert tokens_by_doc == {
        doc_id: pack_token_ids([*encode_with_reference(text), 0])
        * (2 if doc_id == 3 else 1)
        for doc_id, text in rows
    }
    assert validate_and_count_sequences(pieces, 64) == len(sequences)
    assert [row.length for row in pieces if row.doc_id == 4] == [64]
    assert_columns_preserved(pieces)


def test_handles_invalid_lengths_and_empty_input(spark):
    unassigned_df = pack_pieces(
        spark.createDataFrame([(None,), (0,), (11,)], "length int"), 10
    )
    assert [row.sequence_id for row in unassigned_df.collect()] == [None] * 3
    assert (
        pack_pieces(
            split_into_pieces(tokenise(create_documents_df(spark, [])))
        ).collect()
        == []
    )
