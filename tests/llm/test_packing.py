import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from blackspot.llm import queries
from blackspot.llm.encoders import resolve_tokenizer_path
from blackspot.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_random_text,
    with_conflicting_columns,
    with_edge_case_rows,
)

VOCABULARY = "byte_bpe_50k.json"


def encode_texts(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(VOCABULARY))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def validate_sequence_lengths(pieces, capacity: int) -> dict[int, int]:
    """Assert that each sequence is contiguous from offset 0 and within capacity, and return lengths by sequence ID."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_each_placement_minimizes_sum_of_squares():
    rng = random.Random(4)
    capacity = 20
    level_counts = Counter()

    def compute_placement_cost(level: int, length: int) -> int:
        counts = level_counts.copy()
        counts.update({level: -1, level + length: 1})
        return sum(
            count**2
            for fill_level, count in counts.items()
            if 0 < fill_level < capacity
        )

    pieces = [Piece(i, 0, 0, np.zeros(rng.randint(1, 19))) for i in range(600)]
    for piece, _, offset in SumOfSquaresPacker(capacity, min_gap=capacity).pack(pieces):
        length = len(piece.ids)
        candidate_levels = [
            level
            for level in range(capacity - length + 1)
            if level == 0 or level_counts[level] > 0
        ]
        assert piece.start == 0 and offset == min(
            candidate_levels,
            key=lambda level: (compute_placement_cost(level, length), -level),
        )
        level_counts.update({offset: -1, offset + length: 1})


@pytest.mark.parametrize("min_gap", [1, 16, 128])
def test_documents_can_be_reconstructed_from_sequences(spark, min_gap):
    rows = with_edge_case_rows(
        [make_random_text(size, size) for size in (*range(150), 40_000)]
        + [" the" * 127, " the" * 255]
    )
    pieces_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)),
        resolve_tokenizer_path(VOCABULARY),
        128,
        0,
        min_gap,
    )
    pieces = pieces_df.collect()
    sequences = assemble_sequences(pieces_df, 128, pad_id=7).collect()
    sequence_lengths = validate_sequence_lengths(pieces, 128)
    assert {row.sequence_id: row.n_tokens for row in sequences} == sequence_lengths
    assert all(
        row.input_ids[row.n_tokens :] == [7] * (128 - row.n_tokens) for row in sequences
    )

    tokens_by_sequence = {row.sequence_id: row.input_ids for row in sequences}
    actual = Counter(
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start + i,
            tokens_by_sequence[piece.sequence_id][piece.offset + i],
        )
        for piece in pieces
        for i in range(piece.length)
    )
    encoded = zip(rows, encode_texts([text for _, text in rows]))
    assert actual == Counter(
        (row[0], len(ids), *token) for row, ids in encoded for token in enumerate(ids)
    )


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(size, make_random_text(size, size)) for size in range(100)]
    dfs = (
        documents(spark, ordered_rows).coalesce(1)
        for ordered_rows in (rows, rows[::-1])
    )
    assert_same_rows(
        *(pack_documents(df, resolve_tokenizer_path(VOCABULARY), 128) for df in dfs)
    )


def test_empty_input_has_no_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(VOCABULARY)
        ).collect()
        == []
    )


def test_packed_pieces_query_has_low_padding_and_no_shuffle(spark, sample_dir):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(pieces_df)
    doc_ids, texts = zip(
        *queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    tokens_by_doc = dict(zip(doc_ids, encode_texts(texts)))
    pieces = pieces_df.collect()
    for piece in pieces:
        expected_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            dtype="<u4",
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(expected_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
    sequence_lengths = validate_sequence_lengths(pieces, 1024)
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 1024 * len(sequence_lengths)
    )
