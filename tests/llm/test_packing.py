"""Tests that sequence packing preserves all token IDs and matches best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tarmac.llm.packing import (
    MAX_SHARD_GROWTH,
    SEQUENCE_BITS,
    OpenSequences,
    assemble_sequences,
    pack_pieces,
)
from tarmac.llm.queries import packed_sequences
from tarmac.llm.tokens import get_default_tokenizer_path, tokenize_into_chunks
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    create_df,
    generate_text,
    run_duckdb_query,
    with_clashing_columns,
)

pytestmark = pytest.mark.side_by_side
PIECE_SCHEMA = "doc_id long, piece int, length long"


def compute_reference_fills(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fit_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fit_fill:
            fills.remove(best_fit_fill)
        fills.append(best_fit_fill + length)
    return sorted(fills)


def get_contiguous_fills(rows: list) -> list[int]:
    fills = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == fills[row.sequence_id]
        fills[row.sequence_id] += row.length
    return sorted(fills.values())


def compute_expected_pieces(
    docs: list[tuple], tokenizer_path, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(stop - capacity, 0)
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return sorted(pieces)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_tree_search_matches_linear_best_fit_scan(capacity):
    rng = random.Random(capacity)
    lengths = sorted((rng.randint(1, capacity) for _ in range(500)), reverse=True)
    sequences = OpenSequences(capacity)
    fills = Counter()
    for length in lengths:
        sequence_id, offset = sequences.place(length)
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    assert sorted(fills.values()) == compute_reference_fills(lengths, capacity)
    with pytest.raises(ValueError, match="cannot be packed"):
        sequences.place(capacity + 1)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizer_for_any_whitespace(spark, vocabulary):
    rng = random.Random(1)
    tokenizer_path = get_default_tokenizer_path().with_name(vocabulary)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ] + ["᠎", "​"]
    parts = [
        *whitespace,
        *[" "] * 25,
        *"a à 日 𝄞 's ' 12 . \0 the <|endoftext|>".split(" ") * 3,
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(600)]
    docs = list(
        enumerate([*texts, None, "", " ", generate_text(rng, 40_000), "x" * 20_000])
    )
    actual = tokenize_into_chunks(
        create_df(spark, docs), tokenizer_path, capacity=16
    ).collect()
    assert sorted(actual) == compute_expected_pieces(docs, tokenizer_path, 16)


def test_splits_only_documents_exceeding_capacity(spark):
    docs = [(count, " the" * count) for count in (2047, 2048, 4095)]
    actual = (
        tokenize_into_chunks(create_df(spark, docs), get_default_tokenizer_path())
        .drop("ids")
        .collect()
    )
    assert sorted(actual) == [
        (2047, 0, 0, 2048),
        (2048, 0, 0, 1),
        (2048, 1, 1, 2048),
        (4095, 0, 0, 2048),
        (4095, 1, 2048, 2048),
    ]


def test_assembly_preserves_all_pieces_with_null_and_duplicate_ids(spark):
    rng = random.Random(2)
    docs = [
        (rng.choice([None, 1, 2, 3]), generate_text(rng, rng.randint(0, 30)))
        for _ in range(40)
    ] * 2
    pieces_df = tokenize_into_chunks(
        with_clashing_columns(create_df(spark, docs)), get_default_tokenizer_path(), 32
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df), len(docs), capacity=32, shard_size=30
    )
    rows = packed_df.collect()
    offsets = defaultdict(list)
    assert Counter(row[:5] for row in rows) == Counter(map(tuple, pieces_df.collect()))
    assert max(get_contiguous_fills(rows)) == 32
    assert_clashing_columns_preserved(rows)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in sorted(rows, key=lambda row: row.offset):
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)
        offsets[row.sequence_id].append(row.offset)
    assert offsets == {
        sequence_id: row.offsets for sequence_id, row in sequences.items()
    }


def test_sharding_adds_negligible_packing_overhead(spark):
    rng = random.Random(3)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(40_000)]
    pieces_df = create_df(
        spark, [(d, 0, length) for d, length in enumerate(lengths)], PIECE_SCHEMA
    )
    fills = get_contiguous_fills(
        pack_pieces(pieces_df, len(lengths), shard_size=5000).collect()
    )
    assert max(fills) <= 2048 and len(fills) < 1.002 * sum(lengths) / 2048


def test_distributes_identical_rows_across_shards(spark):
    packed_rows = pack_pieces(
        create_df(spark, [(1, 0, 1000)] * 4000, PIECE_SCHEMA), 4000, shard_size=1000
    ).collect()
    assert (
        max(Counter(row.sequence_id >> SEQUENCE_BITS for row in packed_rows).values())
        < 1100
    )


def test_shard_size_is_bounded_when_session_has_too_few_partitions(spark):
    packed_rows = pack_pieces(
        create_df(spark, [(1, 0, 1000)] * 4000, PIECE_SCHEMA), 4000, shard_size=5
    ).collect()
    shard_sizes = Counter(row.sequence_id >> SEQUENCE_BITS for row in packed_rows)
    assert (
        shard_sizes.total() == 4000
        and max(shard_sizes.values()) < 1.1 * 5 * MAX_SHARD_GROWTH
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_chunks(create_df(spark, []), get_default_tokenizer_path()), 0
        ).collect()
        == []
    )


def test_matches_reference_packing_on_sample_documents(spark, supplied):
    docs = run_duckdb_query(supplied, "SELECT doc_id, text FROM documents")
    pieces = compute_expected_pieces(docs, get_default_tokenizer_path(), 2048)
    rows = packed_sequences(spark, supplied).collect()
    assert sorted(row[:5] for row in rows) == [
        (*p[:4], zlib.crc32(p[4])) for p in pieces
    ]
    assert get_contiguous_fills(rows) == compute_reference_fills(
        [piece[3] for piece in pieces], 2048
    )
