import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lifeledger.llm import packing, queries
from lifeledger.llm.bpe import TOKEN_DTYPE
from lifeledger.llm.packing import differencing, pack_windows, pack_sequences
from lifeledger.llm.vocabulary import resolve_tokenizer_path
from tests.llm import corpus


def make_token_ids_df(spark, rows: list[tuple]):
    encoded = [
        (doc_id, ids and np.array(ids, TOKEN_DTYPE).tobytes()) for doc_id, ids in rows
    ]
    return spark.createDataFrame(encoded, "doc_id long, token_ids binary")


def test_differencing_matches_textbook_partitions():
    assert [load for load, _ in differencing([8, 7, 6, 5, 4], 2)] == [14, 16]
    assert [load for load, _ in differencing([8, 7, 6, 5, 4], 3)] == [8, 11, 11]


def test_window_count_increases_only_on_overflow():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3


@given(st.lists(st.integers(1, 64), max_size=80))
def test_assigns_each_item_to_one_window_within_capacity(lengths):
    windows = pack_windows(lengths, 64)
    assert sorted(index for window in windows for index in window) == list(
        range(len(lengths))
    )
    assert all(0 < sum(lengths[index] for index in window) <= 64 for window in windows)


def test_hard_to_pack_lengths_converge_in_few_iterations():
    rng = random.Random(3)
    lengths = [rng.randint(500, 1200) for _ in range(2500)]
    with mock.patch.object(
        packing, "differencing", wraps=differencing
    ) as differencing_spy:
        pack_windows(lengths, 2048)
    assert differencing_spy.call_count < 30


@pytest.mark.parametrize("least_gap", [None, 1, 3])
def test_packs_each_token_of_edge_case_rows_exactly_once(spark, least_gap):
    rng = random.Random(8)
    sizes = [15, 16, 31, 50_000, *(rng.randint(1, 40) for _ in range(200))]
    rows = [
        (doc_id, rng.choices(range(2, 99), k=size)) for doc_id, size in enumerate(sizes)
    ]
    rows += [(900, None), (901, b""), (902, [5, 6]), (902, [5, 6]), (None, [7])]
    df = corpus.with_clashing_columns(make_token_ids_df(spark, rows))
    sequences = pack_sequences(df, 16, 1, least_gap=least_gap, pool_windows=8).collect()

    assert len({row.sequence_id for row in sequences}) == len(sequences)
    packed = Counter()
    for row in sequences:
        ids = np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist()
        bounds = list(accumulate((piece.length for piece in row.pieces), initial=0))
        assert [*(piece.offset for piece in row.pieces), len(ids)] == bounds and len(
            ids
        ) <= 16
        for piece in row.pieces:
            piece_tokens = enumerate(
                ids[piece.offset : piece.offset + piece.length], piece.start
            )
            packed.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in piece_tokens
            )
    docs = [(doc_id, [*(ids or []), 1]) for doc_id, ids in rows]
    assert packed == Counter(
        (n, len(ids), *token) for n, ids in docs for token in enumerate(ids)
    )


@pytest.mark.parametrize(
    ("least_gap", "expected"), [(None, 100), (46, 100), (45, 55), (1, 55)]
)
def test_fills_large_gaps_by_splitting_other_sequences(spark, least_gap, expected):
    df = make_token_ids_df(
        spark, [(doc_id, range(55)) for doc_id in range(100)]
    ).coalesce(1)
    sequences = pack_sequences(df, 100, None, least_gap=least_gap).collect()
    pieces = [piece for row in sequences for piece in row.pieces]
    assert len(sequences) == sum(piece.length == 55 for piece in pieces) == expected
    assert sum(piece.length for piece in pieces) == 5500
    for row in sequences:
        expected_ids = [
            piece.start + i for piece in row.pieces for i in range(piece.length)
        ]
        assert np.frombuffer(row.token_ids, TOKEN_DTYPE).tolist() == expected_ids


def test_does_not_split_unless_sequence_count_decreases(spark):
    df = make_token_ids_df(
        spark, [(doc_id, range(70)) for doc_id in range(3)]
    ).coalesce(1)
    sequences = pack_sequences(df, 100, None, least_gap=1).collect()
    assert [[piece.length for piece in row.pieces] for row in sequences] == [[70]] * 3


def test_packing_is_independent_of_row_order_within_partition(spark):
    rows = [(doc_id, [doc_id] * (doc_id % 7 + 1)) for doc_id in range(100)]
    asc_df, desc_df = (
        make_token_ids_df(spark, data).coalesce(1) for data in (rows, rows[::-1])
    )
    assert (
        pack_sequences(asc_df, 16, None).collect()
        == pack_sequences(desc_df, 16, None).collect()
    )


def test_sequence_ids_stay_unique_after_coalesce(spark):
    df = make_token_ids_df(
        spark, [(doc_id, [2] * 9) for doc_id in range(20)]
    ).repartition(4)
    sequences = pack_sequences(df, 16, 1).coalesce(1).collect()
    assert len({row.sequence_id for row in sequences}) == 20


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(make_token_ids_df(spark, []), 16, 1).collect() == []


def test_report_matches_reference_tokenizer_with_little_padding(
    spark, corpus_dir, corpus_texts
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces, seq_lengths = defaultdict(list), Counter()
    for piece in queries.packed_pieces(spark, corpus_dir).orderBy("start").collect():
        pieces[piece.doc_id].append(piece)
        seq_lengths[piece.sequence_id] += piece.length
    for doc_id, text in corpus_texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], TOKEN_DTYPE
        )
        bounds = list(accumulate((piece.length for piece in pieces[doc_id]), initial=0))
        assert [*(piece.start for piece in pieces[doc_id]), len(ids)] == bounds
        for piece in pieces[doc_id]:
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start : piece.start + piece.length]
            )
            assert piece.doc_tokens == len(ids)
    assert max(
        seq_lengths.values()
    ) <= 2048 and seq_lengths.total() > 0.995 * 2048 * len(seq_lengths)
