import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lifeledger.llm import queries
from lifeledger.llm.passage_dedup import remove_repeated_passages
from lifeledger.llm.suffix_arrays import (
    build_lcp_array,
    find_first_occurrences,
    build_suffix_array,
)
from lifeledger.llm.texts import Texts
from tests.llm import corpus
from tests.test_lost_tasks import inject_task_failures

PARTS = st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11, b"abcdefghijk"])
REPETITIVE_BYTES = st.lists(PARTS, max_size=20).map(b"".join)


def brute_force_passage_dedup(rows: list[tuple], width: int) -> list[tuple]:
    """Return the document ID, remaining bytes and removed spans for each row."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(
        (row for row in texts if row[0] is not None), reverse=True
    ):
        first_doc_ids |= {
            data[pos : pos + width]: doc_id for pos in range(len(data) - width + 1)
        }
    results = []
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for pos in range(len(data) - width + 1 if doc_id is not None else 0):
            if first_doc_ids[data[pos : pos + width]] < doc_id:
                mask[pos : pos + width] = b"x" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
        results.append(
            (doc_id, kept_bytes, tuple(run.span() for run in re.finditer(b"x+", mask)))
        )
    return results


def outcome(df) -> Counter:
    return Counter(
        (row.doc_id, bytes(row.kept_bytes), tuple(map(tuple, row.removed_spans)))
        for row in df.collect()
    )


@given(REPETITIVE_BYTES, st.integers(8, 70))
def test_suffix_array_is_sorted_and_lcp_array_is_correct(data, depth):
    suffix_array = build_suffix_array(data, depth)
    prefixes = [(data + bytes(depth))[pos : pos + depth] for pos in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )
    expected = [len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected


@given(st.lists(REPETITIVE_BYTES, max_size=8), st.integers(8, 30), st.integers(1, 300))
def test_finds_first_occurrence_of_each_window_across_shards(
    passages, width, shard_bytes
):
    seen, expected = {}, []
    for passage in passages:
        for window in (passage[pos : pos + width] for pos in range(len(passage))):
            expected.append(
                seen.setdefault(window, len(expected)) if len(window) == width else -1
            )
    assert (
        find_first_occurrences(Texts.of(passages), width, shard_bytes).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "width, sizes",
    [
        (50, {}),
        (50, {"shard_bytes": 20_000, "suffix_array_bytes": 500, "copies_per_home": 3}),
        (8, {"copies_per_home": 40}),
    ],
)
def test_dedup_matches_brute_force_regardless_of_sharding(spark, width, sizes):
    rng = random.Random(3)
    shared_text = corpus.random_text(rng, 150) + "é日" * 30
    long_text = corpus.random_text(rng, 30_000)

    def join_random_excerpts() -> str:
        starts = (rng.randrange(len(shared_text)) for _ in range(4))
        excerpts = (
            shared_text[start : start + rng.randint(40, 130)] for start in starts
        )
        return corpus.random_text(rng, 3).join([*excerpts, corpus.SENTENCE, ""])

    digits = "".join(rng.choices("0123456789", k=99))
    texts = [
        *(join_random_excerpts() for _ in range(120)),
        long_text,
        corpus.replace_random_words(rng, long_text, 300),
    ]
    texts += [
        "a" * 5000,
        "a" * 49,
        "a" * 50,
        "ab" * 900,
        "ba" * 40,
        digits,
        digits[:50],
        digits[50:],
    ]
    rows = [*zip(rng.sample(range(800), len(texts)), texts), *corpus.EDGE_CASE_ROWS]
    result = remove_repeated_passages(corpus.documents(spark, rows), width, **sizes)
    assert outcome(result) == Counter(brute_force_passage_dedup(rows, width))


def test_preserves_other_columns_and_scans_input_once(spark, corpus_dir):
    df = corpus.with_clashing_columns(
        queries.read_corpus_table(spark, corpus_dir, "documents")
    )
    result = remove_repeated_passages(df)
    assert corpus.preserves_clashing_columns(result)
    assert corpus.get_executed_plan(result).count("FileScan") == 1


def test_task_retries_do_not_change_result(spark):
    rows = [
        *enumerate(corpus.SENTENCE[pos:] for pos in range(30)),
        *corpus.EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(
        inject_task_failures(corpus.documents(spark, rows))
    )
    assert outcome(result) == Counter(brute_force_passage_dedup(rows, 50))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, ""), (2, "")]])
def test_handles_corpora_without_text(spark, rows):
    result = remove_repeated_passages(corpus.documents(spark, rows))
    assert outcome(result) == Counter(brute_force_passage_dedup(rows, 50))


def test_report_matches_brute_force(spark, corpus_dir, corpus_texts):
    expected = set()
    for doc_id, kept_bytes, spans in brute_force_passage_dedup(
        list(corpus_texts.items()), 50
    ):
        size = len(corpus_texts[doc_id].encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert (
        set(map(tuple, queries.repeated_passages(spark, corpus_dir).collect()))
        == expected
    )
