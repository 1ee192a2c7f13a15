import hashlib
import json
import random
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lifeledger.llm import queries
from lifeledger.llm.bpe import TOKEN_DTYPE, decode, encode, encode_texts
from lifeledger.llm.pretokens import Splitter
from lifeledger.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm import corpus

EDGE_CASE_FRAGMENTS = [
    *[
        "'",
        "s",
        "t",
        "re",
        "ve",
        "m",
        "ll",
        "d",
        "S",
        "l",
        "aaaa",
        "1",
        "23",
        "!",
        "...",
        "the",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\xa0",
        "\u3000",
        "\x00",
        "\u0301",
    ],
    *["é", "İ", "ΟΔΟΣ", "ß", "½", "٣", "日本", "\U0001f600"],
    *["<|endoftext|>", "<|startoftext|>", "<|"],
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def encode_with_reference(
    reference: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def encode_with_vocabulary(vocabulary: Vocabulary, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode_texts(texts, vocabulary, Splitter(vocabulary.marks_word_ends))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400)
@given(texts=st.lists(TEXTS, max_size=6))
def test_token_ids_match_reference(tokenizer_pair, texts):
    vocabulary, reference = tokenizer_pair
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_reference(
        reference, texts
    )


def test_tokenization_matches_reference_across_unicode_planes(tokenizer_pair):
    vocabulary, reference = tokenizer_pair
    code_points = [*range(0x3100), *range(0xE000, 0x110000, 97)]
    texts = [f"A{chr(point)}1{chr(point) * 2}! {chr(point)}" for point in code_points]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_reference(
        reference, texts
    )


@pytest.mark.parametrize(
    "letters", [ascii_lowercase, "acgt", "日本語のテキスト", "éèàçstre"]
)
def test_splitting_long_words_at_safe_boundaries_preserves_token_ids(
    tokenizer_pair, letters
):
    vocabulary, reference = tokenizer_pair
    texts = ["".join(random.Random(8).choices(letters, k=100_000))]
    assert encode_with_vocabulary(vocabulary, texts) == encode_with_reference(
        reference, texts
    )


def test_encodes_edge_cases_and_long_words_without_truncation(spark, tokenizer_pair):
    vocabulary, reference = tokenizer_pair
    rng = random.Random(6)
    long_texts = [
        "a" * 200_001,
        "".join(corpus.words(rng, 2000)),
        corpus.random_text(rng, 100_000),
    ]
    rows = [*enumerate(long_texts), *corpus.EDGE_CASE_ROWS]
    encoded_df = encode(
        corpus.with_clashing_columns(corpus.documents(spark, rows)), vocabulary
    )
    texts, buffers = zip(*encoded_df.select("text", "token_ids").collect())
    assert [
        np.frombuffer(b, TOKEN_DTYPE).tolist() for b in buffers
    ] == encode_with_reference(reference, texts)
    assert len(texts) == len(rows) and corpus.preserves_clashing_columns(encoded_df)


def test_decoding_arbitrary_ids_matches_reference(spark):
    path = resolve_tokenizer_path(queries.BYTE_TOKENIZER)
    rng = random.Random(7)
    candidate_ids = [*range(256), *range(50_200, 50_300)]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 12)) for _ in range(500)]
    rows = [*((np.array(ids, TOKEN_DTYPE).tobytes(),) for ids in sequences), (None,)]
    decoded_df = decode(
        spark.createDataFrame(rows, "token_ids binary"), Vocabulary.from_file(path)
    )
    expected = Tokenizer.from_file(path).decode_batch(
        [*sequences, []], skip_special_tokens=False
    )
    assert [row.text for row in decoded_df.collect()] == expected


def test_empty_input_returns_no_rows(spark, tokenizer_pair):
    vocabulary, _ = tokenizer_pair
    assert (
        decode(encode(corpus.documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary.from_file(str(tmp_path / "other.json"))


def test_report_matches_reference_ids_and_round_trips_exactly(
    spark, corpus_dir, corpus_texts
):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER))
    expected = set()
    for (doc_id, text), ids in zip(
        corpus_texts.items(), encode_with_reference(reference, corpus_texts.values())
    ):
        payloads = np.array(ids, TOKEN_DTYPE).tobytes(), text.encode()
        expected.add(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    report_df = queries.token_round_trip(spark, corpus_dir)
    assert set(map(tuple, report_df.collect())) == expected
    assert "Exchange" not in corpus.get_executed_plan(report_df)
