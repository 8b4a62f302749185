from __future__ import annotations

import os
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import bpe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    get_physical_plan,
    generate_text,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(vocabulary: bpe.Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_reference_encoder(vocabulary)


def encode_all(texts, vocabulary) -> list[list[int]]:
    return bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist()


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text("aab's ll1.=\n\r\té\u00a0\u0085\u2003\u2028\x1c漢😀", max_size=40),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_tiktoken(vocabulary, expected, texts):
    assert encode_all(texts, vocabulary) == [expected(text) for text in texts]


def test_all_bmp_characters_match_tiktoken(vocabulary, expected):
    characters = [
        chr(code)
        for code in range(0x10000)
        if unicodedata.category(chr(code)) not in ("Cs", "Cn")
    ]
    texts = [f"a{char}  {char}1 .{char} \n" for char in characters]
    assert encode_all(texts, vocabulary) == [expected(text) for text in texts]


def test_all_ascii_pairs_match_tiktoken(vocabulary, expected):
    pairs = [chr(first) + chr(second) for first in range(128) for second in range(128)]
    texts = [f"{pair} it'{pair}l é{pair}é {pair}" for pair in pairs]
    assert encode_all(texts, vocabulary) == [expected(text) for text in texts]


def test_invalid_utf8_is_encoded_as_replacement_characters(vocabulary, expected):
    # These texts are deliberately malformed UTF-8.
    invalid_texts = [b"caf\xe9 au lait", b" word\xc3", b"a\xff.b \xed\xa0\x80c"]
    actual = bpe.encode_texts(
        pa.array(invalid_texts).view(pa.string()), vocabulary
    ).to_pylist()
    assert actual == [expected(text.decode(errors="replace")) for text in invalid_texts]


def test_repeated_characters_merge_left_to_right(vocabulary, expected):
    texts = [char * length for char in "a= \n" for length in (2, 3, 5, 64, 4097)] + [
        "ab" * 3000
    ]
    assert encode_all(texts, vocabulary) == [expected(text) for text in texts]


def test_multilingual_vocabulary_matches_tiktoken():
    multilingual_vocab = bpe.Vocabulary.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken"
    )
    texts = ["Съешь же ещё этих булок", "日本語のテキスト", "größer als à côté"]
    assert encode_all(texts, multilingual_vocab) == list(
        map(make_reference_encoder(multilingual_vocab), texts)
    )


def test_in_vocabulary_piece_is_one_token_even_if_unreachable_by_merges():
    assert encode_all(
        ["abc", "abcd"], bpe.Vocabulary.from_ranks(BYTE_VOCABULARY | {b"abc": 256})
    ) == [[256], list(b"abcd")]


def test_rejects_invalid_vocabularies():
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.from_ranks({b"a": 0})
    with pytest.raises(ValueError, match="ranks before its part"):
        encode_all(
            ["abcd"],
            bpe.Vocabulary.from_ranks(BYTE_VOCABULARY | {b"abc": 256, b"ab": 257}),
        )


@pytest.mark.parametrize("corpus_bytes", [1, bpe.CORPUS_BYTES])
def test_edge_cases_round_trip_without_shuffle(
    spark, vocabulary, expected, corpus_bytes
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (50, generate_text(1, 900_000)),
    ]
    encoded = bpe.encode(documents(spark, rows), vocabulary, corpus_bytes)
    result = encoded.withColumn("decoded", bpe.decode("ids", vocabulary))
    assert "Exchange" not in get_physical_plan(result)
    actual = (row.values() for row in result.toArrow().to_pylist())
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, expected(text or ""), (text or "").encode()) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).count() == 0


def test_null_ids_decode_to_empty_bytes(vocabulary):
    assert bpe.decode_ids(
        pa.array([None, [64, None]], pa.list_(pa.int32())), vocabulary
    ).to_pylist() == [b"", b"a"]
