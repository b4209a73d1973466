"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import os
import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starhouse.llm import bpe
from starhouse.llm.queries import TOKENIZER_FILE, load_word_codec
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose, add_conflicting_columns
from tests.support import create_df

TOKENIZER_EDGE_CASES = [
    "It's they'RE 'tis ''s !'s 12,345.60",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|̸>",
    "aaaaaaa ....... hahahahaha \x1c\x1f\x85​﻿ ́alone",
    " ".join(f"A{chr(code)}b{chr(code)}" for code in range(0x500)),
]


@pytest.fixture(scope="module")
def codec():
    return load_word_codec()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.text() | st.text("ab's .É1\n"), max_size=6))
@settings(deadline=None, max_examples=200)
def test_encode_matches_reference_on_arbitrary_text(codec, library, texts):
    encoded = codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [
        encode_with_reference(library, text) for text in texts
    ]


def test_round_trip_matches_reference_on_edge_cases_and_long_texts(
    spark, codec, library
):
    rng = Random(7)
    long_word = "".join(rng.choices("abcdefghij", k=30_000))
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, long_word, prose(rng, 30_000)]
        )
    )
    docs = add_conflicting_columns(
        documents(spark, [*rows, rows[8], (None, "no id")]), "tokens", "ids"
    )
    stepwise_rows = bpe.decode(bpe.encode(docs, codec), codec).collect()
    for row, stepwise_row in zip(
        bpe.round_trip(docs, codec).collect(), stepwise_rows, strict=True
    ):
        ids = encode_with_reference(library, row.text)
        assert (row.n_tokens, row.tokens) == (
            len(ids),
            struct.pack(f"<{len(ids)}I", *ids),
        )
        assert (
            row.decoded
            == stepwise_row.decoded
            == library.decode(ids, skip_special_tokens=False)
        )
        assert stepwise_row.ids == ids
    assert len(stepwise_rows) == len(rows) + 2


def test_decode_skips_null_and_unknown_ids(spark, codec, library):
    df = create_df(
        spark, "ids ARRAY<INT>", [(None,), ([],), ([320, None, -4, 10**6, 49407],)]
    )
    expected = ["", "", library.decode([320, 49407], skip_special_tokens=False)]
    assert [row.decoded for row in bpe.decode(df, codec).collect()] == expected


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip_returns_no_rows_for_empty_input(spark, codec):
    assert bpe.round_trip(documents(spark, []), codec).collect() == []
