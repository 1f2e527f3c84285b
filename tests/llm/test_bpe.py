"""Test tree-reduction BPE encoding against tiktoken, and the encode/decode round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from comanda.llm import bpe
from comanda.llm.vocabularies import read_ranks, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_tiktoken_encoding,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def ranks() -> str:
    return resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def encoders(ranks):
    return bpe.TreeEncoder(read_ranks(ranks)), load_tiktoken_encoding(ranks)


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@settings(max_examples=400, deadline=None, database=None)
@given(st.text("aeinst AÉé日本😀's1.\n\t\r\u00a0\x1c\x85\u0301", max_size=120))
def test_encoding_matches_tiktoken_regardless_of_split_points(encoders, text):
    tree_encoder, reference_encoder = encoders
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe, "LEAF_LENGTH", 3)
        patch.setattr(bpe, "MAX_REMEMBERED", 50)
        assert unpack_token_ids(
            tree_encoder.encode(text)
        ) == reference_encoder.encode_ordinary(text)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=20), min_size=3, max_size=3),
)
def test_join_is_associative_for_any_ranks(tokens, parts):
    vocabulary = [b"a", b"b", *(token.encode() for token in tokens)]
    encoder = bpe.TreeEncoder({token: rank for rank, token in enumerate(vocabulary)})
    x, y, z = (encoder.merge(part.encode()) for part in parts)
    expected = encoder.merge("".join(parts).encode())
    assert (
        encoder.join(encoder.join(x, y), z)
        == encoder.join(x, encoder.join(y, z))
        == expected
    )


@pytest.mark.parametrize("unit", ["a", " ", "\n", "ha", "=-", "0", "日本"])
def test_long_repetitive_text_matches_tiktoken(encoders, unit):
    tree_encoder, reference_encoder = encoders
    assert unpack_token_ids(
        tree_encoder.encode(unit * 20_001)
    ) == reference_encoder.encode_ordinary(unit * 20_001)


def test_edge_case_long_and_duplicate_rows_round_trip(spark, ranks, encoders):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 400_000, "fr"),
    ]
    docs_df = documents(
        spark, [(None, t, 1, 2) for t in texts], ", token_ids int, decoded int"
    )
    result_df = bpe.decode_tokens(bpe.encode_texts(docs_df, ranks), ranks)
    rows = result_df.collect()
    assert len(rows) == len(texts) and "Exchange" not in get_physical_plan(result_df)
    for row in rows:
        expected = encoders[1].encode_ordinary(row.text or "")
        assert (unpack_token_ids(row.token_ids), row.n_tokens) == (
            expected,
            len(expected),
        )
        assert row.decoded == (row.text or "").encode()


def test_invalid_token_ids_decode_to_null(spark, ranks):
    # Synthetic token IDs, deliberately corrupted for this test.
    invalid_df = spark.createDataFrame(
        [(None,), (b"\x01\x00",), (b"\xff" * 4,)], "token_ids binary"
    )
    assert [row.decoded for row in bpe.decode_tokens(invalid_df, ranks).collect()] == [
        None
    ] * 3


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        bpe.decode_tokens(
            bpe.encode_texts(documents(spark, []), ranks), ranks
        ).collect()
        == []
    )
