"""Compare the token store with whole-text encodings from the tokenizers library."""

from __future__ import annotations

import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from comanda.llm import text_encoder
from comanda.llm.token_store import (
    read_token_range,
    read_token_store,
    write_token_store,
)
from comanda.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def encoded(rows, tokenizer_path: str, end_id: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            row[0] is None,
            row[0] or 0,
            zlib.crc32((row[1] or "").encode()),
        ),
    )
    texts = [row[1] or "" for row in sorted_rows]
    token_ids = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    starts = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(sorted_rows, starts, token_ids)
    ]


def stored(spark, path) -> list[tuple]:
    rows = read_token_store(spark, str(path)).orderBy("start").collect()
    return [(*row[:3], np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize(
    "name, end_id", [("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 2**32 - 1)]
)
def test_edge_case_rows_round_trip_in_order(spark, out, monkeypatch, name, end_id):
    monkeypatch.setattr(text_encoder, "MAX_REMEMBERED_BYTES", 1000)
    rng = random.Random(0)
    tokenizer_path = resolve_tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.choice([1, 9, 300]), "de") for _ in range(40)),
    ]
    rows = [(rng.choice([None, -5, *range(30)]), text, 0, 0) for text in texts]
    rows += rows[3:6]
    docs = documents(spark, rows, ", shard int, origin int")
    write_token_store(
        docs, str(out), tokenizer_path, end_id, block_ids=64, shard_text_bytes=9000
    )
    expected = encoded(rows, tokenizer_path, end_id)
    assert stored(spark, out) == expected

    stream = [token for *_, ids in expected for token in ids]
    for start, stop in [
        (0, 1),
        (60, 900),
        (len(stream) - 3, len(stream) + 9),
        (10**9, 10**10),
    ]:
        parts = (
            read_token_range(spark, str(out), start, stop).orderBy("start").collect()
        )
        actual = np.frombuffer(
            b"".join(part.token_ids for part in parts), "<u4"
        ).tolist()
        assert actual == stream[start:stop]


def test_blocks_are_compressed_byte_planes_with_an_index(spark, out):
    rows = [
        (1, "short"),
        (2, generate_text(random.Random(1), 400_000)),
        (3, "x" * 50_000),
    ]
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_store(documents(spark, rows), str(out), tokenizer_path, end_id=2)
    expected = encoded(rows, tokenizer_path, 2)
    assert stored(spark, out) == expected

    stream = np.array([token for *_, ids in expected for token in ids])
    chunks, index = (
        spark.read.parquet(str(out / name)) for name in ("chunks", "index")
    )
    entries = index.join(
        chunks.select("shard", "first", "planes"), ["shard", "first"]
    ).collect()
    assert sum(entry.n_ids for entry in entries) == len(stream)
    assert sum(sum(entry.plane_bytes) for entry in entries) < 2 * len(stream)
    for entry in entries:
        low_bytes, high_bytes = (
            list(zstandard.decompress(plane)) for plane in entry.planes
        )
        block = stream[entry.start : entry.start + entry.n_ids]
        assert (low_bytes, high_bytes) == (
            (block & 255).tolist(),
            (block >> 8).tolist(),
        )


def test_handles_empty_input_and_rejects_existing_path(spark, out):
    args = (
        documents(spark, []),
        str(out),
        resolve_tokenizer_path("word_bpe_49k.json"),
        2,
    )
    write_token_store(*args)
    assert stored(spark, out) == []
    with pytest.raises(FileExistsError):
        write_token_store(*args)
