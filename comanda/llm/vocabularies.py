"""Load tokenizer files. They are read on the driver, so executors do not need a local copy."""

from __future__ import annotations

import base64
import os
from pathlib import Path

# Pre-tokenization regex for byte-level BPE. Each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Vocabularies are broadcast, so cap their size. The largest public ones are under half this limit.
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of ``filename`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer file as text, rejecting files that are too large to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_text(encoding="utf-8")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file with one base64 token and its rank per line."""
    entries = (
        line.split()
        for line in read_tokenizer_definition(path).splitlines()
        if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some bytes have no token")
    return ranks
