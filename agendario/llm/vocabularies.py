"""Pretrained vocabulary files, read on the driver and shipped to the executors."""

from __future__ import annotations

import base64
import os
from pathlib import Path

# Default files in a tokenizer directory: multilingual BPE merge ranks and a full tokenizer.
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"

# Vocabularies are broadcast; the largest published ones take a few tens of megabytes.
MAX_FILE_BYTES = 128 << 20


def vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {file_name}.")
    return str(Path(tokenizer_dir) / file_name)


def read_vocabulary(path: str) -> str:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} has more than {MAX_FILE_BYTES} bytes.")
    return Path(path).read_text(encoding="utf-8")


def read_ranks(path: str) -> dict[bytes, int]:
    """Parse a BPE rank file with one base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in read_vocabulary(path).splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: some single bytes have no rank.")
    return ranks
