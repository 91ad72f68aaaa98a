"""Locate and read vocabulary files. They are read once on the driver and broadcast to executors."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def resolve_vocabulary_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to ``file_name`` in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(tokenizer_dir or os.environ[TOKENIZER_DIR_ENV_VAR], file_name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file with one base64 token and its id per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is no byte-level vocabulary: some bytes have no token"
        )
    return ranks
