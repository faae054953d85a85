"""Byte-level BPE ids of texts, from a file of token ranks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

# The split pattern and the special token of the 50,257-entry vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}


@lru_cache(maxsize=2)
def byte_encoding(path: str):
    """Encoding of a ``.tiktoken`` rank file, kept by each Python worker."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=END_OF_TEXT)
