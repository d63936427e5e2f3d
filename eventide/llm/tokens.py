"""Token ids of whole texts with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary splits a text before merging: contractions, then letters, digits or other signs
#: with at most one space before them, then white space. Possessive repeats save backtracking.
_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_SPECIAL = "<|endoftext|>"


class Encoder:
    def __init__(self, ranks: bytes):
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=table,
                                          special_tokens={_SPECIAL: len(table)})

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit numbers; null and empty texts have none."""
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() if text else b""

    def encode_plain(self, text: str) -> np.ndarray:
        """The ids of a text in which strings of special tokens are ordinary text."""
        return self.encoding.encode_to_numpy(text, disallowed_special=())


@lru_cache(maxsize=1)
def encoder(ranks: bytes) -> Encoder:
    """One encoder a Python worker."""
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    """The vocabulary file (about 1 MB, a token and its rank a line), read on the driver to be broadcast."""
    with open(path, "rb") as file:
        return file.read()
