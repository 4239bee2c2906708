"""Token ids of whole texts from a byte-level BPE file of ``tokenizers``.

``tiktoken`` merges the same vocabulary several times faster, so it encodes the texts
whose characters are all in Latin-1, where both libraries split words alike. Any other
text goes to ``tokenizers`` itself, whose idea of a letter may be of another Unicode
version. The ids are those of ``tokenizers`` either way.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# The word pattern of byte-level BPE vocabularies.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No token runs across a single space between two other characters: the space opens one.
_SAFE = re.compile(r"(?<=\S)(?= \S)")


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if it is
    printable Latin-1, else the next free character from U+0100 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str):
        # One thread a task: Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(tokenizer_json)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        symbols = byte_symbols()
        ranks = {
            bytes(symbols[c] for c in token): rank
            for token, rank in spec["model"]["vocab"].items()
            if token not in special
        }
        self._fast = tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            ids = np.array(self._tokenizer.encode(text, add_special_tokens=False).ids)
        else:
            ids = self._fast.encode_to_numpy(text, allowed_special="all")
        return ids.astype("<u4").tobytes()

    def encode_long(self, text: str) -> Iterator[bytes]:
        """The ids of a text of any length, a part at a time."""
        return map(self.encode, pieces(text))


def pieces(text: str, limit: int = 1 << 20) -> Iterator[str]:
    """Split a text at safe places into parts of about ``limit`` characters."""
    start = 0
    while len(text) - start > limit:
        found = _SAFE.search(text, start + limit)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]
