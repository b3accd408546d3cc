"""Words, word hashes and subword ids of document texts, for code inside Spark tasks.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. ``bytes.split`` cuts UTF-8 text at exactly these, and
``bytes.lower`` changes only A to Z.
"""

from __future__ import annotations

import base64
import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken
import xxhash

#: How the byte-pair vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space between two white-space characters, or before the end: the only spaces at which text can't be cut.
INNER_SPACE = re.compile(r"\s (?:\s|\Z)")
#: The vocabulary's special token and its id.
END_OF_TEXT, END_ID = "<|endoftext|>", 50256
#: Encoded pieces one Python process keeps.
CACHED_PIECES = 200_000


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text as UTF-8 bytes; none for a null text."""
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def word_hashes(found: list[bytes]) -> np.ndarray:
    """A 64-bit hash for each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def vocabulary_path(path: str | None = None) -> str:
    """The rank file of the byte-level vocabulary; by default the one in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Subwords(dict):
    """Byte-pair ids as little-endian unsigned 32-bit values, with a cache of encoded pieces.

    Text is cut before single spaces, where the vocabulary's split pattern always cuts too,
    so the ids are those of the whole text. ``END_OF_TEXT`` inside a text is one id.
    """

    def __init__(self, path: str | None = None):
        with open(vocabulary_path(path), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: END_ID})

    def plain(self, text: str) -> bytes:
        ids = array("I", self.encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else self.encoding.encode_ordinary(text))
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = self.plain(" " + piece)
        return ids

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if INNER_SPACE.search(text) or END_OF_TEXT in text:
            return self.plain(text)
        first, *rest = text.split(" ")
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


@cache
def shared_subwords(path: str | None = None) -> Subwords:
    """The process's encoder for a vocabulary, so that its cache outlives a task."""
    return Subwords(path)


def column_values(batch, name: str) -> Iterator:
    """The Python values of an Arrow column, one at a time."""
    return (value.as_py() for value in batch.column(name))
