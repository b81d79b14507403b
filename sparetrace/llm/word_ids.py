"""Token ids of whole texts from a tokenizer whose tokens never cross white space.

The tokenizers library encodes each distinct chunk between blanks once; a text's ids
are the ids of its chunks in order.  Frequent chunks come from a bounded cache.
"""

from __future__ import annotations

import os
import re
import struct

#: Letters that the normaliser only lower-cases, optionally followed by one mark.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,!?]?)")
CACHED_CHUNKS, CACHED_LENGTH = 300_000, 64


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}


class ChunkEncoder(dict):
    """Maps a chunk to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()

    def _whole(self, chunk: str) -> bytes:
        ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _word(self, word: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isascii() and chunk.isalpha():  # these letters stand for their own bytes
            out = self._word(chunk.lower())
        elif (plain := PLAIN.fullmatch(chunk)) is None:
            out = self._whole(chunk)
        elif plain[2]:
            out = self[plain[1]] + self[plain[2]]
        else:
            out = self._word("".join(map(self.letters.__getitem__, chunk.lower().encode())))
        # Frequent chunks come early, so what is known stays when the cache is full; long ones hardly come twice.
        if len(self) < CACHED_CHUNKS and len(chunk) <= CACHED_LENGTH:
            self[chunk] = out
        return out

    def encode(self, text: str) -> bytes:
        """Ids of the whole text, as the library gives them without added special tokens."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_ENCODERS: dict[str, ChunkEncoder] = {}


def encoder(path: str) -> ChunkEncoder:
    """One encoder for each file and Python process."""
    if path not in _ENCODERS:
        _ENCODERS[path] = ChunkEncoder(path)
    return _ENCODERS[path]
