"""Exact token counts at every prefix of a text.

The vocabulary has no piece with a blank after another character, so no merge
crosses from one word into the next.  The count at a prefix is therefore the
count at the last word boundary plus the count of the cut word's own prefix.
Inside a word, dynamic programming finds all prefix counts in one pass: the
last piece of a prefix is the one that may follow the last piece of what stands
before it.  Each text's counts are stored as one byte a character, so that
truncation and budget questions are look-ups and no text is encoded again.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text

#: A run of blanks with the characters up to the next one; a text is read as if it began with a blank.
#: The model reads the sign that stands for a blank in its pieces as one.
WORD = re.compile(r"[ ▁]+[^ ▁]*")
CACHED_WORDS = 400_000
#: Longer words are rarely met again and would fill the cache.
CACHED_LENGTH = 64
CACHED_PAIRS = 1_000_000


class WordSteps(dict):
    """Of each word its token count, and by how much each character changes the count (signed bytes)."""

    def __init__(self, steps: Callable[[str], tuple[int, bytes]]):
        super().__init__()
        self.steps = steps

    def __missing__(self, word: str) -> tuple[int, bytes]:
        found = self.steps(word)
        # Frequent words come early, so what is known stays when the cache is full.
        if len(self) < CACHED_WORDS and len(word) <= CACHED_LENGTH:
            self[word] = found
        return found


class PrefixCounter:
    """Counts of a sentencepiece BPE model, by words and by prefixes of words."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = lambda k: model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k)
        #: Merges that make a piece of higher score come first.
        self.scores = {model.id_to_piece(k): model.get_score(k) for k in ids if not special(k)}
        if any("▁" in p.lstrip("▁") for p in self.scores):
            raise ValueError("pieces of this model cross word boundaries")
        self.has_bytes = any(map(model.is_byte, ids))
        self.longest = max(map(len, self.scores))
        self.pairs: dict[tuple[str, str], bool] = {}
        self.known = WordSteps(self._steps)
        #: Last pieces and counts at the prefixes of words that begin so; tuples of texts and numbers spare the
        #: garbage collector.
        self.starts: dict[str, tuple[tuple[str, ...], tuple[int, ...]]] = {}

    def _pieces(self, text: str) -> list[str]:
        """A short text's pieces, by merging the best pair again and again."""
        parts = list(text)
        while len(parts) > 1:
            score, at = max((self.scores.get(a + b, -np.inf), -k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if score == -np.inf:
                break
            parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _follows(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays whole after the piece ``before``, which may be empty."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        whole = self._pieces(before + piece) == [p for p in (before, piece) if p]
        self.pairs[before, piece] = whole
        return whole

    def _steps(self, word: str) -> tuple[int, bytes]:
        """A word's token count, and by how much each character changes the count (signed bytes)."""
        text, scores, pairs = word.replace(" ", "▁"), self.scores, self.pairs
        # The last piece of each prefix; empty after a character that no piece has.
        last, counts, longest = [""], [0], self.longest
        short, starts = len(word) <= CACHED_LENGTH, self.starts
        if short:
            # Many words begin alike; what is known of the longest shared beginning is taken over.
            for end in range(len(text) - 1, 1, -1):
                if text[:end] in starts:
                    last, counts = (list(own[:end + 1]) for own in starts[text[:end]])
                    break
        for end in range(len(last), len(text) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                piece = text[start:end]
                if piece in scores:
                    follows = pairs.get((last[start], piece))
                    if follows or follows is None and self._follows(last[start], piece):
                        last.append(piece)
                        counts.append(counts[start] + 1)
                        break
            else:
                new = len(text[end - 1].encode()) if self.has_bytes else int(end == 1 or last[-1] != "")
                last.append("")
                counts.append(counts[-1] + new)
        out = counts[-1], bytes([b - a & 255 for a, b in zip(counts, counts[1:])])
        if short and len(starts) < CACHED_WORDS:
            own = tuple(last), tuple(counts)
            for end in range(3, min(len(text), 12), 2):
                starts.setdefault(text[:end], own)
        return out

    def prefix_counts(self, word: str) -> list[int]:
        """Token count of each prefix of a word, the empty one first."""
        return [0, *np.frombuffer(self.known[word][1], np.int8).cumsum(dtype=np.int64).tolist()]

    def boundaries(self, text: str) -> tuple[list[str], list[int], bytes]:
        """The text's words, the token count up to the end of each, and by how much each character changes it."""
        if not text:
            return [], [], b""
        words = WORD.findall(" " + text)
        known = list(map(self.known.__getitem__, words))
        steps = b"".join([own for _, own in known])
        # The first blank is not in the text; its token comes with the first character.
        return words, list(accumulate([n for n, _ in known])), bytes([steps[0] + steps[1] & 255]) + steps[2:]

    def count_at(self, text: str, chars: int) -> int:
        """Token count of the text's first ``chars`` characters."""
        words, counts, _ = self.boundaries(text)
        if not words or chars <= 0:
            return 0
        ends = list(accumulate(map(len, words)))
        k = bisect_right(ends, chars + 1)
        if k == len(words):
            return counts[-1]
        rest = chars + 1 - (ends[k - 1] if k else 0)
        return (counts[k - 1] if k else 0) + self.prefix_counts(words[k])[rest]

    def longest_within(self, words: list[str], counts: list[int], limit: int) -> int:
        """Characters of the longest prefix that has at most ``limit`` tokens."""
        k = bisect_right(counts, limit)
        done = sum(map(len, words[:k]))
        if k == len(words):
            return max(0, done - 1)
        room = limit - (counts[k - 1] if k else 0)
        return max(0, done - 1 + max(n for n, c in enumerate(self.prefix_counts(words[k])) if c <= room))


_COUNTERS: dict[str, PrefixCounter] = {}


def counter(path: str) -> PrefixCounter:
    """One counter for each file and Python process."""
    if path not in _COUNTERS:
        _COUNTERS[path] = PrefixCounter(path)
    return _COUNTERS[path]


def fitting_chars(steps: Column, limit: int) -> Column:
    """Length of the longest prefix within ``limit`` tokens, from the stored steps of a text."""

    @F.pandas_udf("long")
    def fitting(rows: pd.Series) -> pd.Series:
        counts = (np.frombuffer(row, np.int8).cumsum(dtype=np.int64) for row in rows)
        return pd.Series([int(np.flatnonzero(c <= limit).max(initial=-1)) + 1 for c in counts], dtype="int64")

    return fitting(steps)


def with_token_counts(docs: DataFrame, model_path: str, limit: int = 4096) -> DataFrame:
    """Rows (doc_id, n_bytes, n_tokens, over_limit, fitting_chars, steps) for every document.

    ``fitting_chars`` is the length of the longest prefix within ``limit``
    tokens.  ``steps`` has a signed byte for each character, by which the token
    count changes there; ``fitting_chars`` answers other limits from it.  Null
    texts count as empty; repeated rows and null ids stay; an empty table gives
    an empty result and other columns are not read.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = counter(model_path)
        for batch in batches:
            tokens, fitting, steps = [], [], []
            for text in batch.pop("text"):
                words, counts, changes = own.boundaries(text)
                tokens.append(counts[-1] if counts else 0)
                fitting.append(len(text) if tokens[-1] <= limit else own.longest_within(words, counts, limit))
                steps.append(changes)
            yield batch.assign(n_tokens=tokens, fitting_chars=fitting, steps=steps)

    rows = docs.select("doc_id", F.octet_length(whole_text()).cast("long").alias("n_bytes"), whole_text().alias("text"))
    doc_type = dict(rows.dtypes)["doc_id"]
    out = rows.mapInPandas(count, f"doc_id {doc_type}, n_bytes long, n_tokens long, fitting_chars long, steps binary")
    return out.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "fitting_chars",
                      "steps")
