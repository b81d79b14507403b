"""Alignment of two tokenizers on the same texts: which tokens cover the same bytes, and how often.

One tokenizer is a byte-level BPE of the tokenizers library, the other a
sentencepiece model; both read a text as if it began with a blank.  The spans
that the libraries report are the coarse cuts.  Where several tokens share one
character (a letter cut into bytes, a byte fallback), the tokens' own bytes
tell where each of them ends.

No token of either vocabulary crosses from a word into the white space after
it, so each distinct word is aligned once in a task and texts are put together
from their words.  Spark counts in how many documents two ids meet.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.llm.common import written
from sparetrace.llm.word_ids import _byte_letters

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the white space before it.  Some pieces end in a carriage return, so a word goes on after one.
UNIT = re.compile(rf"[{SPACE}]*[^{SPACE}]+(?:\r[{SPACE}]*[^{SPACE}]*)*|[{SPACE}]+")
#: Common marks at the end of a unit; no token of either tokenizer has one after a letter.
MARKS = ".,;:!?"
CACHED_UNITS, CACHED_LENGTH = 300_000, 64
TEXTS_AT_ONCE = 200
#: A table of at most so many id pairs is sent to every executor (some 100 MB); a longer one is joined by a shuffle.
BROADCAST_PAIRS = 1_500_000

LINKS = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


def _token_ends(spans: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Where each token ends: by its span, or by the bytes up to it where it holds only part of a character."""
    lengths = np.fromiter(map(len, own), np.int64, len(own))
    return np.where(spans[:, 1] - spans[:, 0] == lengths, spans[:, 1], lengths.cumsum())


class Aligner:
    """Aligned tokens of words: groups as text, linked id pairs, and the number of tokens on both sides."""

    def __init__(self, byte_bpe: str, pieces: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(byte_bpe), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        value = {letter: byte for byte, letter in _byte_letters().items()}
        names = {k: name for name, k in self.a.get_vocab().items()}
        self.a_bytes = np.array([bytes(value[c] for c in names[k]) if all(c in value for c in names.get(k, "\n")) else b""
                                 for k in range(max(names) + 1)], object)
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = np.array([bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode()
                                 for k, name in enumerate(names)], object)
        ids = range(max(len(self.a_bytes), len(names)))
        self.comma, self.bar, self.semicolon = (np.array([f"{k}{end}" for k in ids], object) for end in ",|;")
        crossing = re.compile(rf"[^{SPACE}▁](?!\r)[{SPACE}▁]")
        if any(crossing.search(n) or any(c.isalpha() and m in MARKS for c, m in zip(n, n[1:])) for n in names):
            raise ValueError("pieces of this model cross word boundaries")
        self.known: dict[str, tuple[str, bytes, int, int]] = {}
        #: Units whose tokens don't give back their bytes.
        self.lossy: set[str] = set()

    def _align(self, units: list[str]) -> None:
        """Learn all units but the first, which stands for any word before them."""
        text = "".join(units)
        data = text.encode()
        a = self.a.encode(text, add_special_tokens=False)
        b = np.array([(p.id, p.begin, p.end) for p in self.b.encode(text[1:], return_type="proto").pieces])
        a_ids, b_ids = np.array(a.ids), b[:, 0]
        a_own, b_own = self.a_bytes[a_ids], self.b_bytes[b_ids]
        if b"".join(a_own) != data or b"".join(b_own) != data:
            if len(units) == 2:
                self.lossy.add(units[1])
                self.known[units[1]] = ("", b"", 0, 0)
                return
            half = (len(units) + 1) // 2
            self._align(units[:half])
            self._align(units[:1] + units[half:])
            return
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_at = np.concatenate(([0], (1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)).cumsum()))
        a_ends = _token_ends(byte_at[np.array(a.offsets)], a_own)
        # These spans count bytes and leave out the blank that the model puts first.
        spans = b[:, 1:] + 1
        spans[0, 0] = 0
        b_ends = _token_ends(spans, b_own)

        # Between two neighbouring cuts lies exactly one token of each side, and each such stretch is a link.
        sides = np.zeros(len(data) + 1, np.uint8)
        sides[a_ends] = 1
        sides[b_ends] += 2
        cuts = sides.nonzero()[0]
        pairs = a_ids[a_ends.searchsorted(cuts)] << 32 | b_ids[b_ends.searchsorted(cuts)]
        # A group's tokens stand together, those of the first side before those of the second.
        shared = (sides == 3).nonzero()[0]
        a_group, b_group = shared.searchsorted(a_ends), shared.searchsorted(b_ends)
        a_last, b_last = sides[a_ends] == 3, sides[b_ends] == 3
        texts = np.empty(len(a_ids) + len(b_ids), object)
        texts[np.arange(len(a_ids)) + b_group.searchsorted(a_group)] = np.where(a_last, self.bar[a_ids], self.comma[a_ids])
        texts[np.arange(len(b_ids)) + a_group.searchsorted(b_group, "right")] = np.where(
            b_last, self.semicolon[b_ids], self.comma[b_ids])
        texts = texts.tolist()
        ends = np.fromiter(map(len, map(str.encode, units)), np.int64, len(units)).cumsum()
        at = [side.searchsorted(ends, "right") for side in (cuts, a_ends, b_ends)]
        codes, stops = pairs.tobytes(), (at[0] * pairs.itemsize).tolist()
        for k, (unit, i, i2, j, j2) in enumerate(zip(units[1:], *(e for side in at[1:] for e in (side.tolist(), side[1:].tolist())))):
            self.known[unit] = "".join(texts[i + j:i2 + j2])[:-1], codes[stops[k]:stops[k + 1]], i2 - i, j2 - j

    def learn(self, units: set[str]) -> None:
        """Align the units not yet known; afterwards ``known`` holds all of ``units``."""
        if len(self.known) > CACHED_UNITS:
            # Any few hundred texts hold most of the frequent words; those stay.
            self.known = {u: self.known[u] for u in units if u in self.known}
            self.lossy &= self.known.keys()
        new = units - self.known.keys()
        words = {u: u.rstrip(MARKS) for u in new if u[-1] in MARKS}
        ends = {u: (word, u[len(word):]) for u, word in words.items() if word and word[-1].isalpha()}
        new = (new - ends.keys()).union(*ends.values()) - self.known.keys()
        # Units without white space before them, or with some at their end, would merge with their neighbours.
        alone = {u for u in new if u[-1].isspace() or not u[0].isspace() or "▁" in u}
        for unit in alone:
            self._align([" x", unit])
        if new := list(new - alone):
            self._align([" x", *new])
        for unit, (word, mark) in ends.items():
            (g, p, a, b), (g2, p2, a2, b2) = self.known[word], self.known[mark]
            self.known[unit] = f"{g};{g2}", p + p2, a + a2, b + b2
            if word in self.lossy:
                self.lossy.add(unit)

    def forget_long(self, units: set[str]) -> None:
        """Long units are rarely met again and would fill the memory."""
        for unit in units:
            if len(unit) > CACHED_LENGTH:
                self.known.pop(unit, None)


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """One aligner for each pair of files and Python process."""
    if (byte_bpe, pieces) not in _ALIGNERS:
        _ALIGNERS[byte_bpe, pieces] = Aligner(byte_bpe, pieces)
    return _ALIGNERS[byte_bpe, pieces]


def aligned_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Rows (row, doc_id, n_a, n_b, n_groups, n_links, groups, links), one for each document.

    ``groups`` lists the ids of both sides between two bytes at which both have
    a cut, as ``a1,a2|b1;a3|b2``.  ``links`` holds each pair of ids that cover a
    common byte, with the number of times.  Null and empty texts, and texts that
    a tokenizer doesn't give back byte for byte, have no tokens.  Repeated rows
    and null ids stay, each with its own ``row``; other columns are not read.
    """
    doc_type = dict(docs.dtypes)["doc_id"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(byte_bpe, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                texts = [UNIT.findall(" " + t) if t else [] for t in part.column("text").to_pylist()]
                distinct = set().union(*texts)
                own.learn(distinct)
                counts, groups, pairs, times, ends = [], [], [], [], [0]
                for units in texts:
                    if units and own.lossy.isdisjoint(units):
                        text, codes, a, b = zip(*map(own.known.__getitem__, units))
                        codes = np.frombuffer(b"".join(codes), np.int64)
                        groups.append(";".join(text))
                        counts.append((sum(a), sum(b), groups[-1].count(";") + 1, len(codes)))
                        codes, n = np.unique(codes, return_counts=True)
                        pairs.append(codes)
                        times.append(n)
                    else:
                        groups.append("")
                        counts.append((0, 0, 0, 0))
                    ends.append(ends[-1] + (len(pairs[-1]) if groups[-1] else 0))
                own.forget_long(distinct)
                codes = np.concatenate(pairs or [np.empty(0, np.int64)])
                fields = [codes >> 32, codes & 0xFFFFFFFF, np.concatenate(times or [codes])]
                links = pa.StructArray.from_arrays([pa.array(f.astype(np.int32)) for f in fields], fields=list(LINKS))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), *map(pa.array, np.array(counts, np.int64).T),
                     pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)],
                    ["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        align, f"row long, doc_id {doc_type}, n_a long, n_b long, n_groups long, n_links long, groups string, "
               "links array<struct<a: int, b: int, times: int>>")


def pair_counts(tokens: DataFrame) -> DataFrame:
    """Rows (a, b, documents, best): how many documents link two ids, and whether no other b has more with this a."""
    counts = tokens.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents"))
    # An id meets at most the other vocabulary, which bounds each window.
    return counts.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def alignment_report(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Rows (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256), one for each document.

    ``n_best`` counts the links whose pair is the most frequent of its first id
    over all documents, ties included; ``count_sum`` adds up the number of
    documents behind each link.  An empty table gives an empty result; see
    ``aligned_tokens`` for odd rows.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.encode("groups", "UTF-8"), 256))
    tokens = written(aligned_tokens(docs, byte_bpe, pieces).withColumn("groups_sha256", digest).drop("groups"),
                     "token-links")
    counts = written(pair_counts(tokens), "pair-counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = tokens.select("row", F.inline("links")).join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return tokens.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
