"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit shingle hash, set if it is
set in over half of the document's shingles.  Fingerprints that differ in at
most ``max_bits`` bits are linked.  Split into eight bytes, such a pair agrees
in all but ``max_bits`` of them, so every pair meets in a block that holds the
fingerprints with the same values in the other bytes.  The bytes left free
bound a block's distinct fingerprints, whatever the data hold, and each block
passes on a spanning set of links instead of all its pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text, written
from sparetrace.operators.journeys import connected_components

SEED = 42
BYTES = 8
WORD = re.compile(rb"[^ \t-\r]+")
#: Bits of each byte value, least significant first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
#: Larger blocks look up every change of up to max_bits free bits instead of comparing rows.
PAIRWISE_ROWS = 512


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Unsigned SimHash of a text; 0 for a text without words."""
    words = WORD.findall(text.encode("utf-8", "replace").lower())  # of bytes, lower() changes A-Z only
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends))[: len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())], dtype="<u8")
    cells = hashes.view(np.uint8).reshape(-1, BYTES) + np.arange(BYTES) * 256
    counts = np.bincount(cells.ravel(), minlength=BYTES * 256).reshape(BYTES, 256) @ BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fp``, the fingerprint of column ``text`` as a signed long; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn("fp", fingerprints(whole_text()))


def _block_links(values: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Links that connect what the pairs within ``max_bits`` of a block's distinct values connect."""
    left = np.ones(len(values), dtype=bool)
    masks = None
    if len(values) > PAIRWISE_ROWS:  # sorted look-ups of all changes of up to max_bits free bits
        free = np.bitwise_or.reduce(values ^ values[0])
        single = [1 << b for b in range(64) if int(free) >> b & 1]
        masks = np.array([sum(c) for n in range(1, max_bits + 1) for c in combinations(single, n)], dtype=np.uint64)
    for start in range(len(values)):
        if not left[start]:
            continue
        left[start] = False
        todo = [start]
        while todo:
            at = todo.pop()
            if masks is None:
                near = left & (np.bitwise_count(values ^ values[at]) <= max_bits)
                found = np.flatnonzero(near)
            else:
                wanted = values[at] ^ masks
                k = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
                found = np.unique(k[(values[k] == wanted) & left[k]])
            left[found] = False
            for k in found.tolist():
                yield int(values[at]), int(values[k])
                todo.append(k)


def _links_of_blocks(max_bits: int):
    """Reads rows (block, fp) sorted by both and yields each block's links."""

    def links(values: np.ndarray, cuts: np.ndarray) -> list[tuple[int, int]]:
        out = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a > 1:
                out += _block_links(values[a:b], max_bits)
        return out

    def as_rows(pairs: list[tuple[int, int]]) -> pd.DataFrame:
        both = np.array(pairs, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        return pd.DataFrame({"src": both[:, 0], "dst": both[:, 1]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.empty((0, 2), np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate((keys, batch[["mask", "rest"]].to_numpy(np.int64)))
            values = np.concatenate((values, batch["fp"].to_numpy(np.int64).view(np.uint64)))
            cuts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
            yield as_rows(links(values, cuts))  # the last block may go on in the next batch
            keys, values = keys[cuts[-1]:], values[cuts[-1]:]
        yield as_rows(links(values, np.array([0, len(values)])))

    def sorted_run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return run(batch for batch in batches if len(batch))

    return sorted_run


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (src, dst) that join distinct fingerprints ``fp`` as all pairs within ``max_bits`` would."""
    masks = []
    for free in combinations(range(BYTES), max_bits):
        mask = (1 << 64) - 1 - sum(0xFF << 8 * k for k in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    blocks = (fingerprints.select("fp", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
              .select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("rest"), "fp"))
    unsigned = F.col("fp").bitwiseXOR(F.lit(-(1 << 63)))
    return (blocks.repartition("mask", "rest").sortWithinPartitions("mask", "rest", unsigned)
            .mapInPandas(_links_of_blocks(max_bits), "src long, dst long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Rows (doc_id, text_hash, fp, root): documents of one group share ``root``.

    ``docs`` needs doc_id and text.  Null and empty texts have fingerprint 0
    and are linked like others.  Repeated rows stay repeated, an empty table
    gives an empty result and other columns are not read.
    """
    narrow = docs.select("doc_id", "text").withColumn("text_hash", F.xxhash64("text"))
    rows = written(with_fingerprints(narrow, shingle_words).drop("text"), "simhash-fingerprints")
    distinct = rows.groupBy("fp").agg(F.count(F.lit(1)).alias("copies"))
    roots = connected_components(docs.sparkSession, fingerprint_links(distinct, max_bits))
    return rows.join(roots, rows.fp == roots.node, "left").select(
        "doc_id", "text_hash", "fp", F.coalesce("root", "fp").alias("root"))


def near_duplicate_report(docs: DataFrame, **options) -> DataFrame:
    """Fingerprint in hexadecimal digits, and the smallest doc_id of the group, for every document."""
    rows = written(near_duplicates(docs, **options), "simhash-groups")
    smallest = rows.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rows.join(smallest, "root").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group: the one with the smallest doc_id (null ids last, then by text)."""
    rows = written(near_duplicates(docs, **options), "simhash-groups")
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("k"))
    kept = first.select(F.col("k.doc_id").alias("_id"), F.col("k.text_hash").alias("_hash"))
    marked = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return (marked.join(kept, F.expr("doc_id <=> _id and text_hash = _hash"), "left_semi")
            .dropDuplicates(["doc_id", "text_hash"]).select("doc.*"))
