"""Benchmark questions in training documents, even with other numbers and names.

Texts are reduced to templates: quantities (a number with its unit) and names
give way to typed placeholders.  Windows of template tokens are hashed and
joined with the benchmark's.  Where enough windows of an item stand in one
passage of a document, give or take a few words, what fills the placeholders is compared:
the same name in the item must always have the same counterpart in the
document.  That tells a re-parameterised question from chance likeness.
Windows with hardly a word say nothing once their numbers are gone, so lists of
numbers are no match for each other.  Items without a telling window, as very
short ones, are sought with their own numbers and names.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text, written

#: Stands for a line feed among the tokens.
LINE_END = "\0"
EDGE = re.compile(r"^\W+|\W+$")
NUMBER = re.compile(r"[-+$€£]?\d[\d.,:/]*(?:%|°?[a-zµ]{1,3})?")
UNITS = frozenset("""mm cm m km in ft yd mi inches feet yards miles meters metres kilometers kilometres
    mg g kg lb lbs oz grams kilograms pounds tons ml l liters litres gallons s sec seconds min minutes h hours days
    weeks months years km/h mph m/s hz khz mhz ghz w kw kwh v a j kj n pa °c °f percent % dollars euros usd eur
    cents""".split())
#: The low bits of a token's code tell what it may be; those of words and signs stay in the template.
CAPITAL, DIGITS, UNIT, SENTENCE_END, LOW = 1, 2, 4, 8, 15
NAME, QUANTITY, NEW_LINE, SIGN, WORD = 16, 32, 64 | SENTENCE_END, 128 | 16, 128
#: Marks what fills a placeholder at the start of a sentence, where it may be no name.
OPENER = "^"
MIX = 0x9E3779B97F4A7C15
#: Size of the filter that spares the join most windows of documents; it only lets too many through.
FILTER_BITS = 1 << 22
CACHED_TOKENS = 300_000
#: Share of words that a window needs to tell something without its numbers and names.
LEAST_WORDS = 3 / 8


class TokenCodes(dict):
    """Code of each token: a hash of the bare lower-case word, and flags."""

    def __missing__(self, token: str) -> int:
        if token.isalpha():
            bare, flags = token, 0
        else:
            bare = EDGE.sub("", token)
            flags = SENTENCE_END * (token[-1] in ".!?:")
            flags |= DIGITS * bool(NUMBER.fullmatch(token.lower().rstrip(".,;:!?)")))
        lower = bare.lower()
        flags |= CAPITAL * bare[:1].isupper() | UNIT * (lower in UNITS) | (WORD if bare else SIGN)
        code = NEW_LINE if token == LINE_END else xxhash.xxh64_intdigest(lower or token) & ~255 | flags
        # Frequent words come early, so what is known stays when the cache is full.
        if len(self) < CACHED_TOKENS:
            self[token] = code
        return code


_CODES = TokenCodes()


class Template(NamedTuple):
    """A text's tokens and, for each place of its template, the following."""

    tokens: list[str]
    codes: np.ndarray  #: Code of the word or placeholder.
    values: np.ndarray  #: Code of what the text has there.
    starts: np.ndarray  #: Where it begins among the tokens.
    opens: np.ndarray  #: Whether it opens a sentence.


def template(text: str, codes: TokenCodes = _CODES) -> Template:
    """Template of a text.

    A capitalised word that opens a sentence may be a name, so it gives way to
    a name's placeholder too.
    """
    tokens = text.replace("\n", f" {LINE_END} ").split()
    code = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    opens = np.concatenate(([True], code[:-1] & np.uint64(SENTENCE_END) != 0))[: len(code)]
    words = code != NEW_LINE
    if not words.all():
        code, opens = code[words], opens[words]
        tokens = [t for t in tokens if t != LINE_END]
    number = code & np.uint64(DIGITS) != 0
    capital = (code & np.uint64(CAPITAL) != 0) & ~number
    name = capital & ~opens
    before = lambda mask: np.concatenate(([False], mask[:-1]))[: len(mask)]
    unit = (code & np.uint64(UNIT) != 0) & before(number)
    value = code & np.uint64(~LOW & (1 << 64) - 1)
    kind = np.where(number, np.uint64(QUANTITY), np.where(capital, np.uint64(NAME), value))
    starts = np.flatnonzero(~(unit | name & before(name)))
    values = np.add.reduceat(value, starts) if len(starts) else value
    return Template(tokens, kind[starts], values, starts, opens[starts])


def window_hashes(codes: np.ndarray, window: int) -> np.ndarray:
    """Hash of every run of ``window`` codes."""
    n = max(0, len(codes) - window + 1)
    out, factor = np.zeros(n, np.uint64), 1
    for k in range(window):
        out += codes[k:k + n] * np.uint64(factor)
        factor = factor * MIX & (1 << 64) - 1
    out ^= out >> np.uint64(29)
    return out * np.uint64(MIX)


def telling_windows(own: Template, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window, and whether it has enough words to tell something without its numbers and names.

    The hash of one that has not is of what the text has there.
    """
    hashes = window_hashes(own.codes, window)
    words = np.concatenate(([0], np.cumsum(own.codes & np.uint64(SIGN) == WORD)))
    telling = (words[window:] - words[:-window] >= LEAST_WORDS * window)[: len(hashes)]
    return hashes if telling.all() else np.where(telling, hashes, window_hashes(own.values, window)), telling


def _fillers(own: Template, at: int, window: int) -> list[str]:
    """What fills the placeholders of a window."""
    ends = [*own.starts[at + 1:at + window].tolist(), own.starts[at + window] if at + window < len(own.starts) else None]
    return [OPENER * bool(own.opens[k] and own.codes[k] == NAME) + EDGE.sub("", " ".join(own.tokens[own.starts[k]:end]))
            for k, end in zip(range(at, at + window), ends) if own.codes[k] in (NAME, QUANTITY)]


def _item_windows(own: Template, window: int) -> list[tuple]:
    """Rows (at, hash, n, length, slots) of a benchmark item: its telling windows, else all, else the whole item."""
    length = len(own.codes)
    if length < window:
        return [(0, int(window_hashes(own.values, length).view(np.int64)[0]), 1, length, [])] if length else []
    hashes, telling = telling_windows(own, window)
    found = np.flatnonzero(telling if telling.any() else ~telling).tolist()
    return [(k, int(hashes.view(np.int64)[k]), len(found), window, _fillers(own, k, window)) for k in found]


def _text_windows(own: Template, window: int, wanted: np.ndarray, short: list[int]) -> list[tuple]:
    """The same rows of a document, for hashes in the filter ``wanted``; ``short`` has the lengths of short items."""

    def known(hashes: np.ndarray) -> np.ndarray:
        bit = hashes & np.uint64(FILTER_BITS - 1)
        return wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 != 0

    hashes = telling_windows(own, window)[0]
    out = [(k, int(hashes.view(np.int64)[k]), len(hashes), window, _fillers(own, k, window))
           for k in np.flatnonzero(known(hashes)).tolist()]
    for length in short:
        hashes = window_hashes(own.values, length)
        found = known(hashes)
        if 2 * length < window:
            # A few words may stand in any text; as sentences of their own they are the item.
            found &= own.opens[: len(hashes)] & np.append(own.opens[length:], True)[: len(hashes)]
        out += [(k, int(hashes.view(np.int64)[k]), len(hashes), length, []) for k in np.flatnonzero(found).tolist()]
    return out


def _windows(rows_of: Callable[[Template], list[tuple]]):
    """Windows of each text, by ``rows_of`` its template."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, tie, text in zip(batch["id"].astype(object).tolist(), batch["tie"].tolist(), batch["text"]):
                key = None if pd.isna(key) else int(key)
                out += [(key, tie, *row) for row in rows_of(template(text))]
            yield pd.DataFrame(out, columns=[c.split()[0] for c in SCHEMA.split(", ")]).astype({"id": "Int64"})

    return run


SCHEMA = "id long, tie long, at int, hash long, n int, length int, slots array<string>"


def _filter_bits(windows: DataFrame) -> np.ndarray:
    """Bits of the benchmark's window hashes; at most FILTER_BITS rows reach the driver."""
    at = windows.select(F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int").alias("bit")).distinct().toPandas()
    bits = np.zeros(FILTER_BITS, np.uint8)
    bits[at["bit"].to_numpy(dtype=np.int64)] = 1
    return np.packbits(bits, bitorder="little")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.5) -> DataFrame:
    """Rows (doc_id, text_hash, item_id, share, reworded) for each document and the item that it holds.

    ``share`` is the part of the item's windows found in place; ``reworded``
    tells that numbers or names differ.  Items of under ``window`` template
    tokens are found where a document has them word for word, those of under
    half as many only as sentences of their own.  Null and empty texts match
    nothing.
    Repeated documents give one row, null ids are kept apart by their texts'
    hash, and an empty table gives an empty result.
    """
    read = lambda rows, key: rows.select(F.col(key).cast("long").alias("id"), F.xxhash64("text").alias("tie"),
                                         whole_text().alias("text"))
    items = written(read(benchmark, "item_id").distinct().mapInPandas(
        _windows(lambda item: _item_windows(item, window)), SCHEMA), "benchmark-windows")
    wanted = _filter_bits(items)
    short = sorted(r.length for r in items.where(F.col("length") < window).select("length").distinct().collect())
    own = read(docs, "doc_id").mapInPandas(_windows(lambda doc: _text_windows(doc, window, wanted, short)), SCHEMA)
    pairs = own.alias("d").join(items.alias("i"), ["hash", "length"]).select(
        F.struct("d.id", "d.tie").alias("doc"), F.struct("i.id", "i.tie").alias("item"), F.col("i.n").alias("n"),
        (F.col("d.at") - F.col("i.at")).alias("shift"), F.col("i.at").alias("at"),
        F.arrays_zip(F.col("i.slots").alias("asked"), F.col("d.slots").alias("found")).alias("slots"))
    # A shift fixes one place of the document for each window of the item, so the sets are no longer than the item.
    shifts = pairs.groupBy("doc", "item", "shift").agg(F.first("n").alias("n"), F.collect_set(
        F.struct("at", "slots")).alias("found"))
    # Added and removed words move the rest of the item a little: windows of neighbouring shifts count together.
    # Passages overlap by half, so that shifts less than half a passage apart share one.
    half = F.floor(F.col("shift") / (window + F.floor(F.col("n") / 4)))
    windows = shifts.select("doc", "item", "n", "shift", F.size("found").alias("size"), F.explode(
        F.array(half, half + 1)).alias("passage"), "found").select("*", F.explode("found").alias("w"))
    places = windows.groupBy("doc", "item", "passage", "w.at").agg(
        F.first("n").alias("n"), F.max_by("w.slots", F.struct("size", "shift")).alias("slots")).groupBy(
            "doc", "item", "passage").agg(F.first("n").alias("n"), F.count(F.lit(1)).alias("hits"),
                                          F.array_distinct(F.flatten(F.collect_list("slots"))).alias("slots"))
    # One number may stand for several things in the item, so only names need the same counterpart everywhere;
    # words that open a sentence may be no names.
    names = F.filter("slots", lambda s: ~s["asked"].rlike(r"^[\d^]"))
    steady = F.size(names) == F.size(F.array_distinct(F.transform(names, lambda s: s["asked"])))
    leaks = places.where((F.col("hits") >= min_share * F.col("n")) & steady).withColumn(
        "reworded", F.exists("slots", lambda s: F.ltrim(s["asked"], F.lit(OPENER)) != F.ltrim(s["found"], F.lit(OPENER))))
    return leaks.groupBy("doc", "item").agg(F.max(F.col("hits") / F.col("n")).alias("share"), F.min("reworded").alias(
        "reworded")).select(F.col("doc.id").alias("doc_id"), F.col("doc.tie").alias("text_hash"),
                            F.col("item.id").alias("item_id"), "share", "reworded")


def without_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    leaks = benchmark_leaks(docs, benchmark, **options).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    marked = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_hash"))
    return marked.join(leaks, F.expr("doc_id <=> _id and text_hash = _hash"), "left_anti").select("doc.*")
