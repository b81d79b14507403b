"""Packing documents into training sequences with a fixed number of open windows.

Each task reads its own documents as a stream and keeps ``open_windows``
unfinished sequences.  A document fills whole sequences first; what remains
goes into the open window that it fits best.  If none has room, the fullest
is emitted, and a new one is opened.  When a task ends, its open windows are left over.
Leftovers of all tasks are then laid end to end, by prefix sums over the
tasks' totals, and cut at the sequence length, so padding does not grow with
the number of tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text, written
from sparetrace.llm.word_ids import encoder

PIECE = ("doc_id long, start long, length long, doc_tokens long, ids binary, ids_crc32 long,"
         " task int, window long, offset long, done boolean")
COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
ID_BYTES = 4


class OpenWindows:
    """Best-fit placement into a bounded number of unfinished sequences."""

    def __init__(self, length: int, count: int):
        self.length, self.count = length, count
        self.windows: dict[int, list] = {}
        self.used: dict[int, int] = {}
        self.next = 0

    def place(self, piece: tuple, size: int) -> tuple[int, list] | None:
        """Put a piece of ``size`` ids into a window; a window that is now full or had to go is returned."""
        fits = [(u, -w) for w, u in self.used.items() if u + size <= self.length]
        out = None
        if fits:
            at = -max(fits)[1]
        else:
            if len(self.used) >= self.count:
                out = self.take(max(self.used, key=self.used.get))
            at, self.next = self.next, self.next + 1
            self.windows[at], self.used[at] = [], 0
        self.windows[at].append((self.used[at], piece))
        self.used[at] += size
        return self.take(at) if self.used[at] == self.length else out

    def take(self, window: int) -> tuple[int, list]:
        del self.used[window]
        return window, self.windows.pop(window)


def _pack_task(path: str, end_id: int, length: int, open_windows: int, keep_ids: bool):
    """Packs one task's documents; only pieces of unfinished windows always carry their ids."""

    def rows(task: int, window: int, pieces: list, done: bool) -> list[tuple]:
        return [(doc, start, len(ids) // ID_BYTES, total, ids if keep_ids or not done else None, zlib.crc32(ids),
                 task, window, offset, done) for offset, (doc, start, total, ids) in pieces]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = encoder(path).encode, TaskContext.get().partitionId()
        end = end_id.to_bytes(ID_BYTES, "little")
        names = [c.split()[0] for c in PIECE.split(", ")]
        state = OpenWindows(length, open_windows)
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch["doc_id"].astype(object).tolist(), batch["text"]):
                ids = encode(text) + end
                total = len(ids) // ID_BYTES
                for start in range(0, total, length):
                    part = ids[start * ID_BYTES:(start + length) * ID_BYTES]
                    piece = (None if pd.isna(doc) else int(doc), start, total, part)
                    if len(part) == length * ID_BYTES:
                        closed = state.next, [(0, piece)]
                        state.next += 1
                    else:
                        closed = state.place(piece, len(part) // ID_BYTES)
                    if closed:
                        out += rows(task, *closed, True)
            yield pd.DataFrame(out, columns=names)
        yield pd.DataFrame([r for w in list(state.used) for r in rows(task, *state.take(w), False)], columns=names)

    return run


def _cut_leftovers(length: int, keep_ids: bool):
    """Cuts pieces, whose ``at`` is their place on the common axis, where a sequence ends."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                begin = 0
                while begin < r.length:
                    at = r.at + begin
                    size = min(r.length - begin, length - at % length)
                    ids = r.ids[begin * ID_BYTES:(begin + size) * ID_BYTES]
                    out.append((None if pd.isna(r.doc_id) else int(r.doc_id), r.start + begin, size, zlib.crc32(ids),
                                r.doc_tokens, -1 - at // length, at % length, ids if keep_ids else None))
                    begin += size
            yield pd.DataFrame(out, columns=[*COLUMNS, "ids"])

    return run


def packed_sequences(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096,
                     open_windows: int = 64, keep_ids: bool = True) -> DataFrame:
    """One row for each piece of a document in a sequence, with its ids (little-endian, 32 bits) if asked for.

    ``docs`` needs doc_id and text; every document ends in ``end_id``, so null
    and empty texts are one id long.  Pieces keep null and repeated doc_ids.
    ``sequence_id`` is unique, and negative for sequences merged from
    leftovers; ``offset`` is the piece's place in its sequence.  Only the last
    merged sequence and emitted windows may be short.  An empty table gives an
    empty result; other columns are not read.
    """
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    pieces = written(narrow.mapInPandas(_pack_task(tokenizer_path, end_id, length, open_windows, keep_ids), PIECE),
                     "packed-pieces")
    full = pieces.where("done").withColumn(
        "sequence_id", F.shiftleft(F.col("task").cast("long"), 40) + F.col("window"))
    rest = pieces.where("not done")
    # One row for each task: their number bounds both the window and the broadcast.
    tasks = rest.groupBy("task").agg(F.sum("length").alias("size")).select("task", F.coalesce(F.sum("size").over(
        Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    own = Window.partitionBy("task").orderBy("window", "offset").rowsBetween(Window.unboundedPreceding, 0)
    laid = (rest.withColumn("through", F.sum("length").over(own)).join(F.broadcast(tasks), "task")
            .withColumn("at", F.col("base") + F.col("through") - F.col("length"))
            .select("doc_id", "start", "length", "doc_tokens", "ids", "at"))
    merged = laid.mapInPandas(_cut_leftovers(length, keep_ids), "doc_id long, start long, length long, ids_crc32 long,"
                              " doc_tokens long, sequence_id long, offset long, ids binary")
    out = full.select(*COLUMNS, "ids").unionByName(merged)
    return out if keep_ids else out.drop("ids")
