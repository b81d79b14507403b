"""Exact nearest rows by inner product, with a table of distances to pivots.

A few far-apart vectors serve as pivots.  Rows are laid out in slabs of small
cells of neighbours, and the pivot table holds each cell's least and greatest
distance to every pivot.  By the triangle inequality a query's distances to the
same pivots then bound from below how far it is from any row of a cell, and so
bound the cell's scores from above.  Cells are evaluated in the order of these
bounds until none left can reach a query's k-th best score.  Nothing is
approximate: the pivots decide only how much work is saved.

The slabs are written once, without a shuffle.  Queries are sent out in blocks of
a fixed size; one pass over the slabs answers a block, and each task returns its
own k best rows for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparetrace.llm.common import written

PIVOTS = 32
#: Pivots are chosen among so many rows.
PIVOT_SAMPLE = 2048
CELL_ROWS = 256
QUERIES_AT_ONCE = 65_536
#: Queries that are compared with a cell in one matrix product.
GROUP_QUERIES = 512
#: Whole numbers up to this are exact in floating point.
EXACT = 2.0 ** 53


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(scale * x) of the usable vectors, short ones filled up with zeros.

    Without an id, with a missing or non-finite component, or too large for
    scores of 64 bits, a vector is left out.
    """
    keep = vectors.is_valid().to_numpy(False) & ids.is_valid().to_numpy(False)
    ids, vectors = ids.filter(pa.array(keep)), vectors.filter(pa.array(keep))
    values = np.floor(vectors.flatten().cast(pa.float64()).to_numpy(False) * scale)
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(ids), width))
    rows[np.arange(width) < lengths[:, None]] = values
    keep = np.isfinite(rows).all(1)
    keep[keep] = (rows[keep] ** 2).sum(1) < 2.0 ** 62
    return ids.to_numpy(False)[keep].astype(np.int64), rows[keep]


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of every row to every pivot."""
    square = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def far_apart(rows: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` rows, each the farthest from those before it."""
    chosen = rows[:1]
    nearest = np.full(len(rows), np.inf)
    while len(chosen) < min(count, len(rows)):
        nearest = np.minimum(nearest, distances(rows, chosen[-1:])[:, 0])
        chosen = np.vstack([chosen, rows[nearest.argmax()]])
    return chosen


def _slab(ids: np.ndarray, rows: np.ndarray, pivots: np.ndarray, copies: int) -> dict[str, bytes]:
    """Rows in cells of neighbours, with the pivot table of the cells.

    Of equal vectors only the ``copies`` smallest ids can be among the best.
    """
    order = np.lexsort((ids, *rows.T))
    ids, rows = ids[order], rows[order]
    new = np.ones(len(ids), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(1)
    repeated = ~new & np.concatenate(([False], ids[1:] == ids[:-1]))
    ids, rows, new = ids[~repeated], rows[~repeated], new[~repeated]
    first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    keep = np.arange(len(ids)) - first < copies
    ids, rows = ids[keep], rows[keep]
    table = distances(rows, pivots)
    order = np.lexsort((table.min(1), table.argmin(1)))
    ids, rows, table = ids[order], rows[order], table[order]
    starts = np.arange(0, len(ids), CELL_ROWS)
    limits = np.stack([np.minimum.reduceat(table, starts), np.maximum.reduceat(table, starts)])
    longest = np.maximum.reduceat((rows ** 2).sum(1), starts)
    small = np.abs(rows).max(initial=0) < 2 ** 15
    return {"ids": ids.tobytes(), "vectors": rows.astype(np.int16 if small else np.float64).tobytes(),
            "limits": limits.tobytes(), "longest": longest.tobytes(), "small": small}


class Best:
    """The k best (score, id) pairs of every query so far: higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), np.iinfo(np.int64).min)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in new pairs; a pair already there counts once."""
        touched = np.unique(query)
        query = np.concatenate([np.repeat(touched, self.k), query])
        score = np.concatenate([self.scores[touched].ravel(), score])
        ids = np.concatenate([self.ids[touched].ravel(), ids])
        order = np.lexsort((ids, ~score, query))
        query, score, ids = query[order], score[order], ids[order]
        empty = score == np.iinfo(np.int64).min
        new = np.ones(len(query), bool)
        new[1:] = (query[1:] != query[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1]) | empty[1:]
        query, score, ids = query[new], score[new], ids[new]
        rank = np.arange(len(query)) - query.searchsorted(query)
        top = rank < self.k
        self.scores[query[top], rank[top]] = score[top]
        self.ids[query[top], rank[top]] = ids[top]


def _search(slab: dict, own_ids: np.ndarray, queries: np.ndarray, to_pivots: np.ndarray, best: Best) -> None:
    """Compare a slab with all queries, cell by cell in the order of their bounds."""
    ids = np.frombuffer(slab["ids"], np.int64)
    if not len(ids):
        return
    rows = np.frombuffer(slab["vectors"], np.int16 if slab["small"] else np.float64).reshape(len(ids), -1).astype(float)
    longest = np.frombuffer(slab["longest"])
    least, greatest = np.frombuffer(slab["limits"]).reshape(2, len(longest), -1)
    exact = np.abs(rows).max(initial=0) * np.abs(queries).sum(1).max(initial=0) < EXACT
    squares = (queries ** 2).sum(1)
    for start in range(0, len(queries), GROUP_QUERIES):
        group = slice(start, start + GROUP_QUERIES)
        away = np.zeros((len(longest), len(queries[group])))
        for p in range(to_pivots.shape[1]):
            d = to_pivots[group, p]
            np.maximum(away, np.maximum(least[:, p, None] - d, d - greatest[:, p, None]), out=away)
        # |q - x|^2 = |q|^2 + |x|^2 - 2 q x; the margin covers rounding.
        total = squares[group] + longest[:, None]
        bound = (total - away ** 2) / 2 + 1e-6 * total + 1
        for cell in (-bound.max(1)).argsort(kind="stable"):
            worst = best.scores[group, -1]
            if bound[cell].max() < worst.min():
                continue
            open_ = (bound[cell] >= worst).nonzero()[0]
            if not len(open_):
                continue
            part = slice(cell * CELL_ROWS, (cell + 1) * CELL_ROWS)
            if exact:
                scores = (queries[group][open_] @ rows[part].T).astype(np.int64)
            else:
                scores = queries[group][open_].astype(np.int64) @ rows[part].T.astype(np.int64)
            q, r = ((scores >= worst[open_, None]) & (own_ids[group][open_, None] != ids[part])).nonzero()
            if len(q):
                best.add(start + open_[q], scores[q, r], ids[part][r])


def nearest_rows(vectors: DataFrame, queries: DataFrame, k: int, scale: int = 256, id_column: str = "vec_id",
                 column: str = "embedding") -> DataFrame:
    """Rows (query_id, rank, <id>, score): the k rows of highest inner product for every query row.

    Vectors are compared as whole numbers floor(scale * x), so scores are exact.
    Equal scores go by the smaller id.  Rows with the query's own id are left out;
    a repeated row counts once, and query rows that share an id get one answer.
    Vectors that are null or have a null or non-finite component take no part,
    and short ones are filled up with zeros.  With fewer than k other rows, all
    are returned; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    context = spark.sparkContext
    rows = vectors.select(F.col(id_column).alias("id"), F.col(column).alias("v"))
    asked = queries.select(F.col(id_column).alias("id"), F.col(column).alias("v"))
    width, n_queries = (rows.select(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0], asked.count())
    width = max(width, 1)
    if not n_queries:
        return spark.createDataFrame([], f"query_id long, rank int, {id_column} long, score long")
    sample = rows.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).toArrow().combine_chunks()
    found = whole_vectors(*(_chunk(sample, c) for c in ("id", "v")), scale, width)[1]
    pivots = context.broadcast(far_apart(found, PIVOTS) if len(found) else np.zeros((1, width)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, own = whole_vectors(batch.column("id"), batch.column("v"), scale, width)
            if len(ids):
                yield pa.RecordBatch.from_pylist([_slab(ids, own, pivots.value, k + 1)])

    slabs = written(rows.mapInArrow(build, "ids binary, vectors binary, limits binary, longest binary, small boolean"),
                    "vector-slabs")
    blocks = -(-n_queries // QUERIES_AT_ONCE)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    asked = written(asked.withColumn("block", block), "vector-queries") if blocks > 1 else asked.withColumn("block", F.lit(0))

    def answers(number: int) -> DataFrame:
        table = asked.where(F.col("block") == number).toArrow().combine_chunks()
        own_ids, own = whole_vectors(_chunk(table, "id"), _chunk(table, "v"), scale, width)
        to_pivots = distances(own, pivots.value)
        # Queries near the same pivot share their bounds.
        order = to_pivots.argmin(1).argsort(kind="stable")
        sent = context.broadcast((own_ids[order], own[order], to_pivots[order]))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, own, to_pivots = sent.value
            best = Best(len(ids), k)
            for batch in batches:
                for slab in batch.to_pylist():
                    _search(slab, ids, own, to_pivots, best)
            q, r = (best.scores > np.iinfo(np.int64).min).nonzero()
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(best.ids[q, r]), pa.array(best.scores[q, r])],
                                             ["query_id", id_column, "score"])

        return written(slabs.mapInArrow(search, f"query_id long, {id_column} long, score long"), "nearest-rows")

    found = answers(0)
    for number in range(1, blocks):
        found = found.unionByName(answers(number))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_column)
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_column, "score")


def _chunk(table: pa.Table, column: str) -> pa.Array:
    """A column of a table as one array."""
    data = table.column(column)
    return data.chunk(0) if data.num_chunks else pa.array([], data.type)
