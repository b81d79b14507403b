"""Token ids in length-delimited binary files with a separate offset index.

A record is framed as

    length of the payload (8 bytes) | masked CRC-32 of those 8 bytes (4)
    payload | masked CRC-32 of the payload (4) | line feed (1)

and a payload as one byte (1 if there is a doc_id), the doc_id (8 bytes) and
the ids in 2 or 4 bytes each.  All numbers are little-endian.  Spark's own
writer commits the files, so any file system that Spark reaches will do, and
a task that is run again leaves no second copy.  Files follow each other in
doc_id order, as do the records in each.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparetrace.llm.common import whole_text
from sparetrace.llm.word_ids import encoder

HEAD, KEY, TAIL = "<QI", "<Bq", "<IB"
HEAD_BYTES, KEY_BYTES, TAIL_BYTES = map(struct.calcsize, (HEAD, KEY, TAIL))
LINE_FEED = 10
INDEX = "file string, offset long, size long, doc_id long, n_tokens long, ids_crc32 long, before long"


def masked_crc(data: bytes) -> int:
    """CRC-32, rotated and shifted so that a checksum over checksums stays useful."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record without its closing line feed, which the writer adds."""
    size = struct.pack("<Q", len(payload))
    return size + struct.pack("<I", masked_crc(size)) + payload + struct.pack("<I", masked_crc(payload))


def frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of every record of a file; raises ValueError where a checksum fails."""
    at = 0
    while at < len(data):
        size, crc = struct.unpack_from(HEAD, data, at)
        if masked_crc(data[at:at + 8]) != crc:
            raise ValueError(f"broken length at byte {at}")
        payload = data[at + HEAD_BYTES:at + HEAD_BYTES + size]
        crc, last = struct.unpack_from(TAIL, data, at + HEAD_BYTES + size)
        if masked_crc(payload) != crc or last != LINE_FEED:
            raise ValueError(f"broken record at byte {at}")
        yield at, payload
        at += HEAD_BYTES + size + TAIL_BYTES


def write_records(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_bytes: int = 2) -> None:
    """Encode every text, append ``end_id`` and write the records under ``path`` in doc_id order.

    ``docs`` needs doc_id and text.  Null texts count as empty, null ids come
    first, and repeated ids are ordered by their text's hash.  ``id_bytes`` is
    2 for vocabularies of up to 65,536 ids, else 4.
    """

    @F.pandas_udf("binary")
    def framed(ids: pd.Series, texts: pd.Series) -> pd.Series:
        encode, end = encoder(tokenizer_path).encode, end_id.to_bytes(4, "little")
        out = []
        for doc, text in zip(ids, texts):
            key = struct.pack(KEY, 0, 0) if doc is None else struct.pack(KEY, 1, int(doc))
            out.append(frame(key + np.frombuffer(encode(text) + end, "<u4").astype(f"<u{id_bytes}").tobytes()))
        return pd.Series(out)

    rows = docs.select("doc_id", whole_text().alias("text"), F.xxhash64("text").alias("tie"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select(framed(F.col("doc_id").cast("string"), "text").cast("string").alias("value"))
     .write.option("lineSep", "\n").text(path))


def _files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select(F.col("path").alias("file"), "content"))


def build_index(spark: SparkSession, path: str, index_path: str, id_bytes: int = 2) -> None:
    """Read all record files back, check them and write where each record lies to ``index_path``."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["file"], batch["content"]):
                out, before = [], 0
                for at, payload in frames(data):
                    has_id, doc = struct.unpack_from(KEY, payload)
                    ids = np.frombuffer(payload, f"<u{id_bytes}", offset=KEY_BYTES)
                    out.append((file, at, len(payload), doc if has_id else None, len(ids),
                                zlib.crc32(ids.astype("<u4").tobytes()), before))
                    before += len(ids)
                frame_ = pd.DataFrame(out, columns=[c.split()[0] for c in INDEX.split(", ")])
                yield frame_.astype({"doc_id": "Int64"})

    files = _files(spark, path)
    files.mapInPandas(scan, INDEX).write.parquet(index_path)


def read_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Rows (doc_id, start, n_tokens, ids_crc32, file, offset, size); start counts the ids of all earlier documents."""
    rows = spark.read.schema(INDEX).parquet(index_path)
    # One row for each file: their number bounds both the window and the broadcast.
    # Longer names come later, as part numbers have more than five digits from 100,000 on.
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("ids")).select("file", F.coalesce(F.sum("ids").over(
        Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "file", "offset", "size")


def shuffled_records(spark: SparkSession, path: str, index_path: str, seed: int, id_bytes: int = 2) -> DataFrame:
    """Rows (place, doc_id, ids) of all records in a random order that ``seed`` fixes.

    The index sends each record's offset to the task that holds its file; only
    then are the records dealt out by their place in the new order.
    """
    wanted = read_index(spark, index_path).groupBy("file").agg(
        F.collect_list(F.struct("offset", "size", F.xxhash64(F.lit(seed), "file", "offset").alias("place"))).alias("at"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, at in zip(batch["content"], batch["at"]):
                rows = []
                for r in at:
                    payload = data[r["offset"] + HEAD_BYTES:r["offset"] + HEAD_BYTES + r["size"]]
                    has_id, doc = struct.unpack_from(KEY, payload)
                    rows.append((r["place"], doc if has_id else None,
                                 np.frombuffer(payload, f"<u{id_bytes}", offset=KEY_BYTES).astype(np.int32)))
                yield pd.DataFrame(rows, columns=["place", "doc_id", "ids"]).astype({"doc_id": "Int64"})

    rows = _files(spark, path).join(wanted, "file").mapInPandas(cut, "place long, doc_id long, ids array<int>")
    return rows.repartitionByRange("place").sortWithinPartitions("place")
