"""Comparing the hashes of all chunks of a corpus, packed so that they take little more than their own bytes.

Texts are dealt into chunks of a few megabytes, hashes into buckets by their
highest bits. A chunk sends each distinct hash once, in one row for each bucket,
and a bucket tells every chunk which of its hashes others have as well. However
many texts share something, it is sent once per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 12 << 20


def pack(hashes: np.ndarray) -> bytes:
    """Sorted 64-bit hashes byte by byte, highest bytes first; these hardly differ, so they compress."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(">u8").ravel().astype(np.uint64)


def in_chunks(docs: DataFrame) -> tuple[DataFrame, int]:
    """``doc_id, text, chunk`` with the rows of a chunk in one partition, and the number of buckets that suits their size."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(-(-size // CHUNK_BYTES) or 1)).cast("int")
    return docs.select("doc_id", "text", chunk.alias("chunk")).repartition("chunk"), -(-size // BUCKET_BYTES) or 1


def to_buckets(chunk: int, hashes: np.ndarray, buckets: int) -> pa.Table:
    """The distinct hashes of a chunk, sorted, as one row for each bucket."""
    width = (1 << 64) // buckets + 1
    cuts = np.searchsorted(hashes, np.array([i * width for i in range(1, buckets)], np.uint64))
    parts = [(i, pack(part)) for i, part in enumerate(np.split(hashes, cuts)) if len(part)]
    return pa.table({
        "chunk": pa.array([chunk] * len(parts), pa.int32()), "bucket": pa.array([i for i, _ in parts], pa.int32()),
        "hashes": pa.array([p for _, p in parts], pa.binary())})


SENT = StructType([StructField("chunk", IntegerType()), StructField("bucket", IntegerType()), StructField("hashes", BinaryType())])
SHARED = StructType([StructField("chunk", IntegerType()), StructField("shared", BinaryType()), StructField("spread", BinaryType())])


def shared_hashes(sent: DataFrame) -> DataFrame:
    """``chunk, shared, spread``: hashes that other chunks have as well, and how widely each is spread.

    The spread is a byte: four times the binary logarithm of the number of chunks.
    """

    def compare(table: pa.Table) -> pa.Table:
        parts = [unpack(h.as_buffer()) for h in table["hashes"]]
        distinct, counts = np.unique(np.concatenate(parts), return_counts=True)
        shared, counts = distinct[counts > 1], (4 * np.log2(counts[counts > 1])).astype(np.uint8)
        rows = []
        for part in parts:
            place = np.minimum(np.searchsorted(shared, part), max(len(shared) - 1, 0))
            found = shared[place] == part if len(shared) else np.zeros(len(part), bool)
            rows.append((pack(part[found]), counts[place[found]].tobytes()))
        return pa.table({"chunk": table["chunk"], "shared": pa.array([a for a, _ in rows], pa.binary()),
                         "spread": pa.array([b for _, b in rows], pa.binary())})

    return sent.groupBy("bucket").applyInArrow(compare, SHARED)


def received(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The shared hashes of one chunk, sorted, and the spread of each."""
    hashes = np.concatenate([np.empty(0, np.uint64), *(unpack(s.as_buffer()) for s in answers["shared"])])
    spread = np.concatenate([np.empty(0, np.uint8), *(np.frombuffer(s.as_buffer(), np.uint8) for s in answers["spread"])])
    order = np.argsort(hashes)
    return hashes[order], spread[order]
