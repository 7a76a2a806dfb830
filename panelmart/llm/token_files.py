"""Documents as token files: one continuous stream of ids in a compact binary coding.

A file holds blocks of about a million ids. Each block ranks the ids that occur
in it by frequency and stores ranks instead of ids, so that common tokens take
one byte. A rank takes 1 to 4 whole bytes; how many is kept apart, in control
bytes that hold the lengths of four ranks each. A reader can thus look up a
block's lengths in a table and gather all ranks at once.

The files are Parquet, one row per block, so Spark writes and reads them on any
store and a task that is repeated replaces its own file.
"""

from __future__ import annotations

import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, LongType, StructField, StructType

from panelmart.llm.remembered import Remembered
from panelmart.llm.text_bytes import IS_SPACE, binary_array, column_slices, find_words, text_bytes
from panelmart.llm.word_bpe import word_parts

BLOCK_TOKENS = 1 << 20
#: Text that is looked up at once: each look-up reads all remembered pieces, so there should be few.
SLICE_BYTES = 3 << 20

#: Lengths of the four values that a control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit values."""
    lengths = 1 + (values >= 1 << 8) + (values >= 1 << 16) + (values >= 1 << 24)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = lengths - 1
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    return control, data


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that ``pack`` made these bytes from."""
    lengths = LENGTHS[control].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    values = data[starts].astype(np.uint32)
    for more in (1, 2, 3):
        longer = np.flatnonzero(lengths > more)
        if not len(longer):
            break
        values[longer] |= data[starts[longer] + more].astype(np.uint32) << np.uint32(8 * more)
    return values


def rank_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, most frequent first, and the place of each id in that list."""
    counts = np.bincount(ids)
    distinct = np.flatnonzero(counts)
    ordered = distinct[np.argsort(-counts[distinct], kind="stable")]
    rank = np.zeros(len(counts), np.uint32)
    rank[ordered] = np.arange(len(ordered))
    return ordered, rank[ids]


class WordEncoder:
    """Encodes words with a tokenizer whose tokens never span white space."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # such strings in a text are ordinary text
        self.remembered = Remembered(self.encode)

    def encode(self, pieces: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray]:
        """Ids of each piece as little-endian 32-bit integers. Many pieces are one text to the tokenizer, which is faster."""
        texts = pieces.cast(pa.large_string()).to_pylist()
        groups = [texts[at : at + 200] for at in range(0, len(texts), 200)]
        ids, counts = [], []
        for group, encoding in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False)):
            begins = np.cumsum([0, *(len(text) + 1 for text in group)])
            at = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
            counts.append(np.diff(np.searchsorted(at, begins)))
            ids.append(np.array(encoding.ids, "<u4"))
        ends = np.cumsum(np.concatenate([[0], *counts])) * 4
        return (binary_array(ends, np.concatenate([*ids, np.empty(0, "<u4")])),)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which later tasks use again."""
    return WordEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_json: str, end_id: int, path: str, ignores_case: bool = False,
                      parts_marks: bool = False) -> None:
    """Encode all documents in ascending doc_id order, each followed by ``end_id``, and write them to ``path``.

    The tokenizer must drop white space and never join what it separates;
    ``ignores_case`` says that it also puts A-Z in lower case, and ``parts_marks``
    that it never joins a letter and an ASCII mark behind it; both save work.
    Texts are encoded whole and without special tokens; null counts as empty, so
    such a document is just the end id. Documents without an id come first;
    those that share an id follow each other in no fixed order. Further columns
    are ignored. An empty table gives files without blocks.
    """
    id_type = docs.schema["doc_id"].dataType
    alike = np.where(IS_SPACE, 0x20, np.arange(256)).astype(np.uint8)  # bytes that make no difference to the tokenizer
    if ignores_case:
        alike[65:91] += 32

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, counts, ids, size = [], [], [], 0

        def block() -> pa.RecordBatch:
            table, ranks = rank_by_frequency(np.concatenate(ids))
            control, data = pack(ranks)
            lists = pa.array([pa.concat_arrays(doc_ids).to_pylist()], pa.list_(doc_ids[0].type))
            return pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([number], pa.int32()), lists,
                pa.array([np.concatenate(counts)], pa.list_(pa.int64())),
                *(pa.array([x.tobytes()], pa.binary()) for x in (table.astype("<u4"), control, data)),
            ], BLOCK_FIELDS)

        for batch in column_slices(batches, size=SLICE_BYTES):
            data, offsets = text_bytes(batch["text"])
            starts = find_words(data, offsets).starts
            data = alike[data]
            if parts_marks:
                starts = word_parts(data, np.append(starts, len(data)))
            first_word = np.searchsorted(starts, offsets)
            if len(starts):
                pieces = binary_array(np.concatenate([[0], starts[1:], [len(data)]]), data)  # words or their parts, with the space behind them
                (joined, ends), = encoder.remembered.joined(pieces, first_word)
                tokens = np.frombuffer(joined, "<u4")
                ends = ends // 4
            else:
                tokens, ends = np.empty(0, "<u4"), np.zeros(len(offsets), np.int64)
            ids.append(np.insert(tokens, ends[1:], end_id))
            counts.append(np.diff(ends) + 1)
            doc_ids.append(batch["doc_id"])
            size += len(ids[-1])
            if size >= BLOCK_TOKENS:
                yield block()
                number += 1
                doc_ids, counts, ids, size = [], [], [], 0
        if size:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, _block_schema(id_type)).write.parquet(path)


BLOCK_FIELDS = ["part", "block", "doc_ids", "counts", "ranked_ids", "control", "data"]


def _block_schema(id_type: DataType) -> StructType:
    types = [IntegerType(), IntegerType(), ArrayType(id_type), ArrayType(LongType()), BinaryType(), BinaryType(), BinaryType()]
    return StructType([StructField(name, kind) for name, kind in zip(BLOCK_FIELDS, types)])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each block's row, its ids and the offsets of its documents in them."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = {name: batch[name][row] for name in batch.schema.names}
            offsets = np.concatenate([[0], np.cumsum(np.asarray(block["counts"].values))])
            table, control, data = (np.frombuffer(block[k].as_buffer(), t) for k, t in
                                    (("ranked_ids", "<u4"), ("control", np.uint8), ("data", np.uint8)))
            yield block, table[unpack(control, data, int(offsets[-1]))], offsets


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, start, n_tokens, ids_crc32`` for each document.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of the document's ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocks.select("part", "block", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("size"))
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    in_part = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("block_start", F.coalesce(F.sum("size").over(in_part), F.lit(0))).join(parts, "part").select(
        "part", "block", (F.col("part_start") + F.col("block_start")).alias("first"))

    id_type = blocks.schema["doc_ids"].dataType.elementType
    schema = StructType([
        StructField("part", IntegerType()), StructField("block", IntegerType()), StructField("doc_id", id_type),
        StructField("offset", LongType()), StructField("n_tokens", LongType()), StructField("ids_crc32", LongType()),
    ])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, offsets in _unpacked(batches):
            count = len(offsets) - 1
            sums = [zlib.crc32(ids[start:end]) for start, end in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(count, block["part"].as_py(), np.int32)),
                pa.array(np.full(count, block["block"].as_py(), np.int32)),
                block["doc_ids"].values, pa.array(offsets[:-1]), pa.array(np.diff(offsets)), pa.array(sums, pa.int64()),
            ], schema.names)

    return blocks.mapInArrow(check, schema).join(starts, ["part", "block"]).select(
        "doc_id", (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id, ids`` with each document's ids, the end id included."""
    blocks = spark.read.parquet(path)
    schema = StructType([
        StructField("doc_id", blocks.schema["doc_ids"].dataType.elementType), StructField("ids", ArrayType(LongType()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, ids, offsets in _unpacked(batches):
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([block["doc_ids"].values, lists], schema.names)

    return blocks.mapInArrow(read, schema)
