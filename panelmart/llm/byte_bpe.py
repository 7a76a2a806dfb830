"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

Texts are split into pieces by character class, and each distinct piece is
encoded once per worker. Encoding is a recursive query: every piece starts as
rows of single-byte tokens; each step joins neighbouring tokens with the merge
table and contracts the leftmost pair of lowest rank in each piece, until no
pair is left to merge. Decoding joins tokens with their bytes and aggregates
them in order.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from panelmart.llm.remembered import Remembered
from panelmart.llm.text_bytes import (
    LETTER,
    NOTHING,
    SPACE,
    binary_array,
    character_classes,
    code_points,
    column_slices,
    text_bytes,
)

ENCODE = """
WITH RECURSIVE step(piece, place, token, next_place, next_token, unfinished) AS (
    SELECT piece, place, token, lead(place) OVER following, lead(token) OVER following, true
    FROM symbols WINDOW following AS (PARTITION BY piece ORDER BY place)
    UNION ALL
    (WITH pairs AS (
        SELECT step.*, (merged::BIGINT << 32) + place AS pair
        FROM step LEFT JOIN merges ON token_left = token AND token_right = next_token
        WHERE unfinished
    ), best AS (
        SELECT piece, min(pair) AS pair, min(pair) >> 32 AS merged,
               min(pair) & 4294967295 AS spot, arg_min(next_place, pair) AS absorbed
        FROM pairs GROUP BY piece
    ), contracted AS (
        SELECT piece, place, if(place = spot, best.merged::INTEGER, token) AS token, best.pair IS NOT NULL AS unfinished
        FROM pairs JOIN best USING (piece)
        WHERE best.pair IS NULL OR place <> absorbed
    )
    SELECT piece, place, token, lead(place) OVER following, lead(token) OVER following, unfinished
    FROM contracted WINDOW following AS (PARTITION BY piece ORDER BY place))
)
SELECT piece, place, token FROM step WHERE NOT unfinished
"""

DECODE = """
SELECT unhex(string_agg(vocabulary.hex, '' ORDER BY place)) AS bytes
FROM encoded JOIN vocabulary USING (token) GROUP BY piece ORDER BY piece
"""


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the text of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte offsets at which pieces start, in all texts.

    A piece is a contraction ('s 't 're 've 'm 'll 'd), a run of letters, of
    numbers or of other marks, each with one leading blank if there is one, or
    what is left of a run of white space.
    """
    if not len(data):
        return np.empty(0, np.int64)
    points = code_points(data)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    kind = character_classes()[points]
    text_start = np.zeros(len(points) + 1, bool)
    text_start[np.searchsorted(at_byte, offsets)] = True

    before = np.concatenate([[NOTHING], kind[:-1]]).astype(np.uint8)
    before[text_start[:-1]] = NOTHING
    after = np.concatenate([kind[1:], [NOTHING]]).astype(np.uint8)
    after[text_start[1:]] = NOTHING
    blank_before = np.concatenate([[False], points[:-1] == 0x20]) & (before == SPACE)

    spaces = kind == SPACE
    starts = (kind != before) & ~blank_before
    starts |= spaces & (after != SPACE) & (after != NOTHING)  # the last of a run, before something else

    quotes = np.flatnonzero((points == 0x27) & starts & (after == LETTER))
    if len(quotes):
        padded = np.concatenate([points, [0, 0]])
        first, second = padded[quotes + 1], padded[quotes + 2]
        second = np.where(text_start[np.minimum(quotes + 2, len(points))], 0, second)
        length = np.where(np.isin(first, [ord(c) for c in "stmd"]), 1, 0)
        for pair in ("re", "ve", "ll"):
            length[(first == ord(pair[0])) & (second == ord(pair[1]))] = 2
        quotes, length = quotes[length > 0], length[length > 0]
        starts[quotes + 1] = False
        rest = quotes + 1 + length
        starts[rest[rest < len(points)]] = True
    return at_byte[starts]


class ByteBpe:
    """Encodes pieces by the merges that a table of ranks implies, and decodes them again."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        merges = [
            (left, right, rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        ]
        columns = [pa.array(c, pa.int32()) for c in zip(*merges)] if merges else [pa.array([], pa.int32())] * 3
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "120MB"})
        self._create("merges", pa.table(columns, ["token_left", "token_right", "merged"]))
        self._create("vocabulary", pa.table({
            "token": pa.array(list(ranks.values()), pa.int32()), "hex": [token.hex() for token in ranks]}))
        self.byte_tokens = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.remembered = Remembered(self.encode, at_once=20_000)

    def _create(self, name: str, rows: pa.Table) -> None:
        self.database.register("rows", rows)
        self.database.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM rows")
        self.database.unregister("rows")

    def encode(self, pieces: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, pa.LargeBinaryArray]:
        """Tokens of each piece as little-endian 32-bit integers, and the bytes that these decode to."""
        data, offsets = text_bytes(pieces)
        lengths = np.diff(offsets)
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths)
        place = (np.arange(len(data)) - np.repeat(offsets[:-1], lengths)).astype(np.int32)
        self._create("symbols", pa.table({"piece": piece, "place": place, "token": self.byte_tokens[data]}))
        self.database.execute(f"CREATE OR REPLACE TABLE encoded AS {ENCODE}")
        encoded = self.database.sql("SELECT piece, token FROM encoded ORDER BY piece, place").fetchnumpy()
        counts = np.bincount(encoded["piece"], minlength=len(pieces))
        ends = np.concatenate([[0], np.cumsum(counts * 4)])
        tokens = binary_array(ends, np.ascontiguousarray(encoded["token"], "<u4"))
        decoded = self.database.sql(DECODE).to_arrow_table()["bytes"].cast(pa.large_binary()).combine_chunks()
        return tokens, decoded if isinstance(decoded, pa.Array) else pa.concat_arrays(decoded.chunks)


@functools.lru_cache(maxsize=1)
def _encoder(rank_lines: bytes) -> ByteBpe:
    """The worker's encoder, which later tasks use again."""
    return ByteBpe(parse_ranks(rank_lines))


def encode_documents(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, ids, decoded`` (both binary).

    ``ids`` are the text's tokens as little-endian unsigned 32-bit integers,
    each piece of the text encoded by itself and without special tokens;
    ``decoded`` is what they decode to. ``rank_lines`` is the content of a rank
    file in which every byte has a rank. Null and empty texts have no tokens.
    Whole texts are encoded; the time for a run of one kind of character grows
    with the square of its length. Repeated rows and further columns make no difference.
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType),
        StructField("ids", BinaryType(), False),
        StructField("decoded", BinaryType(), False),
    ])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded in _encoded(batches, rank_lines):
            yield pa.RecordBatch.from_arrays([doc_ids, ids.cast(pa.binary()), decoded.cast(pa.binary())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def token_digests(docs: DataFrame, rank_lines: bytes) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of what ``encode_documents`` returns, made in place."""
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType),
        StructField("n_tokens", LongType(), False),
        StructField("ids_sha256", StringType(), False),
        StructField("decoded_sha256", StringType(), False),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, decoded in _encoded(batches, rank_lines):
            yield pa.RecordBatch.from_arrays([
                doc_ids,
                pa.array(np.diff(text_bytes(ids)[1]) // 4),
                pa.array(_sha256(ids)),
                pa.array(_sha256(decoded)),
            ], schema.names)

    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def _sha256(values: pa.LargeBinaryArray) -> list[str]:
    data, offsets = text_bytes(values)
    return [hashlib.sha256(data[start:end]).hexdigest() for start, end in zip(offsets, offsets[1:])]


def _encoded(batches: Iterator[pa.RecordBatch], rank_lines: bytes
             ) -> Iterator[tuple[pa.Array, pa.LargeBinaryArray, pa.LargeBinaryArray]]:
    """Ids, tokens and decoded bytes of the documents, some at a time."""
    encoder = _encoder(rank_lines)
    for batch in column_slices(batches):
        data, offsets = text_bytes(batch["text"])
        starts = piece_starts(data, offsets)
        pieces = binary_array(np.append(starts, len(data)), data)
        # Pieces follow each other without gaps, so the documents' tokens and bytes lie side by side already.
        yield batch["doc_id"], *(
            binary_array(ends, joined) for joined, ends in encoder.remembered.joined(pieces, np.searchsorted(starts, offsets))
        )
