"""Which tokens of two tokenizers cover the same bytes, and how often ids are linked in a whole corpus.

Both tokenizers cut a text where a blank follows something else, so the unit
from one such blank to the next has the same tokens wherever it stands; each
distinct unit is aligned once per worker.

Very long texts are cut into byte ranges that several tasks align. A range knows
its units only between its first and last cut, so it yields a fragment: bytes of
an open head, closed groups, and bytes of an open tail. Two neighbouring
fragments make one by aligning what meets between them. Since the order of these
steps does not matter, fragments are combined as a tree.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType

from panelmart.llm.packed_hashes import pack, unpack
from panelmart.llm.remembered import Remembered
from panelmart.llm.shared import stored
from panelmart.llm.text_bytes import binary_array, column_slices, release_memory, text_bytes

#: Longer texts are cut into ranges of this size.
RANGE_BYTES = 1 << 17
#: So many neighbouring fragments are combined in one step of the tree.
FRAGMENTS_AT_ONCE = 16
#: Documents are compared with the corpus's links in blocks with so many bytes of text.
BLOCK_BYTES = 32 << 20
#: Links of so many bytes, packed, are looked up at once; the arrays made from them take 50 to 100 times this.
LINK_BYTES = 1 << 20
#: So many units at most are one text to the tokenizers, which is faster.
UNITS_AT_ONCE = 400


def after_mark(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the character before each place is surely not white space; some rare marks count as doubtful."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    third, second, last = padded[at], padded[at + 1], padded[at + 2]
    doubtful = (second == 0xC2) | (third == 0xE3) & (second == 0x80) | (third == 0xE1) & (second == 0x9A) | (
        (third == 0xE2) & ((second == 0x80) | (second == 0x81)))
    return (last > 0x20) & (last < 0x7F) | (last >= 0x80) & ~doubtful


def unit_starts(data: np.ndarray) -> np.ndarray:
    """Places of all blanks that follow something other than white space."""
    blanks = np.flatnonzero(data == 0x20)
    return blanks[after_mark(data, blanks) & (blanks > 0)]


def sorted_union(*parts: np.ndarray) -> np.ndarray:
    """The distinct values of arrays that are in ascending order, which merging finds faster than hashing."""
    merged = np.sort(np.concatenate(parts), kind="stable")
    distinct = np.ones(len(merged), bool)
    distinct[1:] = merged[1:] != merged[:-1]
    return merged[distinct]


@dataclass(frozen=True)
class Groups:
    """Closed groups: numbers of A tokens, B tokens, groups and faulty units; ids as text; distinct links and how often each occurs."""

    numbers: np.ndarray
    text: bytes
    pairs: np.ndarray
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        pairs, place = np.unique(np.concatenate([self.pairs, other.pairs]), return_inverse=True)
        links = np.bincount(place, np.concatenate([self.links, other.links]), len(pairs)).astype(np.int64)
        return Groups(self.numbers + other.numbers, self.text + other.text, pairs, links)


NO_GROUPS = Groups(np.zeros(4, np.int64), b"", np.empty(0, np.int64), np.empty(0, np.int64))


@dataclass(frozen=True)
class Fragment:
    """A byte range of a text: what precedes its first unit, its closed groups, and its last unit (None: it has no units)."""

    head: bytes
    closed: Groups
    tail: bytes | None


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 itself, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Aligner:
    """Aligns the tokens of a byte-level BPE (A) and a piece model with byte fallback (B), which adds a leading blank."""

    def __init__(self, byte_level_json: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.byte_level = Tokenizer.from_str(byte_level_json)
        self.byte_level.encode_special_tokens = True  # such strings in a text are ordinary text
        self.pieces = SentencePieceProcessor(model_proto=piece_model)
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = json.loads(byte_level_json)["model"]["vocab"]
        self.bytes_a = {number: bytes(letters[letter] for letter in token) for token, number in vocabulary.items()}
        self.bytes_b = {
            number: bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.pieces.id_to_piece, range(self.pieces.get_piece_size())))
        }
        self.blank = self.pieces.piece_to_id("▁")
        self.remembered = Remembered(self.encode, most=24 << 20, at_once=10_000)  # what a unit yields takes much memory

    def tokens(self, data: bytes, cuts: list[int]) -> tuple[list[np.ndarray], np.ndarray]:
        """A ids and their ends, B ids and their ends in ``data``, each range between cuts by itself; and which ranges failed.

        A range fails, and has no tokens, if either tokenizer's tokens do not spell it.
        """
        texts = [data[start:end] for start, end in zip(cuts, cuts[1:])]
        found_a = [e.ids for e in self.byte_level.encode_batch([t.decode() for t in texts], add_special_tokens=False)]
        found_b = self.pieces.encode([t[1:].decode() for t in texts], num_threads=1)
        found_b = [b if len(text) > 1 else [self.blank] for text, b in zip(texts, found_b)]  # an empty text gets no blank
        failed = np.zeros(len(texts), bool)
        columns: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in range(4)]
        for i, (text, a, b) in enumerate(zip(texts, found_a, found_b)):
            spelled_a, spelled_b = [self.bytes_a[t] for t in a], [self.bytes_b[t] for t in b]
            if b"".join(spelled_a) != text or b"".join(spelled_b) != text:
                failed[i] = True
                continue
            for column, values in zip(columns, (a, np.cumsum([*map(len, spelled_a)]) + cuts[i],
                                                b, np.cumsum([*map(len, spelled_b)]) + cuts[i])):
                column.append(np.array(values, np.int64))
        return [np.concatenate(c) for c in columns], failed

    def encode(self, units: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, pa.LargeBinaryArray, pa.LargeBinaryArray]:
        """For each unit: its four numbers, its groups as text with ``;`` behind each, and the id pair of each link."""
        data, offsets = text_bytes(units)
        # Units that may end in white space are texts of their own: the next unit's blank would join it.
        tight = after_mark(data, offsets[1:])
        cut_after = ~tight | (np.arange(len(units)) % UNITS_AT_ONCE == UNITS_AT_ONCE - 1)
        cuts = sorted_union(offsets[:1], offsets[1:][cut_after], offsets[-1:])
        found, failed = self.tokens(data.tobytes(), cuts.tolist())
        if failed.any():  # one by one, so that only the units at fault fail
            inside = np.searchsorted(cuts, offsets[1:-1], side="right") - 1
            cuts = sorted_union(cuts, offsets[1:-1][failed[inside]])
            found, failed = self.tokens(data.tobytes(), cuts.tolist())
        a, ends_a, b, ends_b = found
        faulty = np.diff(np.searchsorted(cuts[:-1][failed], offsets))

        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        segments = sorted_union(ends_a, ends_b)  # each is where one A token and one B token overlap
        links = a[np.searchsorted(ends_a, segments)] << 32 | b[np.searchsorted(ends_b, segments)]
        counts = [np.diff(np.searchsorted(ends, offsets, side="right")) for ends in (ends_a, ends_b, shared)]
        numbers = np.stack([*counts, faulty], axis=1).astype(np.int64)

        # The ids of a group's A tokens, then those of its B tokens, each with the mark that follows it.
        last = [np.isin(ends, shared, assume_unique=True) for ends in (ends_a, ends_b)]
        group = np.concatenate([np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)])
        order = np.lexsort((np.repeat([0, 1], [len(a), len(b)]), group))
        marks = np.concatenate([np.where(last[0], "|", ","), np.where(last[1], ";", ",")])[order]
        written = pc.binary_join_element_wise(
            pa.array(np.concatenate([a, b])[order]).cast(pa.string()), pa.array(marks, pa.string()), "").cast(pa.large_binary())
        letters, places = text_bytes(written)
        tokens_before = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        return (
            binary_array(np.arange(len(units) + 1) * 32, np.ascontiguousarray(numbers)),
            binary_array(places[tokens_before], letters),
            binary_array(np.searchsorted(segments, offsets, side="right") * 8, links),
        )

    def groups(self, data: np.ndarray, starts: np.ndarray, first: np.ndarray) -> list[Groups]:
        """The closed groups of several texts, whose units begin at ``starts``; a text's first unit is ``first``."""
        units = binary_array(np.append(starts, len(data)), data)
        (numbers, number_ends), (text, text_ends), (links, link_ends) = self.remembered.joined(units, first)
        sums = np.concatenate([np.zeros((1, 4), np.int64), np.cumsum(np.frombuffer(numbers, np.int64).reshape(-1, 4), axis=0)])
        sums = np.diff(sums[number_ends // 32], axis=0)
        written, links, link_ends = text.tobytes(), np.frombuffer(links, np.int64), link_ends // 8
        out = []
        for i, total in enumerate(sums):
            pairs, counts = np.unique(links[link_ends[i] : link_ends[i + 1]], return_counts=True)
            out.append(Groups(total, written[text_ends[i] : text_ends[i + 1]], pairs, counts))
        return out

    def closed(self, data: np.ndarray, offsets: np.ndarray) -> list[Groups]:
        """The groups of whole texts; each starts with a blank or is empty."""
        starts = sorted_union(unit_starts(data), offsets[:-1][np.diff(offsets) > 0])
        return self.groups(data, starts, np.searchsorted(starts, offsets))

    def fragment(self, text: bytes) -> Fragment:
        """The fragment of a byte range, of which neither end need be the end of a unit."""
        data = np.frombuffer(text, np.uint8)
        starts = unit_starts(data)
        if not len(starts):
            return Fragment(text, NO_GROUPS, None)
        first, last = starts[0], starts[-1]
        middle = self.closed(data[first:last], np.array([0, last - first]))[0]
        return Fragment(text[:first], middle, text[last:])

    def joined(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        if left.tail is None:
            return Fragment(left.head + right.head, right.closed, right.tail)
        if right.tail is None:
            return Fragment(left.head, left.closed, left.tail + right.head)
        return Fragment(left.head, left.closed + self.whole(left.tail + right.head) + right.closed, right.tail)

    def whole(self, text: bytes) -> Groups:
        return self.closed(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0]


@functools.lru_cache(maxsize=1)
def _aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """The worker's aligner, which later tasks use again."""
    return Aligner(byte_level_json, piece_model)


GROUPS = [
    StructField("n_a", LongType()), StructField("n_b", LongType()), StructField("n_groups", LongType()), StructField("faulty", LongType()),
    StructField("groups", StringType()), StructField("pairs", BinaryType()), StructField("links", BinaryType())]
FRAGMENT = StructType([StructField("row", LongType()), StructField("range", IntegerType()), *GROUPS,
                       StructField("head", BinaryType()), StructField("tail", BinaryType())])


def _columns(found: list[Groups]) -> list[pa.Array]:
    numbers = np.array([g.numbers for g in found], np.int64).reshape(-1, 4)
    return [
        *(pa.array(numbers[:, i]) for i in range(4)), pa.array([g.text for g in found], pa.binary()).cast(pa.string()),
        pa.array([pack(g.pairs) for g in found], pa.binary()), pa.array([g.links.astype("<u4").tobytes() for g in found], pa.binary())]


def _groups(row: dict) -> Groups:
    return Groups(np.array([row[f.name] for f in GROUPS[:4]], np.int64), row["groups"].encode(),
                  unpack(row["pairs"]).astype(np.int64), np.frombuffer(row["links"], "<u4").astype(np.int64))


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per row of ``docs``, written to the shared folder: ``doc_id, n_a, n_b, n_groups, groups, pairs, links, block``.

    The text, with a blank before it, is encoded by A (``byte_level_json``, the
    content of a byte-level BPE's file) and B (``piece_model``, the content of a
    piece model with byte fallback that adds that blank itself). Places where
    tokens of both end cut them into groups; ``groups`` writes each as
    ``a1,a2|b1`` and puts ``;`` between them. A link is a pair of an A and a B
    token that share a byte: ``pairs`` holds the distinct id pairs and ``links``
    how often each occurs, packed for ``link_counts``, as is ``block``.

    Null and empty texts, and those that the tokens of A or B do not spell,
    have no tokens, groups or links. Repeated rows are documents like any
    other; further columns are ignored.
    """
    spark, id_field = docs.sparkSession, StructField("doc_id", docs.schema["doc_id"].dataType)
    texts = docs.select("doc_id", F.when(F.col("text") != "", F.concat(F.lit(" "), "text")).otherwise("").alias("text"))
    is_long = F.octet_length("text") > range_bytes

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, size, task = _aligner(byte_level_json, piece_model), 0, TaskContext.get().partitionId() << 32
        for batch in column_slices(batches):
            data, offsets = text_bytes(batch["text"])
            found = _columns(aligner.closed(data, offsets))
            blocks = pa.array(task + (size + offsets[:-1]) // BLOCK_BYTES)
            size += len(data)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found, blocks], short_schema.names)

    short_schema = StructType([id_field, *GROUPS, StructField("block", LongType())])
    rows = texts.where(~is_long).mapInArrow(align, short_schema)

    # Row numbers are written down before anything depends on them.
    long_texts = stored(texts.where(is_long).select(F.monotonically_increasing_id().alias("row"), "*"), "long-texts")
    longest = long_texts.agg(F.max(F.octet_length("text"))).first()[0]
    if longest:
        fragments = _fragments(long_texts, byte_level_json, piece_model, range_bytes, longest)
        rows = rows.unionByName(
            long_texts.select("row", "doc_id").join(fragments, "row").withColumn("block", -1 - F.col("row")).select(short_schema.names))
    return stored(_without_faulty(rows), "aligned-tokens")


def _without_faulty(rows: DataFrame) -> DataFrame:
    """No tokens for texts with faulty units, and the last group without the mark behind it."""
    right = F.col("faulty") == 0
    return rows.select(
        "doc_id", *(F.when(right, F.col(name)).otherwise(0).alias(name) for name in ("n_a", "n_b", "n_groups")),
        F.when(right, F.expr("left(groups, greatest(length(groups) - 1, 0))")).otherwise("").alias("groups"),
        *(F.when(right, F.col(name)).otherwise(F.lit(b"")).alias(name) for name in ("pairs", "links")), "block")


def _fragments(texts: DataFrame, byte_level_json: str, piece_model: bytes, range_bytes: int, longest: int) -> DataFrame:
    """``row`` and the groups of each of the very long texts, aligned in ranges and put together as a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                at = np.arange(0, len(data), range_bytes)
                while (inside := data[at] & 0xC0 == 0x80).any():  # ranges begin with whole characters
                    at[inside] -= 1
                for number, (start, end) in enumerate(zip(at, [*at[1:], len(data)])):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row], pa.int64()), pa.array([number], pa.int32()),
                        pa.array([data[start:end].tobytes()], pa.binary())], ["row", "range", "text"])

    def as_rows(rows: list[int], ranges: list[int], found: list[Fragment]) -> list[pa.Array]:
        return [pa.array(rows, pa.int64()), pa.array(ranges, pa.int32()), *_columns([f.closed for f in found]),
                pa.array([f.head for f in found], pa.binary()), pa.array([f.tail for f in found], pa.binary())]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_json, piece_model)
        for batch in batches:
            for row, number, text in zip(*(batch[name].to_pylist() for name in ("row", "range", "text"))):
                yield pa.RecordBatch.from_arrays(as_rows([row], [number], [aligner.fragment(text)]), FRAGMENT.names)

    def combine(table: pa.Table) -> pa.Table:
        aligner = _aligner(byte_level_json, piece_model)
        rows = table.sort_by("range").to_pylist()
        whole = functools.reduce(aligner.joined, [Fragment(r["head"], _groups(r), r["tail"]) for r in rows])
        return pa.Table.from_arrays(
            as_rows([rows[0]["row"]], [rows[0]["range"] // FRAGMENTS_AT_ONCE], [whole]), FRAGMENT.names)

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level_json, piece_model)
        for batch in batches:
            for row in batch.to_pylist():
                # What precedes the first unit start belongs to the unit that the text begins with.
                ends = [aligner.whole(row["head"]), _groups(row), aligner.whole(row["tail"] or b"")]
                yield pa.RecordBatch.from_arrays([pa.array([row["row"]], pa.int64()), *_columns([ends[0] + ends[1] + ends[2]])],
                                                 ["row", *(f.name for f in GROUPS)])

    ranges = texts.select("row", "text").mapInArrow(cut, "row long, range int, text binary")
    fragments, count = ranges.repartition("row", "range").mapInArrow(align, FRAGMENT), -(-longest // range_bytes) + 1
    while count > 1:
        fragments = fragments.groupBy("row", F.floor(F.col("range") / FRAGMENTS_AT_ONCE)).applyInArrow(combine, FRAGMENT)
        count = -(-count // FRAGMENTS_AT_ONCE)
    return fragments.mapInArrow(close, StructType([FRAGMENT["row"], *GROUPS]))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, groups, n_links, n_best, count_sum`` from what ``align_tokens`` returns.

    An id pair's count is the number of links of all documents that hold it.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` is how
    many of them no other A id exceeds with the same B id.

    Documents meet the counts in blocks: each sends its distinct pairs once, so
    the most common pair travels no more often than there are blocks.
    """
    spark = aligned.sparkSession

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for rows in (part for batch in batches for part in _link_slices(batch)):
            blocks = np.asarray(rows["block"])
            for block in np.unique(blocks):
                rows_of_block = rows.filter(pa.array(blocks == block))
                pairs, place = np.unique(_joined_pairs(rows_of_block)[0], return_inverse=True)
                counts = np.bincount(place, _joined_links(rows_of_block), len(pairs)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(pairs), block)), pa.array(pairs), pa.array(counts)], ["block", "pair", "links"])

    sent = aligned.select("block", "pairs", "links").mapInArrow(sums, "block long, pair long, links long")
    sent = stored(sent.groupBy("block", "pair").agg(F.sum("links").alias("links")), "links-of-blocks")
    same_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    totals = sent.groupBy("pair").agg(F.sum("links").alias("total")).withColumn("best", F.col("total") == F.max("total").over(same_b))
    answers = sent.select("block", "pair").join(totals, "pair")

    schema = StructType([
        *(aligned.schema[name] for name in ("doc_id", "n_a", "n_b", "n_groups", "groups")),
        *(StructField(name, LongType()) for name in ("n_links", "n_best", "count_sum"))])

    def look_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        release_memory()
        order = np.argsort(np.asarray(answers["pair"]))
        pair, total, best = (np.asarray(answers[name])[order] for name in ("pair", "total", "best"))
        return pa.Table.from_arrays(
            [*(texts[name] for name in schema.names[:5]), *map(pa.array, links_of_texts(texts, pair, total, best))], schema.names)

    return aligned.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(look_up, schema)


def links_of_texts(texts: pa.Table, pair: np.ndarray, total: np.ndarray, best: np.ndarray) -> np.ndarray:
    """Three rows with a value for each text: its links, those whose id pair is ``best``, and the sum of their pairs' totals."""
    found = [np.empty((3, 0), np.int64)]
    for rows in (part for batch in texts.select(["pairs", "links"]).to_batches() for part in _link_slices(batch)):
        pairs, ends = _joined_pairs(rows)
        links = _joined_links(rows)
        place = np.searchsorted(pair, pairs)
        found.append(np.stack([
            np.diff(np.concatenate([[0], np.cumsum(values)])[ends]) for values in (links, links * best[place], links * total[place])]))
    return np.concatenate(found, axis=1)


def _link_slices(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows in runs with about ``LINK_BYTES`` of packed pairs and links each."""
    size = np.asarray(pc.binary_length(rows["pairs"])).astype(np.int64) + np.asarray(pc.binary_length(rows["links"]))
    cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(size) // LINK_BYTES)) + 1), rows.num_rows]
    return (rows.slice(start, end - start) for start, end in zip(cuts, cuts[1:]))


def _joined_pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of each text one after the other, and where each text's begin (one more than texts)."""
    pairs = [unpack(value.as_buffer()).astype(np.int64) for value in rows["pairs"]]
    return np.concatenate([np.empty(0, np.int64), *pairs]), np.cumsum([0, *map(len, pairs)])


def _joined_links(rows: pa.RecordBatch) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *(np.frombuffer(value.as_buffer(), "<u4") for value in rows["links"])])
