"""BPE with word ends: lower-cased words become token ids, and ids become token strings again.

Each word starts as a doubly linked list of its bytes' symbols. A priority queue
holds the pairs that the vocabulary can merge, lowest rank and then leftmost
first. A merge relinks the list and queues the two pairs that it creates;
entries whose symbols have changed since are skipped when their turn comes. A
run of n symbols thereby takes n log n steps, however long it is.

Tokens never span white space, so each distinct part of a word is encoded once per worker.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from panelmart.llm.remembered import Remembered
from panelmart.llm.text_bytes import binary_array, column_slices, find_words, text_bytes


#: The bits of a queue entry that hold a place; its rank is above them.
PLACE = (1 << 32) - 1


class WordBpe:
    """Encodes words by a tokenizer file's merges, and decodes ids."""

    def __init__(self, tokenizer_json: str) -> None:
        """The tokenizer must drop white space and mark word ends by a suffix. Its own rules normalise and split words."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
        from tokenizers import Tokenizer

        rules = Tokenizer.from_str(tokenizer_json)
        self.normal, self.split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        settings = json.loads(tokenizer_json)
        model = settings["model"]
        self.vocabulary, self.end = model["vocab"], model["end_of_word_suffix"]
        #: For two neighbouring symbols: the rank of their merge, above the bits of a place, and the symbol that it gives.
        self.merges = {
            (self.vocabulary[left], self.vocabulary[right]): (rank * (PLACE + 1), self.vocabulary[left + right])
            for rank, (left, right) in enumerate(model["merges"])
        }
        self.special = {token["content"]: token["id"] for token in settings["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.strings = {number: token for token, number in (self.vocabulary | self.special).items()}
        self.remembered = Remembered(self.encode)

    def merged(self, piece: str) -> list[int]:
        """Tokens of one piece of a word, in which a letter stands for each byte."""
        merges = self.merges
        symbols = [self.vocabulary[letter] for letter in piece[:-1]]
        symbols.append(self.vocabulary[piece[-1] + self.end])
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        queue = [merge[0] + place for place, pair in enumerate(zip(symbols, symbols[1:])) if (merge := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            place = entry & PLACE
            absorbed = after[place]
            merge = merges.get((symbols[place], symbols[absorbed])) if absorbed < count else None
            if not merge or merge[0] + place != entry:
                continue  # stale: one of the two symbols has been merged since
            symbols[place], symbols[absorbed] = merge[1], -1
            after[place] = following = after[absorbed]
            if following < count:
                before[following] = place
                if merge := merges.get((symbols[place], symbols[following])):
                    heapq.heappush(queue, merge[0] + place)
            if (leading := before[place]) >= 0 and (merge := merges.get((symbols[leading], symbols[place]))):
                heapq.heappush(queue, merge[0] + leading)
        return [symbol for symbol in symbols if symbol >= 0]

    def words(self, texts: list[str]) -> list[list[int]]:
        """Tokens of each word; a special token's own string in it becomes that token."""
        ids: list[list[int]] = [[] for _ in texts]
        plain = []  # words that the rules may see side by side
        for number, text in enumerate(texts):
            if "<" not in text and text.split() == [text]:
                plain.append(number)
                continue
            for part in self.cut_special.split(text):
                ids[number] += [self.special[part]] if part in self.special else self._pieces(part)
        normal = self.normal(" ".join([texts[number] for number in plain]))
        ends = np.cumsum([len(word) + 1 for word in normal.split(" ")]).tolist()
        at = 0
        for piece, (start, _) in self.split(normal):
            while start >= ends[at]:
                at += 1
            ids[plain[at]] += self.merged(piece)
        return ids

    def _pieces(self, text: str) -> list[int]:
        return [number for piece, _ in self.split(self.normal(text)) for number in self.merged(piece)]

    def decode(self, ids: list[int]) -> str:
        """The tokens' strings, word-end marks included, joined by one space."""
        return " ".join([self.strings[number] for number in ids])

    def encode(self, words: pa.LargeBinaryArray) -> tuple[pa.LargeBinaryArray, pa.LargeBinaryArray]:
        """For each word: its ids as little-endian 32-bit integers, and what they decode to with a space behind it."""
        texts = words.cast(pa.large_string()).to_pylist()
        numbers, counts, decoded = array("i"), [0], []
        for at in range(0, len(texts), 500):  # few lists at a time, since Python keeps checking them for cycles
            for ids in self.words(texts[at : at + 500]):
                numbers.extend(ids)
                counts.append(len(ids))
                decoded.append(f"{self.decode(ids)} " if ids else "")
        return (binary_array(np.cumsum(counts) * 4, np.array(numbers, "<i4")),
                pa.array(decoded, pa.large_string()).cast(pa.large_binary()))


def word_parts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where words start, and marks behind letters in them, which are pieces of their own: far fewer parts than words are distinct.

    A bar may belong to a special token and stays with its word.
    """
    letter = ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A)
    mark = (data > 0x20) & (data < 0x7F) & ~letter & ~((data >= 0x30) & (data <= 0x39)) & (data != 0x7C)
    begins = np.zeros(len(data), bool)
    begins[1:] = letter[:-1] & mark[1:]
    begins[starts[:-1]] = True
    return np.flatnonzero(begins)


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordBpe:
    """The worker's encoder, which later tasks use again."""
    return WordBpe(tokenizer_json)


def encode_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, ids, decoded``.

    ``ids`` are the tokens of the whole text by ``tokenizer_json``, the content
    of a tokenizer file; no special tokens are added, but their strings in a
    text count as such. ``decoded`` joins the tokens' strings by one space, as
    the file names no other way. Null, empty and blank texts have no tokens and
    decode to an empty string. Repeated rows are encoded like any other;
    further columns are ignored.
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("ids", ArrayType(IntegerType(), False), False),
        StructField("decoded", StringType(), False)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in column_slices(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets)
            in_words = data[words.inside(len(data))]
            starts = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
            parts = word_parts(in_words, starts)
            (ids, id_ends), (decoded, ends) = encoder.remembered.joined(
                binary_array(np.append(parts, len(in_words)), in_words), np.searchsorted(parts, starts[words.first]))
            texts = decoded.tobytes()
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"],
                pa.ListArray.from_arrays(pa.array(id_ends // 4, pa.int32()), pa.array(np.frombuffer(ids, "<i4"))),
                pa.array([texts[start : max(end - 1, start)] for start, end in zip(ends, ends[1:])], pa.binary()).cast(pa.string()),
            ], schema.names)

    return docs.select("doc_id", "text").mapInArrow(encode, schema)
