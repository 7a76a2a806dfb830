"""Removing passages that occur more than once anywhere in a corpus.

Every run of ``k`` words is an edge of the corpus's de Bruijn graph. An edge
that starts at two places or more is repeated, and neighbouring repeated edges of
a document compact to one path: a passage that occurs elsewhere too.

Which edges are repeated is found by comparing packed hashes between chunks of
the corpus (``packed_hashes``). Each chunk, joined with the answers, then finds
the places of its repeated edges in its own texts, so no list of the places of
a common passage is ever gathered.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelmart.llm.packed_hashes import SENT, in_chunks, received, shared_hashes, to_buckets
from panelmart.llm.text_bytes import Words, column_slices, find_words, hash_ranges, hash_words, text_bytes

def edges(data: np.ndarray, words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each run of ``k`` words within one text, and the run's hash."""
    left = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.starts))  # words up to the text's end
    starts = np.flatnonzero(left >= k)
    return starts, hash_ranges(hash_words(data, words), starts, starts + k)


def covered(starts: np.ndarray, k: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie on a path of repeated edges that start at ``starts``."""
    steps = np.zeros(count + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + k, -1)
    return np.cumsum(steps[:-1]) > 0


def remove_repeats(docs: DataFrame, k: int = 50) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_words, n_removed, kept``.

    Words are separated by ASCII white space and compared as they are. A word is
    removed if a run of ``k`` words that covers it starts at any second place,
    in the same document or another; the first place is no exception. Runs are
    judged on the texts as given. ``kept`` joins the other words by one space.

    Null, empty and blank texts have no words; texts shorter than ``k`` words
    lose nothing. Repeated rows are documents like any other, so long ones lose
    everything. Further columns are ignored.
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_words", LongType()),
        StructField("n_removed", LongType()), StructField("kept", StringType())])
    return _removed(docs, k, schema, lambda kept: kept)


def repeat_digests(docs: DataFrame, k: int) -> DataFrame:
    """As ``remove_repeats``, with the digest ``kept_sha256`` in place of ``kept``."""
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_words", LongType()),
        StructField("n_removed", LongType()), StructField("kept_sha256", StringType())])
    return _removed(docs, k, schema, lambda kept: hashlib.sha256(kept).hexdigest())


def _removed(docs: DataFrame, k: int, schema: StructType, finish) -> DataFrame:
    dealt, buckets = in_chunks(docs)

    def send(table: pa.Table) -> pa.Table:
        """A chunk's distinct edges."""
        found = [np.empty(0, np.uint64)]
        for batch in column_slices(table.to_batches()):
            data, offsets = text_bytes(batch["text"])
            found.append(np.unique(edges(data, find_words(data, offsets), k)[1]))
        return to_buckets(table["chunk"][0].as_py(), np.unique(np.concatenate(found)), buckets)

    def remove(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """The words of a chunk's texts that no repeated edge covers."""
        slices = [(batch["doc_id"], *text_bytes(batch["text"])) for batch in column_slices(texts.to_batches())]
        words = [find_words(data, offsets) for _, data, offsets in slices]
        runs = [edges(data, found, k) for (_, data, _), found in zip(slices, words)]
        own = np.sort(np.concatenate([h for _, h in runs] or [np.empty(0, np.uint64)]))
        repeated = np.unique(np.concatenate([received(answers)[0], own[1:][own[1:] == own[:-1]]]))
        rows: list[list] = [[], [], [], []]
        for (doc_ids, data, _), found, (starts, hashes) in zip(slices, words, runs):
            gone = covered(starts[np.isin(hashes, repeated)], k, len(found.starts))
            text = data.tobytes()
            lost = np.concatenate([[0], np.cumsum(gone)])[found.first]
            rows[0] += doc_ids.to_pylist()
            rows[1] += np.diff(found.first).tolist()
            rows[2] += np.diff(lost).tolist()
            begins, ends = found.starts.tolist(), found.ends.tolist()
            for first, last in zip(found.first, found.first[1:]):
                kept = np.flatnonzero(~gone[first:last]) + first
                rows[3].append(finish(b" ".join([text[begins[i] : ends[i]] for i in kept.tolist()])))
        types = [texts["doc_id"].type, pa.int64(), pa.int64(), pa.string()]
        return pa.Table.from_arrays([pa.array(r, t) for r, t in zip(rows, types)], schema.names)

    answers = shared_hashes(dealt.groupBy("chunk").applyInArrow(send, SENT))
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(remove, schema)
