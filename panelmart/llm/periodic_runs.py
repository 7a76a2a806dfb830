"""Passages that repeat themselves over and over, found word by word along diagonals, and texts without the repeats.

A word that equals the one ``lag`` words before lies on the diagonal of that
lag. A run of period q is a stretch of at least three q words on diagonal q, so
one pass over the words that counts the length of the current match on each
diagonal finds all runs as soon as they end.

Common words have very many earlier occurrences, nearly all of them on
diagonals that lead nowhere. The pass therefore follows an earlier occurrence
only if the words before agree too: as many as the lag at least, counted in
powers of two. Of those it needs just the nearest for each power, since inside a
run of smallest period q the nearest earlier occurrence of q words or more is
exactly q words back. Each word so continues a few diagonals at most, and in
ordinary prose none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from panelmart.llm.text_bytes import Words, binary_array, column_slices, find_words, text_bytes

RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])


def earlier_occurrences(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """``word, lag, matched`` in columns, by word: the earlier occurrences that may continue a run.

    ``codes`` number the distinct words and ``texts`` the text that each word is
    in. The ``matched`` words that end with ``word`` equal those ``lag`` words
    before, and did not do so any closer; ``lag`` lies between half of
    ``matched`` and ``matched``.

    Sequences of twice the length are named by the names of their two halves, so
    equal names mean equal words. Sequences that occur once in their text go at once.
    """
    found = [np.empty((3, 0), np.int64)]
    names = texts * (codes.max(initial=0) + 1) + codes
    at, length = np.arange(len(codes)), 1
    while len(at):
        order = np.argsort(names, kind="stable")
        names, at = names[order], at[order]
        equal = names[1:] == names[:-1]
        lag = np.diff(at)
        near = np.flatnonzero(equal & (lag <= length) & (lag > length // 2))
        found.append(np.stack([at[near + 1] + length - 1, lag[near], np.full(len(near), length)]))

        repeated = np.append(equal, False) | np.insert(equal, 0, False)
        at = at[repeated]
        named = np.full(len(codes), -1)
        named[at] = np.cumsum(np.insert(~equal, 0, True))[repeated]
        at = at[at + length < len(codes)]
        at = at[(named[at + length] >= 0) & (texts[at] == texts[at + length])]
        names = named[at] * (len(codes) + 1) + named[at + length]
        length *= 2
    events = np.concatenate(found, axis=1)
    return events[:, np.lexsort((events[1], events[0]))]


def runs_as_they_end(events: Iterable[tuple[int, int, int]], least_words: int, least_periods: int) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of each run, from the ``word, lag, matched`` of all words in order."""
    active: dict[int, list[int]] = {}  # for each diagonal: its last word and how many words match up to there

    def ended(before: int) -> Iterator[tuple[int, int, int]]:
        for lag in [lag for lag, (last, _) in active.items() if last < before]:
            last, matched = active.pop(lag)
            length = matched + lag
            if length >= max(least_words, least_periods * lag):
                yield last + 1 - length, length, lag

    for word, lag, matched in events:
        yield from ended(word - 1)
        if lag in active:
            active[lag][0] = word
            active[lag][1] += 1
        else:
            active[lag] = [word, matched]
    yield from ended(1 << 62)


def find_runs(codes: np.ndarray, words: Words, least_words: int, least_periods: int) -> np.ndarray:
    """``start, length, period`` in columns, by start and period, of all runs in several texts; words are numbered through."""
    events = earlier_occurrences(codes, words.documents())
    runs = np.array([*runs_as_they_end(zip(*events.tolist()), least_words, least_periods)], np.int64).reshape(-1, 3).T
    return runs[:, np.lexsort((runs[2], runs[0]))]


def collapse_runs(docs: DataFrame, least_words: int = 6, least_periods: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, runs, collapsed``.

    Words are separated by ASCII white space, compared as they are and numbered
    from 0. A run is a stretch of words that equal those one period before and
    that no neighbouring word continues; its period is the smallest that holds.
    It has ``least_words`` words and ``least_periods`` periods (3 or more) at
    least. ``runs`` lists ``start, length, period`` by start, then period; runs
    may overlap or lie in one another. ``collapsed`` joins the words by one
    space, without those that any run contains after its first period.

    Null, empty and blank texts have no runs and collapse to an empty string.
    Repeated rows are documents like any other; further columns are ignored.
    """
    if least_periods < 3:
        raise ValueError("a run needs three periods at least")
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("runs", ArrayType(RUN, False), False),
        StructField("collapsed", StringType(), False)])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_slices(batches):
            data, offsets = text_bytes(batch["text"])
            words = find_words(data, offsets)
            texts = binary_array(np.concatenate([[0], np.cumsum(words.ends - words.starts)]), data[words.inside(len(data))])
            starts, lengths, periods = find_runs(
                np.asarray(texts.dictionary_encode().indices, np.int64), words, least_words, least_periods)

            steps = np.zeros(len(texts) + 1, np.int64)
            np.add.at(steps, starts + periods, 1)
            np.add.at(steps, starts + lengths, -1)
            kept = np.cumsum(steps[:-1]) == 0
            kept_before = np.concatenate([[0], np.cumsum(kept)])[words.first]
            lists = pa.LargeListArray.from_arrays(pa.array(kept_before), texts.filter(pa.array(kept)).cast(pa.large_string()))

            run_offsets = np.searchsorted(starts, words.first)
            starts = starts - words.first[np.searchsorted(words.first, starts, side="right") - 1]
            runs = pa.StructArray.from_arrays([pa.array(a) for a in (starts, lengths, periods)], RUN.names)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.ListArray.from_arrays(pa.array(run_offsets, pa.int32()), runs),
                pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(collapse, schema)
