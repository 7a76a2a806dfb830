"""Toxic spans with a linear-chain conditional random field, and document scores from its marginals.

Documents carry labels, words do not. Training therefore starts with the word
forms that occur far oftener in toxic than in clean documents and labels their
occurrences in toxic documents as toxic. The field learns from these labelled
words. Its forward-backward marginals give each word's chance of being toxic;
words above one half are reported as spans, and a logistic curve turns a
document's expected number of toxic words into its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from panelmart.llm.text_bytes import BYTE_CODES, Words, column_slices, find_words, hash_ranges, mixed, text_bytes

FEATURE_BITS = 18
#: A word is known by its first bytes and as a whole, since toxic words come in many forms.
PREFIXES = (4, 5, 64)
#: A chain covers so many words of a document; then the next one begins.
CHAIN_WORDS = 100
#: How surprising a form's share of toxic documents must be, in nats, for it to count as toxic.
SURPRISE = 7.0

IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@dataclass(frozen=True)
class Chains:
    """The words of some texts, in rows of ``CHAIN_WORDS``: feature numbers of each word, its row and place, row lengths."""

    words: Words
    features: np.ndarray
    row: np.ndarray
    place: np.ndarray
    lengths: np.ndarray


def chains(texts: pa.LargeStringArray) -> Chains:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets, IN_WORD)
    codes = BYTE_CODES[data]
    features = np.column_stack([
        hash_ranges(codes, words.starts, np.minimum(words.ends, words.starts + most)) for most in PREFIXES
    ]) >> np.uint64(64 - FEATURE_BITS)
    counts = np.diff(words.first)
    number = np.arange(len(words.starts)) - np.repeat(words.first[:-1], counts)
    rows = -(-counts // CHAIN_WORDS)
    row = np.repeat(np.cumsum(rows) - rows, counts) + number // CHAIN_WORDS
    return Chains(words, features.astype(np.int64), row, number % CHAIN_WORDS, np.bincount(row, minlength=int(rows.sum())))


@dataclass(frozen=True)
class ToxicityModel:
    """Chances that words are toxic, and how they add up; ``curve`` has an offset and slopes for toxic and all words."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    curve: np.ndarray

    def marginals(self, found: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Each word's chance of being toxic, and the expected number of each transition."""
        steps = int(found.lengths.max(initial=0))
        if not steps:
            return np.empty(0), np.zeros((2, 2))
        potential = np.ones((steps, len(found.lengths), 2))
        scores = self.weights[found.features].sum(axis=1) + self.bias
        potential[found.place, found.row, 1] = np.exp(np.clip(scores, -30, 30))
        move = np.exp(self.transitions)
        forward, backward = np.empty_like(potential), np.ones_like(potential)
        state = potential[0]
        for step in range(steps):
            if step:
                state = (state @ move) * potential[step]
            forward[step] = state = state / state.sum(axis=1, keepdims=True)
        expected = np.zeros((2, 2))
        for step in range(steps - 1, 0, -1):
            inside = found.lengths > step
            ahead = potential[step] * backward[step]
            state = ahead @ move.T
            backward[step - 1][inside] = (state / state.sum(axis=1, keepdims=True))[inside]
            pairs = forward[step - 1][inside][:, :, None] * move * ahead[inside][:, None, :]
            expected += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        both = forward * backward
        return (both[..., 1] / both.sum(axis=2))[found.place, found.row], expected

    def scores(self, found: Chains, chances: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(document_evidence(found, chances) @ self.curve, -30, 30)))


def document_evidence(found: Chains, chances: np.ndarray) -> np.ndarray:
    counts = np.diff(found.words.first)
    toxic = np.bincount(found.words.documents(), chances, len(counts))
    return np.column_stack([np.ones(len(counts)), np.log(toxic + 0.01), np.log1p(counts)])


def first_of_copies(found: Chains, rounds: int = 3) -> np.ndarray:
    """True for documents that share none of a few smallest hashes of word runs with an earlier one.

    Copies of one toxic document would otherwise make all of its words look toxic.
    """
    documents, whole = found.words.documents(), found.features[:, -1].astype(np.uint64)
    first = np.ones(len(found.words.first) - 1, bool)
    if len(whole) < 4:
        return first
    runs = whole[:-3] + (whole[1:-2] << np.uint64(16)) + (whole[2:-1] << np.uint64(32)) + (whole[3:] << np.uint64(46))
    inside = documents[:-3] == documents[3:]
    runs, documents = runs[inside], documents[:-3][inside]
    present, begins = np.unique(documents, return_index=True)
    for salt in range(rounds if len(present) else 0):
        smallest = np.minimum.reduceat(mixed(runs + np.uint64(salt)), begins)
        again = np.ones(len(present), bool)
        again[np.unique(smallest, return_index=True)[1]] = False
        first[present[again]] = False
    return first


def toxic_words(found: Chains, toxic: np.ndarray) -> np.ndarray:
    """Which words are taken as toxic: those in toxic documents with a form that is rare in clean ones."""
    size, documents = 1 << FEATURE_BITS, found.words.documents()
    counted = first_of_copies(found)
    seen = np.unique((documents[:, None] * size + found.features)[counted[documents]])
    among_toxic = np.bincount(seen % size, toxic[seen // size], size)
    total = np.bincount(seen % size, minlength=size)
    usual = np.clip(toxic[counted].mean(), 1e-6, 1 - 1e-6)
    share = among_toxic / np.maximum(total, 1)
    surprise = total * (share * np.log(np.maximum(share, 1e-12) / usual)
                        + (1 - share) * np.log(np.maximum(1 - share, 1e-12) / (1 - usual)))
    telling = (share > 0.9) & (surprise > SURPRISE)
    return telling[found.features].any(axis=1) & (toxic[documents] == 1)


def fit_field(found: Chains, tags: np.ndarray, epochs: int = 25, rate: float = 0.5, decay: float = 1e-3) -> ToxicityModel:
    """Raise the likelihood of the tags by steps along the gradient, each weight at its own pace."""
    size = 1 << FEATURE_BITS
    weights, bias, transitions = np.zeros(size), -3.0, np.zeros((2, 2))
    squares, bias_squares, move_squares = np.zeros(size), 0.0, np.zeros((2, 2))
    joined = found.place[1:] > 0
    observed = np.bincount((tags[:-1] * 2 + tags[1:])[joined], minlength=4).reshape(2, 2)
    for _ in range(epochs):
        chances, expected = ToxicityModel(weights, bias, transitions, np.zeros(3)).marginals(found)
        error = tags - chances
        step = np.bincount(found.features.ravel(), np.repeat(error, len(PREFIXES)), size) - decay * weights
        squares += step * step
        weights = weights + rate * step / np.sqrt(squares + 1e-8)
        bias_squares += error.sum() ** 2
        bias += rate * error.sum() / np.sqrt(bias_squares + 1e-8)
        step = observed - expected - decay * transitions
        move_squares += step * step
        transitions = transitions + rate * step / np.sqrt(move_squares + 1e-8)
    return ToxicityModel(weights, bias, transitions, np.zeros(3))


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, importance: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method."""
    curve = np.zeros(evidence.shape[1])
    for _ in range(30):
        chances = 1 / (1 + np.exp(-np.clip(evidence @ curve, -30, 30)))
        slope = evidence.T @ (importance * (toxic - chances)) - ridge * curve
        bend = (evidence * (importance * chances * (1 - chances))[:, None]).T @ evidence + ridge * np.eye(len(curve))
        curve = curve + np.linalg.solve(bend, slope)
    return curve


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 800, most_clean: int = 1_600) -> ToxicityModel:
    """Learn from the texts of ``docs`` and the 0/1 ``toxic`` column of ``labels``, joined by doc_id.

    A fixed sample of at most ``most_toxic`` and ``most_clean`` labelled
    documents is used. Where labels of a document conflict, the higher one
    counts; null ids and labels are skipped. Without toxic examples every score
    is low.
    """
    labels = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    usable = labels.join(docs.where("text is not null").select("doc_id").distinct(), "doc_id")
    totals = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    draw = F.xxhash64("doc_id")
    chosen = usable.where("toxic = 1").orderBy(draw).limit(most_toxic).unionAll(
        usable.where("toxic = 0").orderBy(draw).limit(most_clean))
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    toxic = np.array(sample["toxic"].to_pylist(), np.int64)
    if not toxic.any():
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), -10.0, np.zeros((2, 2)), np.array([-3.0, 0, 0]))
    found = chains(pa.concat_arrays(sample["text"].cast(pa.large_string()).chunks))
    model = fit_field(found, toxic_words(found, toxic).astype(np.int64))
    chances, _ = model.marginals(found)
    importance = np.array([totals.get(0, 0) / max((toxic == 0).sum(), 1), totals[1] / toxic.sum()])[toxic]
    curve = fit_curve(document_evidence(found, chances), toxic, importance / importance.max())
    return ToxicityModel(model.weights.astype(np.float32), model.bias, model.transitions, curve)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, score, toxic_spans``.

    ``toxic_spans`` lists the words that are likelier toxic than not as
    start:end in code points, end exclusive, joined by commas. Whole texts are
    read. Null, empty and wordless texts have no spans and the score of a text
    without toxic words. Repeated rows and further columns make no difference.
    """
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("score", DoubleType()),
                         StructField("toxic_spans", StringType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_slices(batches):
            found = chains(batch["text"])
            chances, _ = model.marginals(found)
            data, offsets = text_bytes(batch["text"])
            points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            spans: list[list[str]] = [[] for _ in range(batch.num_rows)]
            toxic = np.flatnonzero(chances > 0.5)
            for doc, start, end in zip(found.words.documents()[toxic], found.words.starts[toxic], found.words.ends[toxic]):
                begin = points[offsets[doc]]
                spans[doc].append(f"{points[start] - begin}:{points[end] - begin}")
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(model.scores(found, chances)), pa.array([",".join(s) for s in spans])], schema.names)

    return docs.select("doc_id", "text").mapInArrow(score, schema)
