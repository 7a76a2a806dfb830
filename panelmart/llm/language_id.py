"""Language identification with sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed n-grams of one to three characters. The
weights are learned with the follow-the-regularised-leader rule, whose elastic
net keeps only n-grams that tell languages apart; afterwards a temperature is
fitted on rows the weights have not seen, so that scores are probabilities.

These say which of the languages fits best, not whether it fits at all. For
that, a text's n-grams must be about as usual in the language as those of texts
that were held out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from panelmart.llm.text_bytes import LETTER, character_classes, code_points, column_slices, text_bytes

FEATURES = 1 << 16
UNDETERMINED = "und"
#: So many standard deviations from the usual n-grams are put down to chance; the fewer n-grams a text has, the more that is.
CHANCE = 6.0
#: A text may be stranger than nearly all held-out ones by so much, in nats per n-gram.
MARGIN = 1.5
#: With fewer held-out texts than this, a language has no limit, and all that is taken for it stays.
LEAST_HELD = 8


def gram_counts(batch: pa.RecordBatch) -> Iterator[np.ndarray | None]:
    """Counts of hashed 1- to 3-grams for each text, in lower case and with anything but letters as blanks; None without letters."""
    data, offsets = text_bytes(pc.utf8_lower(batch["text"]))
    points = code_points(data)
    points = np.where(character_classes()[points] == LETTER, points, 0x20)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    for start, end in zip(characters, characters[1:]):
        text = points[start:end]
        if not (text != 0x20).any():
            yield None
            continue
        text = np.concatenate([[0x20], text, [0x20]]).astype(np.uint32)
        text = text[np.concatenate([[True], (text[1:] != 0x20) | (text[:-1] != 0x20)])]
        grams, counts = text * np.uint32(0x9E3779B1), np.zeros(FEATURES, np.int64)
        for size in (1, 2, 3):
            if size > 1:
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + text[size - 1 :]
            counts += np.bincount((grams * np.uint32(0xC2B2AE35)) >> np.uint32(16), minlength=FEATURES)
        yield counts


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts with letters, and in how many of them each n-gram occurs. All of ``docs`` is counted.

    Each task sums its own counts, so what is shuffled depends on the number of tasks and not of documents.
    """
    schema = StructType([StructField("feature", IntegerType()), StructField("texts", LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(FEATURES + 1, np.int64)
        for batch in column_slices(batches):
            for counts in gram_counts(batch):
                if counts is not None:
                    found[:-1] += counts > 0
                    found[-1] += 1
        features = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.int32()), pa.array(found[features])], schema.names)

    found = np.zeros(FEATURES + 1, np.int64)
    for row in docs.select("text").mapInArrow(count, schema).groupBy("feature").agg(F.sum("texts").alias("texts")).collect():
        found[row["feature"]] = row["texts"]
    return int(found[-1]), found[:-1]


def tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of a text's n-grams, scaled to length 1."""
    values = (1 + np.log(counts)) * idf[features]
    return values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class Usage:
    """How usual each n-gram is in a language, as the logarithm of its share, and how strange a text in it may be."""

    log_shares: np.ndarray
    spread: float
    limit: float = np.inf

    def strangeness(self, features: np.ndarray, counts: np.ndarray) -> float:
        """Mean surprise of a text's n-grams in nats, without what chance may add in a text of this length."""
        total = counts.sum()
        return float(-(counts @ self.log_shares[features]) / total - CHANCE * self.spread / np.sqrt(total))


def fit_usage(seen: list[tuple[np.ndarray, np.ndarray]], held: list[tuple[np.ndarray, np.ndarray]]) -> Usage:
    """From (features, counts) of a language's texts; the limit lets practically all texts like the held-out ones pass."""
    found = np.full(FEATURES, 0.5)
    for features, counts in seen:
        found[features] += counts
    shares = found / found.sum()
    logs = np.log(shares)
    usage = Usage(logs.astype(np.float32), float(np.sqrt(shares @ logs**2 - (shares @ logs) ** 2)))
    if len(held) < LEAST_HELD:
        return usage
    return replace(usage, limit=float(np.quantile([usage.strangeness(*text) for text in held], 0.99)) + MARGIN)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    usages: tuple[Usage, ...]

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        features = np.flatnonzero(counts)
        values = tf_idf(features, counts[features], self.idf)
        return softmax((values @ self.weights[features] + self.bias) / self.temperature)

    def knows(self, counts: np.ndarray) -> bool:
        """Whether a text is in the language that fits it best, rather than in none of them."""
        if not self.languages:
            return False
        features, usage = np.flatnonzero(counts), self.usages[int(self.probabilities(counts).argmax())]
        return usage.strangeness(features, counts[features]) <= usage.limit


def follow_the_leader(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, epochs: int = 4,
                      rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> np.ndarray:
    """FTRL-proximal weights for (features, values) examples; the last row is the bias."""
    gradients, squares = np.zeros((FEATURES + 1, classes)), np.zeros((FEATURES + 1, classes))

    def leader(rows: np.ndarray) -> np.ndarray:
        z = gradients[rows]
        strength = (smoothing + np.sqrt(squares[rows])) / rate + l2
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / strength)

    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            rows, values = np.append(examples[i][0], FEATURES), np.append(examples[i][1], 1.0)
            weights = leader(rows)
            error = softmax(values @ weights)
            error[labels[i]] -= 1
            step = values[:, None] * error
            grown = squares[rows] + step * step
            gradients[rows] += step - (np.sqrt(grown) - np.sqrt(squares[rows])) / rate * weights
            squares[rows] = grown
    return leader(np.arange(FEATURES + 1))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores that makes the labels likeliest."""
    if not len(labels):
        return 1.0
    choices = np.geomspace(0.02, 10, 200)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(labelled: DataFrame, per_language: int = 800) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; null languages and texts without letters teach nothing.

    N-gram statistics come from all rows. The weights come from a fixed sample
    of at most ``per_language`` texts of each language, of which every fifth is
    left for the temperature and for the limits of what passes as the language.
    Without any usable row the model knows no language.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    total, found = document_frequencies(labelled)
    idf = np.log((1 + total) / (1 + found)) + 1
    draw = F.xxhash64("doc_id", "lang")
    first = Window.partitionBy("lang").orderBy("draw", "doc_id")
    chosen = labelled.select("doc_id", "lang", draw.alias("draw")).withColumn("place", F.row_number().over(first)).where(
        F.col("place") <= per_language).select("doc_id", "lang").distinct()
    schema = StructType([
        StructField("doc_id", labelled.schema["doc_id"].dataType), StructField("lang", StringType()),
        StructField("features", ArrayType(IntegerType())), StructField("counts", ArrayType(IntegerType()))])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_slices(batches):
            rows = [(i, f := np.flatnonzero(c), c[f]) for i, c in enumerate(gram_counts(batch)) if c is not None]
            places = pa.array([i for i, _, _ in rows], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(places), batch["lang"].take(places),
                pa.array([f for _, f, _ in rows], pa.list_(pa.int32())), pa.array([c for _, _, c in rows], pa.list_(pa.int32())),
            ], schema.names)

    sample = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").mapInArrow(vectors, schema).toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("lang", "ascending")])
    languages = tuple(sorted(set(sample["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), idf, np.zeros((FEATURES, 0)), np.zeros(0), 1.0, ())
    labels = np.array([languages.index(x) for x in sample["lang"].to_pylist()])
    texts = list(zip(sample["features"].to_numpy(), sample["counts"].to_numpy()))
    examples = [(f, tf_idf(f, c, idf).astype(np.float32)) for f, c in texts]
    held = np.arange(len(labels)) % 5 == 4
    weights = follow_the_leader([e for e, h in zip(examples, held) if not h], labels[~held], len(languages))
    scores = np.array([v @ weights[f] + weights[-1] for (f, v), h in zip(examples, held) if h])
    usages = tuple(
        fit_usage([texts[i] for i in np.flatnonzero((labels == k) & ~held)], [texts[i] for i in np.flatnonzero((labels == k) & held)])
        for k in range(len(languages)))
    return LanguageModel(languages, idf, weights[:-1], weights[-1], fit_temperature(scores, labels[held]), usages)


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, lang_pred, score``, from the whole text alone.

    Texts that are null or have no letter are ``und`` with score 0, as is
    everything if the model knows no language. Repeated rows and further columns
    make no difference.
    """
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType), StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in column_slices(batches):
            found = []
            for counts in gram_counts(batch):
                if counts is None or not model.languages:
                    found.append((UNDETERMINED, 0.0))
                    continue
                chances = model.probabilities(counts)
                found.append((model.languages[int(chances.argmax())], float(chances.max())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*found))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(score, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text is in a language of the model.

    Texts that are null or have no letter go, and so do those whose n-grams are
    too unusual for the language that fits best: other languages and gibberish.
    The shorter a text, the stranger it may be, since a few words prove little.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [
                counts is not None and model.knows(counts)
                for part in column_slices(iter([batch])) for counts in gram_counts(part)
            ]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold of each document, from the checksum of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds
