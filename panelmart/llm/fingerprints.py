"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph becomes a wide vector of 16-bit numbers, and a document's
fingerprint is the sum of its paragraphs' vectors modulo 2^16. So the order of
paragraphs does not matter, and a paragraph is inserted into or deleted from a
fingerprint by adding or subtracting its vector.

A vector has two parts. The first comes from a cryptographic hash of the
paragraph and settles equality. The second counts the paragraph's runs of
words with random signs; its inner products estimate how much two documents share.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelmart.llm.text_bytes import column_slices, find_words, hash_words, mixed, text_bytes

EXACT = 32
SIGNED = 256
#: The second part counts runs of so many words; a paragraph's first words make shorter ones.
RUN_WORDS = 4


def fingerprint(texts: Sequence[str]) -> np.ndarray:
    """One row of ``EXACT + SIGNED`` unsigned 16-bit numbers for each text; paragraphs end at line feeds."""
    paragraphs = [text.encode().split(b"\n") for text in texts]
    counts = np.array([len(p) for p in paragraphs])
    digests = b"".join(hashlib.blake2b(p, digest_size=2 * EXACT).digest() for ps in paragraphs for p in ps)
    exact = np.add.reduceat(np.frombuffer(digests, "<u2").reshape(-1, EXACT), np.cumsum(counts) - counts, dtype=np.uint16)

    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    words = find_words(data, offsets)
    hashes, document = hash_words(data, words), words.documents()
    breaks = np.cumsum(data == 0x0A)[words.starts] if len(data) else np.empty(0, np.int64)
    runs = hashes
    for back in range(1, RUN_WORDS):
        earlier = np.zeros_like(hashes)
        together = (document[back:] == document[:-back]) & (breaks[back:] == breaks[:-back])
        earlier[back:][together] = hashes[:-back][together]
        runs = mixed(runs + earlier * np.uint64(2 * back + 1))
    lanes = document * SIGNED + (runs % np.uint64(SIGNED)).astype(np.int64)
    signs = np.where(runs >> np.uint64(63), 1.0, -1.0)
    signed = np.bincount(lanes, signs, len(texts) * SIGNED).astype(np.int64).astype(np.uint16)
    return np.hstack([exact, signed.reshape(-1, SIGNED)])


def inserted(fingerprints: np.ndarray, more: np.ndarray) -> np.ndarray:
    """The fingerprints of texts to which the paragraphs behind ``more`` are added."""
    return fingerprints + more


def deleted(fingerprints: np.ndarray, less: np.ndarray) -> np.ndarray:
    """The fingerprints of texts from which the paragraphs behind ``less`` are taken away."""
    return fingerprints - less


def likeness(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimated share of word runs in common, row by row: 1 for equal fingerprints, about 0 for unrelated texts."""
    a, b = (x[:, EXACT:].view(np.int16).astype(np.float64) for x in (left, right))
    both = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    shared = np.clip(2 * (a * b).sum(axis=1) / np.maximum(both, 1), 0, 1)
    return np.where((left == right).all(axis=1), 1.0, shared)


def as_text(fingerprints: np.ndarray) -> list[str]:
    return [base64.b64encode(row.tobytes()).decode() for row in fingerprints]


def with_next_document(docs: DataFrame, docs_per_bucket: int = 1_000, most_buckets: int = 20_000) -> DataFrame:
    """Partitions in which each document is followed by the next one in descending doc_id order, with one sort of the text.

    Documents fall into buckets of neighbouring ids. The first document of each
    bucket also closes the bucket above it, marked ``ahead``; the very first one
    closes the last bucket. Null ids come last, and equal ids are ordered by text.
    Only bucket bounds, ``most_buckets`` at most, reach the driver. Bounds are
    doubles, which large ids share with their neighbours; the order is that of the ids.
    """
    order = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    rows = docs.select("doc_id", "text", order.alias("order"))
    finite = rows.where("doc_id is not null")
    buckets = min(most_buckets, finite.count() // docs_per_bucket)
    cuts = finite.approxQuantile("order", [i / buckets for i in range(1, buckets)], 0.1 / buckets) if buckets > 1 else []
    bounds = [float("-inf"), *sorted({*cuts} or {0.0}), float("inf")]  # a Bucketizer has two buckets at least
    split = Bucketizer(splits=bounds, inputCol="order", outputCol="bucket")
    bucketed = split.transform(rows).withColumn("bucket", F.col("bucket").cast("int"))

    found = {r["bucket"]: r["head"] for r in split.transform(rows.select("order")).groupBy(
        F.col("bucket").cast("int").alias("bucket")).agg(F.max("order").alias("head")).collect()}
    descending = sorted(found, reverse=True)
    closes = {found[low]: high for high, low in zip(descending, descending[1:] + descending[:1])}
    also_in: Column = F.lit(None).cast("int")
    if closes:
        also_in = F.create_map(*[F.lit(x) for pair in closes.items() for x in pair])[F.col("order")]
    places = F.array_compact(F.array(
        F.struct(F.col("bucket"), F.lit(False).alias("ahead")),
        F.when(also_in.isNotNull(), F.struct(also_in.alias("bucket"), F.lit(True).alias("ahead")))))
    return (
        bucketed.select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.bucket", "place.ahead")
        .repartition("bucket").sortWithinPartitions("bucket", "ahead", F.desc_nulls_last("doc_id"), "text")
        .select("doc_id", "text", "bucket", "ahead")
    )


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half, rounded down, replaced by as many code points from the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints react when half of a text changes.

    One row per document: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``. The edited text ends with the
    beginning of the next document in descending doc_id order (after the last:
    the first). Null text counts as empty. Documents without an id come last,
    equal ids are ordered by text, and a single document follows itself.
    Further columns are ignored.
    """
    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType),
        StructField("n_chars", LongType()), StructField("edited_sha256", StringType()),
        StructField("fingerprint", StringType()), StructField("edited_fingerprint", StringType()),
        StructField("near_edited", DoubleType()), StructField("near_next", DoubleType()),
    ])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in column_slices(batches):
            if last is not None:
                batch = pa.concat_batches([last, batch])
            last = batch.slice(batch.num_rows - 1)
            texts = batch["text"].to_pylist()
            own = fingerprint(texts)
            rows = np.flatnonzero(~np.asarray(batch["ahead"].to_numpy(zero_copy_only=False))[:-1])
            if not len(rows):
                continue
            edited = [edited_text(texts[i], texts[i + 1]) for i in rows]
            after = fingerprint(edited)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(rows)),
                pa.array([len(texts[i]) for i in rows], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array(as_text(own[rows])), pa.array(as_text(after)),
                pa.array(likeness(own[rows], after)), pa.array(likeness(own[rows], own[rows + 1])),
            ], schema.names)

    return with_next_document(docs).mapInArrow(compare, schema)
