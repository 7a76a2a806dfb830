"""Groups of documents whose sets of word n-grams are alike (Jaccard similarity).

All n-grams of the corpus have one order, rare ones first. Of two sets that are
alike enough, the first few n-grams of each already have one in common, so a
document whose rare n-grams occur nowhere else has no partner and drops out
early. What remains is joined by vertical partitioning: the order is cut into
fragments, each fragment counts the overlap of a pair within it, and the sum
over fragments decides.

Pairs are tried in two rounds. First, every n-gram pairs the documents that it
leads with the most central of them only. Whoever is linked to it belongs to
its component, so the second round tries only pairs between components. Large
groups of near copies therefore cost in proportion to their size, and no link
between components is missed.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from panelmart.llm.packed_hashes import SENT, in_chunks, received, shared_hashes, to_buckets
from panelmart.llm.shared import stored
from panelmart.llm.text_bytes import column_slices, find_words, hash_ranges, hash_words, text_bytes

FRAGMENTS = 4
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def gram_sets(batch: pa.RecordBatch, n: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's n-grams; a shorter text is one n-gram, a text without words has none."""
    data, offsets = text_bytes(batch["text"])
    data = LOWER[data]
    words = find_words(data, offsets)
    counts = np.diff(words.first)
    left = np.repeat(words.first[1:], counts) - np.arange(len(words.starts))
    starts = np.flatnonzero((left >= n) | (left == np.repeat(counts, counts)))
    hashes = hash_ranges(hash_words(data, words), starts, np.minimum(starts + n, np.repeat(words.first[1:], counts)[starts]))
    cuts = np.searchsorted(starts, words.first)
    return [np.unique(hashes[a:b]) for a, b in zip(cuts, cuts[1:])]


def ordered_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``doc_id, n_grams, set_id, grams`` for each document.

    ``grams`` are the n-grams that other documents have as well, in the order of
    the corpus: by the number of chunks that have them, in steps, then by hash. It is null,
    like ``set_id``, where no other set can reach the similarity.
    """
    dealt, buckets = in_chunks(docs)

    def send(table: pa.Table) -> pa.Table:
        found = [np.unique(np.concatenate(gram_sets(batch, n))) for batch in column_slices(table.to_batches())]
        return to_buckets(table["chunk"][0].as_py(), np.unique(np.concatenate(found)), buckets)

    schema = StructType([
        StructField("doc_id", docs.schema["doc_id"].dataType), StructField("n_grams", LongType()),
        StructField("set_id", LongType()), StructField("grams", ArrayType(LongType()))])

    def order(texts: pa.Table, answers: pa.Table) -> pa.Table:
        shared, spread = received(answers)
        doc_ids, sets = [], []
        for batch in column_slices(texts.to_batches()):
            doc_ids += batch["doc_id"].to_pylist()
            sets += gram_sets(batch, n)
        distinct, number, here = np.unique(
            np.concatenate([np.empty(0, np.uint64), *sets]), return_inverse=True, return_counts=True)
        level = np.zeros(len(distinct), np.uint64)
        level[np.searchsorted(distinct, shared)] = spread
        # Seven bits for the spread and 56 of the hash make a number that sorts as the order does.
        place = ((level << np.uint64(56)) | (distinct >> np.uint64(8))).astype(np.int64)
        place[(level == 0) & (here == 1)] = -1
        ends = np.cumsum([0, *map(len, sets)])
        set_ids, grams = [], []
        for grams_of, start, end in zip(sets, ends, ends[1:]):
            places = place[number[start:end]]
            places = np.sort(places[places >= 0])
            if len(grams_of) - len(places) >= prefix_length(len(grams_of), percent):
                set_ids.append(None)
                grams.append(None)
            else:
                set_ids.append(int.from_bytes(hashlib.blake2b(grams_of, digest_size=8).digest(), "little", signed=True))
                grams.append(places)
        return pa.Table.from_arrays([
            pa.array(doc_ids, texts["doc_id"].type), pa.array(np.diff(ends)), pa.array(set_ids, pa.int64()),
            pa.array(grams, pa.list_(pa.int64()))], schema.names)

    answers = shared_hashes(dealt.groupBy("chunk").applyInArrow(send, SENT))
    return dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(order, schema)


def prefix_length(size: int, percent: int) -> int:
    """So many first n-grams of a set contain one that any set of the wanted similarity has too; 0 for an empty set."""
    return size - (size * percent + 99) // 100 + (size > 0)


def similar(overlap: Column, left: Column, right: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (left + right - overlap)


def linked(pairs: DataFrame, sets: DataFrame, cuts: list[int], percent: int) -> DataFrame:
    """Those of the pairs ``left, right`` (set ids) that are similar: their overlaps are counted by fragment and summed."""
    bounds = [None, *cuts, None]

    def fragment(low: int | None, high: int | None) -> Column:
        return F.filter("grams", lambda g: (F.lit(True) if low is None else g >= low) & (F.lit(True) if high is None else g < high))

    pieces = sets.select("set_id", "n_grams", F.posexplode(F.array(*map(fragment, bounds, bounds[1:]))).alias("fragment", "grams"))
    lefts = pieces.select(F.col("set_id").alias("left"), "fragment", F.col("grams").alias("left_grams"), F.col("n_grams").alias("left_size"))
    rights = pieces.select(F.col("set_id").alias("right"), "fragment", F.col("grams").alias("right_grams"), F.col("n_grams").alias("right_size"))
    return (
        pairs.join(lefts, "left").join(rights, ["right", "fragment"])
        .withColumn("overlap", F.size(F.array_intersect("left_grams", "right_grams")))
        .groupBy("left", "right").agg(F.sum("overlap").alias("overlap"), F.first("left_size").alias("left_size"),
                                      F.first("right_size").alias("right_size"))
        .where(similar(F.col("overlap"), F.col("left_size"), F.col("right_size"), percent)).select("left", "right")
    )


def components(links: DataFrame) -> DataFrame:
    """``node, component``: the smallest node that can be reached over the links ``left, right``.

    Every node takes the smallest label among its neighbours and then the label
    of that label, so distances halve with each step.
    """
    edges = stored(links.unionAll(links.select("right", "left")).distinct().toDF("node", "next"), "links")
    labels = stored(edges.groupBy("node").agg(F.min("next").alias("next")).select(
        "node", F.least("node", "next").alias("component")), "components")
    while True:
        nearest = edges.join(labels.toDF("next", "label"), "next").groupBy("node").agg(F.min("label").alias("label"))
        lower = labels.join(nearest, "node").select("node", F.col("component").alias("old"), F.least("component", "label").alias("near"))
        jumped = lower.join(labels.toDF("near", "far"), "near").select("node", "old", F.least("near", "far").alias("component"))
        labels = stored(jumped, "components")
        if labels.where("component <> old").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    A document's set holds its distinct runs of ``n`` words, with A-Z in lower
    case and ASCII white space between words; a shorter text is one run. Two
    documents are linked when at least ``percent`` of the union of their sets is
    common to both. ``component_id`` is the smallest doc_id that links reach, the
    document's own included.

    Null, empty and blank texts have no runs and no links. Documents without an
    id take part, and ``component_id`` is null only if all of a group have none.
    Repeated rows are linked like other copies. Further columns are ignored.
    """
    documents = stored(ordered_sets(docs, n, percent), "document-sets")
    sets = stored(documents.where("set_id is not null").groupBy("set_id").agg(
        F.first("n_grams").alias("n_grams"), F.first("grams").alias("grams")), "distinct-sets")

    unshared = F.col("n_grams") - F.size("grams")
    prefix = F.col("n_grams") - F.ceil(F.col("n_grams") * percent / 100) + 1
    leads = stored(sets.select(
        "set_id", "n_grams", unshared.alias("unshared"),
        F.posexplode(F.slice("grams", F.lit(1), (prefix - unshared).cast("int"))).alias("place", "gram"),
    ).select("set_id", "n_grams", "gram", (F.col("unshared") + F.col("place")).alias("before")), "leading-grams")
    quarters = [F.get("grams", (F.size("grams") * i / FRAGMENTS).cast("int")).cast("double").alias(f"cut{i}") for i in range(1, FRAGMENTS)]
    found = sets.select(*quarters).approxQuantile([f"cut{i}" for i in range(1, FRAGMENTS)], [0.5], 0.05)
    cuts = sorted(int(c[0]) for c in found if c)

    def possible(a: str, b: str) -> Column:
        """Seen from the first n-gram in common, what comes before it on either side is not in the other set."""
        most = F.least(F.col(f"{a}.n_grams") - F.col(f"{a}.before"), F.col(f"{b}.n_grams") - F.col(f"{b}.before"))
        return similar(most, F.col(f"{a}.n_grams"), F.col(f"{b}.n_grams"), percent)

    centres = stored(leads.groupBy("gram").agg(
        F.min(F.struct("before", "n_grams", "set_id")).alias("centre"), F.count(F.lit(1)).alias("sets")
    ).where("sets > 1").select("gram", "centre.*"), "centres")
    near_centre = leads.alias("a").join(centres.alias("b"), "gram").where(
        (F.col("a.set_id") != F.col("b.set_id")) & possible("a", "b")
    ).select(F.col("a.set_id").alias("left"), F.col("b.set_id").alias("right")).distinct()
    links = stored(linked(near_centre, sets, cuts, percent), "links-to-centres")

    labels = components(links).toDF("set_id", "component")
    labelled = leads.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    centre_labels = centres.join(labels, "set_id", "left").select(
        "gram", F.coalesce("component", "set_id").alias("centre_component"))
    labelled = stored(labelled.join(centre_labels, "gram"), "labelled-grams")
    apart = labelled.where("component <> centre_component").alias("a").join(labelled.alias("b"), "gram").where(
        (F.col("a.component") != F.col("b.component")) & possible("a", "b")
    ).select(F.least("a.set_id", "b.set_id").alias("left"), F.greatest("a.set_id", "b.set_id").alias("right")).distinct()
    links = links.unionAll(linked(apart, sets, cuts, percent))

    # Ids are summed up by set before sets meet in their components, so copies of one text don't gather anywhere.
    members = stored(documents.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("smallest")).join(
        components(links).toDF("set_id", "component"), "set_id", "left"
    ).withColumn("component", F.coalesce("component", "set_id")), "members")
    smallest = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_set = members.join(smallest, "component").select("set_id", "component_id")
    return documents.join(by_set, "set_id", "left").select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` of which one stays in each group that is linked, over any number of links.

    The row with the smallest doc_id stays. Rows without an id come after all
    others, and equal or missing ids are told apart by a digest of the text.
    Rows that are equal in both id and text stay or go together.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.md5("text").alias("digest"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), n, percent)
    others = found.where("component_id <> doc_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(others, key == others["copy"], "left_anti")
