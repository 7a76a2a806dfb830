"""Exact deduplication by sorting documents on their content.

Documents are range-partitioned on their normalised text with sampled
splitters and sorted externally inside each partition. Equal texts become
neighbours, and a window that compares each text in full with the one before
it elects the smallest id of every run.

The range key is a short prefix of the text followed by a 64-bit hash, so the
sampled splitters stay small and an opening line that many documents share
cannot fill one partition. Texts with very many copies would still meet in one
place; those reduce to (text, smallest id, count) on the map side instead, and
their rows look the winner up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.shared import stored

#: A text with more copies than this is counted before the shuffle instead of sorted.
HOT_COPIES = 256
#: So many of the most copied texts at most are treated so; this bounds the broadcast of their 8-byte hashes.
HOT_TEXTS = 65_536
PREFIX_CHARS = 24


def normalised_text(text: Column) -> Column:
    """Each run of space, tab, line feed, vertical tab, form feed or carriage return as one space; null is empty.

    The pattern skips single spaces, which are right already.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when their normalised forms are identical; of equal texts
    the row with the smallest id stays. Null text counts as empty. A row
    without an id stays only if no row of its group has one; rows that share
    the smallest id are all marked kept. Further columns of ``docs`` are
    ignored, whatever their names. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), normalised_text(F.col(text_column)).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    hot = F.broadcast(stored(
        rows.groupBy("text_hash").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > HOT_COPIES).orderBy(F.desc("copies"), "text_hash").limit(HOT_TEXTS)
        .select("text_hash"), "hot-texts",
    ))

    equal_texts = Window.partitionBy("prefix", "text_hash", "text")
    by_sort = (
        rows.join(hot, "text_hash", "left_anti")
        .withColumn("prefix", F.substring("text", 1, PREFIX_CHARS))
        .repartitionByRange("prefix", "text_hash")
        .withColumns({"keep_id": F.min("doc_id").over(equal_texts),
                      "group_size": F.count(F.lit(1)).over(equal_texts)})
    )

    hot_rows = rows.join(hot, "text_hash", "left_semi")
    winners = hot_rows.groupBy("text_hash", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    by_count = hot_rows.join(winners, ["text_hash", "text"])

    columns = ["doc_id", "keep_id", "group_size", "text"]
    return by_sort.select(columns).unionAll(by_count.select(columns)).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each distinct text: that with the smallest id, with all its columns as they were.

    Of rows that repeat both id and text, any one stays.
    """
    digest, no_id, known_id = "text_sha256", F.col("doc_id").isNull(), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    key = [F.col(digest), no_id.alias("no_id"), known_id.alias("known_id")]
    names = [digest, "no_id", "known_id"]
    kept = exact_duplicates(docs, id_column, text_column).where("kept").select(key).distinct()
    # The whole row is one column here, so its own columns may have any names.
    keyed = docs.select(
        F.struct("*").alias("row"), F.sha2(normalised_text(F.col(text_column)), 256).alias(digest), F.col(id_column).alias("doc_id")
    ).select("row", *key)
    number = F.row_number().over(Window.partitionBy(names).orderBy(F.lit(0)))
    return keyed.join(kept, names, "left_semi").withColumn("number", number).where("number = 1").select("row.*")
