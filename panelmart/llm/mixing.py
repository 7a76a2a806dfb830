"""Mixing document sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis); in ascending key order the documents of a source
form a weighted sample for any budget. A source's target is met by whole epochs
first, then by the documents at the front of that order, whose running size
decides where the budget ends.

The running size is a two-level prefix sum: keys fall into narrow bins, bins
get their offset from the small table of bin totals, and windows run inside
one bin of one source. A source that holds most of the corpus is thereby
spread over as many tasks as any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.llm.shared import stored

WORD = r"[^\x20\x09-\x0D]+"
#: A bin of keys holds about so many documents of one source.
DOCS_PER_BIN = 2_000
#: Keys are drawn on a grid of so many steps.
STEPS = 1 << 52


def word_count(text: Column) -> Column:
    """Words separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """``source, source_size, docs, target`` for each source of (source, size) rows.

    Sources take the weights in turn, in code-point order with null last, and
    divide ``share`` times all sizes by them. No target exceeds ``most_epochs``
    times its source's size; what is above goes to the others by weight.

    Taken by rising (limit / weight), sources reach their limit one after the
    other while the level (budget left / weights left) is above that ratio. The
    first level below its ratio holds for all the rest. One row per source is
    all that these windows see.
    """
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    parts = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("docs"))
        .withColumn("weight", F.get(cycle, position % len(weights)))
        .withColumn("limit", most_epochs * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
    )
    rising = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    budget = share * F.sum("source_size").over(Window.partitionBy())
    reached = F.coalesce(F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    return (
        parts.withColumn("level", (budget - reached) / weights_left)
        .withColumn("level", F.max(F.when(F.col("level") < F.col("ratio"), F.col("level"))).over(Window.partitionBy()))
        .select("source", "source_size", "docs",
                F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))
    )


def mix_sources(docs: DataFrame, quality: DataFrame | None = None, weights: Sequence[float] = (3, 1, 2),
                share: float = 1.5, most_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken, draw, source``.

    ``size`` is the number of words; ``taken`` the words that the mix takes from
    the document, repeats counted. Each source's ``taken`` adds up to its target,
    rounded down: the document at which the budget ends is taken in part.
    ``quality`` (``doc_id, weight``, one row per id) makes documents of higher
    weight likelier in the fractional epoch; documents without a positive weight
    count 1. ``draw``, from which a document's key follows, depends on seed, id
    and text only, so reruns agree.

    Null text has size 0, and documents of size 0 are never taken. A null source
    is a source of its own. Repeated rows are documents like any other. Further
    columns are ignored. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(seed).alias("draw"))
    sized = stored(sized, "document-sizes")
    weight = F.lit(1.0)
    drawn = sized
    if quality is not None:
        weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(1.0)
        drawn = sized.join(quality.select("doc_id", "weight"), "doc_id", "left")
    uniform = (F.pmod("draw", F.lit(STEPS)) + 0.5) / STEPS
    drawn = drawn.withColumn("key", -F.log(uniform) / weight)

    targets = source_targets(sized, weights, share, most_epochs).withColumnRenamed("source", "mixed_source")
    # 1 - exp(-key) spreads unweighted keys evenly over 0 to 1; higher keys never fall into lower bins.
    bins = F.ceil(F.col("docs") / DOCS_PER_BIN)
    drawn = drawn.join(targets, F.col("source").eqNullSafe(F.col("mixed_source"))).drop("mixed_source").withColumn(
        "bin", F.floor((1 - F.exp(-F.col("key"))) * bins))
    bin_offset = F.sum("bin_size").over(
        Window.partitionBy("bin_source").orderBy("bin_number").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (
        drawn.groupBy(F.col("source").alias("bin_source"), F.col("bin").alias("bin_number"))
        .agg(F.sum("size").alias("bin_size"))
        .select("bin_source", "bin_number", F.coalesce(bin_offset, F.lit(0)).alias("offset"))
    )
    in_bin = Window.partitionBy("source", "bin").orderBy("key", "doc_id", "draw")
    before = F.coalesce(F.sum("size").over(in_bin.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    epochs = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    left = F.floor(F.col("target") - epochs * F.col("source_size")) - F.col("offset") - F.col("before")
    return (
        drawn.withColumn("before", before)
        .join(offsets, F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("bin_number")))
        .select("doc_id", "size", "source_size", "target",
                (epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))).cast("long").alias("taken"), "draw", "source")
    )


def draw(seed: int) -> Column:
    """A document's place on the grid of random numbers."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def mixed_documents(docs: DataFrame, quality: DataFrame | None = None, seed: int = 17, **shares) -> DataFrame:
    """The documents of the mix, whole and with all their columns, each as often as ``mix_sources`` takes it.

    The document at which a source's budget ends is taken whole too, so a
    source exceeds its target by less than one document. Rows that repeat id, text
    and source share what is taken from them as evenly as whole rows allow.
    Null and empty texts have no words and are never taken. An empty table gives
    an empty result.
    """
    key = F.xxhash64("draw", F.col("source").isNull(), "source")
    copies = mix_sources(docs, quality, seed=seed, **shares).groupBy(key.alias("key")).agg(
        F.sum(F.when(F.col("taken") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0)).alias("copies"),
        F.count(F.lit(1)).alias("rows"),
    ).where("copies > 0")
    # The whole row is one column here, so its own columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), draw(seed).alias("draw"), "source").select("row", key.alias("key"))
    number = F.row_number().over(Window.partitionBy("key").orderBy(F.lit(0)))
    times = F.floor(F.col("copies") / F.col("rows")) + (F.col("number") <= F.col("copies") % F.col("rows")).cast("int")
    return (
        rows.withColumn("number", number).join(copies, "key")
        .select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")
    )


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id, weight`` from 0/1 quality labels: 0.5 for poor and 2 for good documents, the mean for conflicting labels."""
    return labels.where("doc_id is not null").groupBy("doc_id").agg((0.5 + 1.5 * F.avg("quality")).alias("weight"))
