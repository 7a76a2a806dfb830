"""Top-k and ranking operators that stay safe when one group is very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelmart.sources.storage import stored


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first k rows of each group in ``order`` (which must be total), numbered 1..k.

    Written as ``row_number() <= k``: Spark inserts a partial window group
    limit before the shuffle, so each map task sends at most k rows per group
    and a hot group never moves more than k rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)


# Order-preserving value buckets: a double maps to (binary exponent, top 12
# mantissa bits), so one group's distinct values spread over many buckets
# while bucket order follows value order.
MANTISSA_BUCKETS = 4096
EXPONENT_OFFSET = 1100


def value_bucket(v: Column) -> Column:
    """Non-decreasing in ``v`` (NaN above +inf, as Spark orders them); NULL for NULL.

    A pure function of the value, so every branch of a plan assigns the same
    bucket without sampling. ``log2`` is semi-monotonic, and the mantissa
    part is clamped, so rounding at powers of two cannot break the order.
    """
    a = F.abs(v)
    e = F.floor(F.log2(a))
    sub = F.least(F.greatest(F.floor((a / F.pow(F.lit(2.0), e) - 1) * MANTISSA_BUCKETS), F.lit(0)),
                  F.lit(MANTISSA_BUCKETS - 1))
    magnitude = (e + EXPONENT_OFFSET) * MANTISSA_BUCKETS + sub + 1
    top = float(4 * EXPONENT_OFFSET * MANTISSA_BUCKETS)
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(F.isnan(v), F.lit(top + 2))
        .when(v == float("inf"), F.lit(top + 1))
        .when(v == float("-inf"), F.lit(-top - 1))
        .when(v > 0, magnitude)
        .when(v < 0, -magnitude)
        .otherwise(F.lit(0.0))
    )


def rank_rows_by_value(df: DataFrame, group: Sequence[str], value: str, rank_col: str) -> DataFrame:
    """Attach 1 + number of rows of the same group ordered before each row (value descending, NaN first,
    NULL last); equal values share a rank and leave a gap.

    Built to stay distributed when one group holds a large share of rows:

    1. rows reduce to distinct (group, value) pairs with counts, so repeated
       values (many exact zeros, copies) combine map-side; these counts are
       written once to the shared folder, for steps 2 and 3;
    2. each value gets an order-preserving bucket; the running count runs per
       (group, bucket), so a hot group is spread over many small windows;
    3. bucket totals (bounded by the number of buckets, not by rows) give each
       bucket its offset within the group;
    4. ranks join back to the rows on (group, value), an equi-join that
       adaptive execution splits when one value is hot.
    """
    v = F.col(value)
    counts = stored(df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n")), "value-counts").withColumn(
        "_b", F.coalesce(-value_bucket(v), F.lit(float("inf")))
    )
    in_bucket = Window.partitionBy(*group, "_b").orderBy(v.desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = counts.withColumn("_before", F.coalesce(F.sum("_n").over(in_bucket), F.lit(0)))
    totals = counts.groupBy(*group, "_b").agg(F.sum("_n").alias("_bucket_rows"))
    earlier = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_rows").over(earlier), F.lit(0))).drop(
        "_bucket_rows"
    )
    keyed = [F.col(g).alias(f"_g_{g}") for g in group]
    ranks = local.join(offsets, [*group, "_b"]).select(
        *keyed, v.alias("_v"), (F.lit(1) + F.col("_offset") + F.col("_before")).cast("long").alias(rank_col)
    )
    cond = [df[g].eqNullSafe(ranks[f"_g_{g}"]) for g in group] + [df[value].eqNullSafe(ranks["_v"])]
    return df.join(ranks, cond, "inner").drop(*[f"_g_{g}" for g in group], "_v")
