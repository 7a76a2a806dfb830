"""How firm the yearly ranks of states by incidence are.

Each state's district values are drawn anew many times, with replacement, and
all states are ranked again each time. How far a state's mean and rank wander
tells how much they rest on a few districts.

Values are dealt to parts of bounded size, so that a state with very many
districts is drawn by many tasks. How many of a redraw's values come from which
part is drawn first, which leaves the outcome distributed as if drawn at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelmart.plans.districts import district_values
from panelmart.sources.storage import stored

#: With so many, practically no bound lies outside the 1st to 5th percentile from its end.
REDRAWS = 2000
PART_SIZE = 512
BOUNDS = (0.025, 0.975)
#: Means that agree to so many decimals share a rank.
DECIMALS = 10


def draws_per_part(parts: pd.DataFrame) -> pd.DataFrame:
    """For the parts of one state-year (``state, year, part, size``): how many values each redraw takes from each part."""
    parts = parts.sort_values("part")
    rng = np.random.default_rng([crc32(parts["state"].iloc[0].encode()), abs(int(parts["year"].iloc[0]))])
    left, values_left, draws = np.full(REDRAWS, parts["size"].sum()), parts["size"].sum(), []
    for size in parts["size"]:
        draws.append(rng.binomial(left, size / values_left))
        left, values_left = left - draws[-1], values_left - size
    return parts[["state", "year", "part"]].assign(draws=draws)


def drawn_totals(values: np.ndarray, draws: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each number in ``draws``, the sum of so many values drawn with replacement.

    Two values are drawn at once, as one of all pairs, which are equally likely too.
    """
    pairs, twos = np.add.outer(values, values).ravel(), draws // 2
    picked = np.append(pairs[rng.integers(0, len(pairs), twos.sum(), np.int32)], 0.0)
    totals = np.where(twos > 0, np.add.reduceat(picked, np.cumsum(twos) - twos), 0.0)
    return totals + values[rng.integers(0, len(values), len(draws), np.int32)] * (draws % 2)


def redraw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of the values that each redraw takes from a part."""
    for frame in frames:
        for row in frame.itertuples():
            rng = np.random.default_rng([crc32(row.state.encode()), abs(row.year), row.part + 1])
            totals = drawn_totals(np.asarray(row.values), np.asarray(row.draws), rng)
            yield pd.DataFrame({"state": row.state, "year": row.year, "redraw": np.arange(REDRAWS), "total": totals})


def state_rank_confidence(stg: DataFrame) -> DataFrame:
    """Each state's mean incidence and rank in a year, with the range that 95 % of redraws fall in.

    ``state, year, districts, mean_api, mean_low, mean_high, rank, rank_low, rank_high``;
    rank 1 has the highest mean. The draws depend only on the state, the year
    and the values, so reruns agree. Expects staging with clean names.
    """
    values = stored(district_values(stg).withColumnsRenamed({"state_clean": "state", "district_clean": "district"}), "district-values")
    states = values.groupBy("state", "year").agg(F.count("api").alias("districts"), F.avg("api").alias("mean_api"))

    dealt = values.join(states, ["state", "year"]).withColumn(
        "part", F.pmod(F.xxhash64("district"), F.ceil(F.col("districts") / PART_SIZE)).cast("int"))
    parts = stored(dealt.groupBy("state", "year", "part").agg(F.sort_array(F.collect_list("api")).alias("values")), "district-value-parts")
    # These rows are few bytes but much work, so their tasks must not be merged by size.
    sizes = parts.select("state", "year", "part", F.size("values").alias("size")).repartition(
        int(stg.sparkSession.conf.get("spark.sql.shuffle.partitions")), "state", "year")
    draws = sizes.groupBy("state", "year").applyInPandas(
        draws_per_part, "state string, year int, part int, draws array<int>")
    totals = parts.join(draws, ["state", "year", "part"]).mapInPandas(redraw, "state string, year int, redraw int, total double")

    def rank(*within: str) -> F.Column:
        return F.rank().over(Window.partitionBy(*within).orderBy(F.round("mean_api", DECIMALS).desc())).cast("long")

    redrawn = totals.groupBy("state", "year", "redraw").agg(F.sum("total").alias("total")).join(
        states.select("state", "year", "districts"), ["state", "year"]).withColumn("mean_api", F.col("total") / F.col("districts"))
    # At this accuracy the percentiles of so few redraws are exact.
    ranges = redrawn.withColumn("rank", rank("year", "redraw")).groupBy("state", "year").agg(
        *[F.percentile_approx(c, list(BOUNDS), 10 * REDRAWS).alias(c) for c in ("mean_api", "rank")])
    ranges = ranges.select("state", "year", *[F.col(c)[i].alias(f"{name}_{end}") for c, name in (("mean_api", "mean"), ("rank", "rank"))
                                              for i, end in enumerate(("low", "high"))])
    return states.withColumn("rank", rank("year")).join(ranges, ["state", "year"]).select(
        "state", "year", "districts", "mean_api", "mean_low", "mean_high", "rank", "rank_low", "rank_high")
