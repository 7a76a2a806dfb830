"""Window operators over small, already-aggregated panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(partition: Sequence[str], measure: Column | str) -> Column:
    """1 + number of rows of the partition with a larger measure (NaN largest, NULL last); gaps after ties."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.rank().over(Window.partitionBy(*partition).orderBy(m.desc_nulls_last())).cast("long")


def previous_values(df: DataFrame, entity: Sequence[str], order: Sequence[str], cols: Sequence[str],
                    suffix: str = "_prev") -> DataFrame:
    """Add the previous row's value of each column per entity in ``order``; one window, one shuffle."""
    w = Window.partitionBy(*entity).orderBy(*order)
    return df.select("*", *[F.lag(c).over(w).alias(f"{c}{suffix}") for c in cols])
