"""Exact, linearly interpolated quantiles per group without holding a group in one task.

``percentile`` buffers every value of a group in one aggregation buffer, so one hot group (a zone
or feed with a third of all rows) would sit whole in one task. Here the work is split:

1. values are counted per ``(group, value)`` with a map-side combine, so repeated values
   collapse before any shuffle;
2. counts are rolled up per ``(group, bucket)`` of width ``bucket_width``; a window over those
   few bucket rows gives each bucket's starting rank;
3. a window over each ``(group, bucket)`` ranks the distinct values inside one bucket;
4. a grouped aggregate picks, per group, the values at the two ranks around ``q * (n - 1)`` and
   interpolates between them.

No step holds more than one bucket's distinct values, or one group's bucket totals, in a task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str | Column,
                    quantiles: Mapping[str, float], bucket_width: float = 1.0) -> DataFrame:
    """One row per group with a column per named quantile (``{"p50": 0.5}``), then ``_n`` (count of
    non-null values) and ``_max`` (largest value).

    Quantile q of n sorted values v0..v(n-1) is the value at position q * (n - 1), interpolated
    between its two neighbours. Null values are ignored.
    """
    groups = list(groups)
    v = F.col(value) if isinstance(value, str) else value
    counted = (df.select(*groups, v.cast("double").alias("_v"))
               .filter(F.col("_v").isNotNull())
               .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
               .withColumn("_b", F.floor(F.col("_v") / F.lit(bucket_width))))
    buckets = counted.groupBy(*groups, "_b").agg(F.sum("_c").alias("_bc"))
    by_bucket = Window.partitionBy(*groups).orderBy("_b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.select(
        *groups, "_b",
        (F.sum("_bc").over(by_bucket) - F.col("_bc")).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(*groups)).alias("_n"))
    in_bucket = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = (counted.join(buckets, [*groups, "_b"])
              .withColumn("_cum", F.col("_off") + F.sum("_c").over(in_bucket)))
    aggs, finals = [], []
    for name, q in quantiles.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        # Rank r (0-based) holds the smallest value whose cumulative count exceeds r.
        aggs.append(F.min(F.when(F.col("_cum") > lo, F.col("_v"))).alias(f"_{name}_lo"))
        aggs.append(F.min(F.when(F.col("_cum") > lo + 1, F.col("_v"))).alias(f"_{name}_hi"))
        aggs.append(F.max(pos - lo).alias(f"_{name}_frac"))
        lo_v, hi_v = F.col(f"_{name}_lo"), F.coalesce(F.col(f"_{name}_hi"), F.col(f"_{name}_lo"))
        finals.append((lo_v + F.col(f"_{name}_frac") * (hi_v - lo_v)).alias(name))
    picked = ranked.groupBy(*groups).agg(F.max("_n").alias("_n"), F.max("_v").alias("_max"), *aggs)
    return picked.select(*groups, *finals, "_n", "_max")


def approx_quantiles(df: DataFrame, groups: Sequence[str], value: str | Column,
                     quantiles: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Per group, values whose rank is within ``n / accuracy`` of each quantile's exact rank.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches map-side, so it
    scales to any input; it returns input values, never interpolated ones.
    """
    v = F.col(value) if isinstance(value, str) else value
    names = list(quantiles)
    arr = F.percentile_approx(v.cast("double"), [float(quantiles[n]) for n in names], accuracy)
    agg = df.groupBy(*groups).agg(arr.alias("_q"))
    return agg.select(*groups, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
