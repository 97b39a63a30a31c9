"""Summary statistics: exact per-key quartiles and fleet-wide approximate quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlens.sources.sinks import reuse_point

QUARTILES = (0.25, 0.5, 0.75)


def describe_exact(
    df: DataFrame,
    value: str,
    key: str = "meter_id",
    quantiles: Sequence[float] = QUARTILES,
    buckets: int = 1 << 20,
) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quantiles and max per key.

    For quantile ``q`` of ``n`` sorted values ``x0..x(n-1)``, with ``h = (n-1)q``,
    the result interpolates linearly between ``x(floor h)`` and ``x(ceil h)``.

    No key's values are gathered in one place. A first pass takes count, mean,
    deviation, min and max; a second counts values in ``buckets`` equal-width
    buckets between min and max (partial aggregation, so at most ``buckets`` rows
    per key cross the shuffle); the cumulative counts locate the bucket holding
    each wanted rank; a last pass ranks only the values of those few buckets,
    after collapsing repeated values. Output: ``key, n, mean, stddev, min,
    p25, p50, p75, max`` (quantile columns are named ``p`` + percent).
    """
    # Stored, so that the values are computed once for all three passes; a busy key's
    # values lie in many files.
    pairs = reuse_point(df.select(key, F.col(value).alias("_v")), "described-values")
    # Keys whose values are all NULL keep a row with n = 0 and NULL statistics.
    stats = pairs.groupBy(key).agg(
        F.count("_v").alias("n"),
        F.avg("_v").alias("mean"),
        F.stddev_samp("_v").alias("stddev"),
        F.min("_v").alias("min"),
        F.max("_v").alias("max"),
    )
    vals = pairs.where(F.col("_v").isNotNull())
    width = F.col("max") - F.col("min")
    bucket = F.when(
        width > 0, F.least(F.floor((F.col("_v") - F.col("min")) / width * F.lit(float(buckets))), F.lit(buckets - 1))
    ).otherwise(F.lit(0)).cast("long")
    bucketed = vals.join(stats.select(key, "min", "max"), key).withColumn("_b", bucket).select(key, "_b", "_v")

    hist = bucketed.groupBy(key, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_before", F.coalesce(F.sum("_c").over(by_bucket), F.lit(0)))

    # Wanted 0-based ranks: floor(h) and ceil(h) for each quantile.
    wanted = stats.select(
        key,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("qi"),
                        F.lit(side).alias("side"),
                        (F.floor if side == 0 else F.ceil)((F.col("n") - 1) * F.lit(float(q))).cast("long").alias("rank"),
                    )
                    for i, q in enumerate(quantiles)
                    for side in (0, 1)
                ]
            )
        ).alias("w"),
    ).select(key, "w.qi", "w.side", "w.rank")
    located = wanted.join(hist, key).where(
        (F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_c"))
    ).select(key, "qi", "side", "_b", (F.col("rank") - F.col("_before")).alias("_r"))

    # Exact ranks inside the located buckets, over distinct values with their counts.
    target_buckets = located.select(key, "_b").distinct()
    distinct_vals = (
        bucketed.join(target_buckets, [key, "_b"], "left_semi").groupBy(key, "_b", "_v").agg(F.count(F.lit(1)).alias("_k"))
    )
    in_bucket = Window.partitionBy(key, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    distinct_vals = distinct_vals.withColumn("_vbefore", F.coalesce(F.sum("_k").over(in_bucket), F.lit(0)))
    picked = located.join(distinct_vals, [key, "_b"]).where(
        (F.col("_r") >= F.col("_vbefore")) & (F.col("_r") < F.col("_vbefore") + F.col("_k"))
    ).select(key, "qi", "side", "_v")

    parts = picked.groupBy(key).agg(
        *[
            F.max(F.when((F.col("qi") == i) & (F.col("side") == side), F.col("_v"))).alias(f"_q{i}_{side}")
            for i in range(len(quantiles))
            for side in (0, 1)
        ]
    )
    out = stats.join(parts, key, "left")
    cols = []
    for i, q in enumerate(quantiles):
        h = (F.col("n") - 1) * F.lit(float(q))
        frac = h - F.floor(h)
        lo, hi = F.col(f"_q{i}_0"), F.col(f"_q{i}_1")
        cols.append((lo + (hi - lo) * frac).alias(f"p{int(round(q * 100))}"))
    return out.select(key, "n", "mean", "stddev", "min", *cols, "max")


def approx_quartiles(df: DataFrame, value: str, rank_error: float = 0.001) -> DataFrame:
    """Fleet-wide count and approximate quartiles of a column, in one row.

    ``percentile_approx`` keeps a mergeable sketch per task, so the whole input is
    never gathered; each returned value is an input value whose rank is within
    ``rank_error`` of the exact rank.
    """
    accuracy = max(1, int(round(1.0 / rank_error)))
    v = F.col(value)
    q = F.percentile_approx(v, list(QUARTILES), accuracy)
    return (
        df.where(v.isNotNull() & ~F.isnan(v))
        .agg(F.count(v).alias("n"), q.alias("_q"))
        .select("n", *[F.col("_q")[i].alias(f"p{int(p * 100)}") for i, p in enumerate(QUARTILES)])
    )
