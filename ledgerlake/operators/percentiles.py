"""Exact continuous percentiles per group without gathering a group's values in one task.

For n values sorted ascending, the continuous p-th percentile lies at
0-based position p * (n - 1): the value at rank floor(pos) + 1 plus the
fraction of the step to the next rank. Only two ranks per percentile are
needed, so instead of sorting a group its values are counted per
(group, log-scale bin, value). A running count over the (at most about a
thousand) bins of a group finds the bins holding the wanted ranks, and only
the distinct values inside those narrow bins are ranked. Interpolation and
half-up rounding to whole cents use exact decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import from_cents
from ledgerlake.session import reliable_checkpoint

# Bins per doubling of the value: each bin spans about 2% of its values.
BINS_PER_DOUBLING = 32


def value_bin(x):
    """Monotone log-scale bin of a non-negative integer."""
    return F.floor(F.log2(x.cast("double") + F.lit(1.0)) * F.lit(BINS_PER_DOUBLING)).cast("int")


def exact_percentiles(df: DataFrame, group_cols: list[str], cents_col: str, percentiles: dict[str, float]) -> DataFrame:
    """One row per group with a DECIMAL(18,2) column per percentile of the non-negative integer cents.

    ``percentiles`` maps an output column name to p in [0, 1]. NULL values
    are ignored; a group whose values are all NULL gets NULL percentiles.
    """
    g = list(group_cols)
    x = F.col(cents_col).cast("long")
    # The only pass over the input: counts per (group, bin, value), NULL values as their own row,
    # written once because every later step reads them.
    per_value = reliable_checkpoint(
        df.groupBy(*g, value_bin(x).alias("_bin"), x.alias("_x")).agg(F.count(F.lit(1)).alias("_c")), "percentile-counts"
    )
    groups = per_value.groupBy(*g).agg(F.sum(F.when(F.col("_x").isNotNull(), F.col("_c"))).alias("_n")).select(
        *g, F.coalesce(F.col("_n"), F.lit(0)).alias("_n")
    )
    per_value = per_value.where(F.col("_x").isNotNull())
    per_bin = per_value.groupBy(*g, "_bin").agg(F.sum("_c").alias("_cb"))
    running = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = per_bin.withColumn("_before", F.sum("_cb").over(running) - F.col("_cb"))

    # Wanted ranks: for each percentile, floor(pos) + 1 and the next one (capped at n).
    wanted = []
    for name, p in percentiles.items():
        pos = F.lit(Decimal(str(p))) * (F.col("_n") - 1)
        lo = F.floor(pos).cast("long")
        frac = (pos - lo).cast("decimal(20,18)")
        wanted.append(F.struct(F.lit(name).alias("_name"), (lo + 1).alias("_r1"),
                               F.least(lo + 2, F.col("_n")).alias("_r2"), frac.alias("_frac")))
    ranks = groups.where(F.col("_n") > 0).select(*g, F.inline(F.array(*wanted)))
    needed = ranks.select(*g, "_name", "_frac", F.explode(F.array(
        F.struct(F.lit(1).alias("_which"), F.col("_r1").alias("_r")),
        F.struct(F.lit(2).alias("_which"), F.col("_r2").alias("_r")),
    )).alias("_w")).select(*g, "_name", "_frac", "_w._which", "_w._r")

    located = needed.join(bins, g).where(
        (F.col("_before") < F.col("_r")) & (F.col("_r") <= F.col("_before") + F.col("_cb"))
    ).select(*g, "_name", "_frac", "_which", "_r", "_bin", "_before")
    in_bins = per_value.join(located.select(*g, "_bin").distinct(), g + ["_bin"], "left_semi")
    within = Window.partitionBy(*g, "_bin").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = in_bins.withColumn("_through", F.sum("_c").over(within))
    picked = located.join(ranked, g + ["_bin"]).where(F.col("_before") + F.col("_through") >= F.col("_r")).groupBy(
        *g, "_name", "_frac", "_which"
    ).agg(F.min("_x").alias("_v"))

    pairs = picked.groupBy(*g, "_name", "_frac").agg(
        F.max(F.when(F.col("_which") == 1, F.col("_v"))).alias("_a"),
        F.max(F.when(F.col("_which") == 2, F.col("_v"))).alias("_b"),
    )
    exact = F.col("_a").cast("decimal(20,0)") + F.col("_frac") * (F.col("_b") - F.col("_a")).cast("decimal(20,0)")
    results = pairs.select(*g, "_name", from_cents(F.round(exact, 0)).alias("_value"))
    out = groups.select(*g)
    for name in percentiles:
        one = results.where(F.col("_name") == name).select(*g, F.col("_value").alias(name))
        out = out.join(one, g, "left")
    return out
