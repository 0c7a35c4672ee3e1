"""How KPI metrics move together: linear and rank correlations."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwatch.session import checkpoint_dir


def value_ranks(df: DataFrame, metrics: list[str], blocks: int | None = None) -> DataFrame:
    """Ranks of every metric's values among the rows where another metric is present, too.

    Returns metric, value and ``ranks``, an array with one rank for each of
    ``metrics``; equal values share the mean of their ranks. Values are counted,
    cut into blocks of adjacent ones and counted on from block to block, so no
    metric is sorted in one task.
    """
    spark = df.sparkSession
    present = [F.col(m).isNotNull().cast("long").alias(m) for m in metrics]
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    rows = df.select(*present, each.alias("v")).select(*metrics, "v.*").filter(F.col("value").isNotNull())
    counts = rows.groupBy("metric", "value").agg(*[F.sum(m).alias(m) for m in metrics])
    checkpoint_dir(spark)
    n_blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored, so that every later step sees the same blocks.
    counts = counts.repartitionByRange(n_blocks, "metric", "value").checkpoint(eager=True)
    counts = counts.withColumn("_block", F.spark_partition_id())
    earlier = Window.partitionBy("metric").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    held = counts.groupBy("metric", "_block").agg(*[F.sum(m).alias(m) for m in metrics])
    held = held.select("metric", "_block", *[F.coalesce(F.sum(m).over(earlier), F.lit(0)).alias(f"_before_{m}") for m in metrics])
    inside = Window.partitionBy("metric", "_block").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Ranks run from (all smaller + 1) to (all up to here); their mean is shared.
    ranks = [F.col(f"_before_{m}") + F.sum(m).over(inside) - (F.col(m) - 1) / F.lit(2.0) for m in metrics]
    return counts.join(held, ["metric", "_block"]).select("metric", "value", F.array(*ranks).alias("ranks"))


def kpi_correlations(clean: DataFrame, metrics: tuple[str, ...], blocks: int | None = None) -> DataFrame:
    """Pearson and Spearman correlation of every pair of metrics, over the rows that have both.

    Both are null for fewer than two rows or a constant metric.
    """
    names = sorted(m for m in metrics if m in clean.columns)
    checkpoint_dir(clean.sparkSession)
    ranks = value_ranks(clean, names, blocks).checkpoint(eager=True)
    ranked = clean.select(*names)
    for m in names:
        of_metric = ranks.filter(F.col("metric") == m).select(F.col("value").alias(m), F.col("ranks").alias(f"_{m}"))
        ranked = ranked.join(of_metric, m, "left")
    pairs = list(combinations(range(len(names)), 2))
    sides = [
        F.struct(
            F.lit(names[a]).alias("metric_a"),
            F.lit(names[b]).alias("metric_b"),
            F.col(names[a]).alias("a"),
            F.col(names[b]).alias("b"),
            F.col(f"_{names[a]}")[b].alias("rank_a"),
            F.col(f"_{names[b]}")[a].alias("rank_b"),
        )
        for a, b in pairs
    ]
    both = ranked.select(F.explode(F.array(*sides)).alias("p")).select("p.*").filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    varies = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))

    def correlation(x: str, y: str) -> Column:
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.when(varies, F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)))

    found = both.groupBy("metric_a", "metric_b").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        correlation("a", "b").alias("pearson"),
        correlation("rank_a", "rank_b").alias("spearman"),
    )
    every = clean.sparkSession.createDataFrame([(names[a], names[b]) for a, b in pairs], "metric_a string, metric_b string")
    return every.join(found, ["metric_a", "metric_b"], "left").select(
        "metric_a", "metric_b", F.coalesce("n_pairs", F.lit(0)).alias("n_pairs"), "pearson", "spearman"
    )
