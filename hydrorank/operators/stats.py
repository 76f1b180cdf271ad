"""Distributed order statistics: exact ranks, exact and approximate quantiles.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and an unpartitioned window moves every row to one task.
Neither survives a group holding a third of a very large table. The exact
helpers here instead:

1. count rows per distinct (group, value), with partial aggregation;
2. cut the value axis into ``buckets`` ranges at approximate quantiles
   (a bounded sketch), so that every range holds a similar number of rows;
3. total each (group, range), turn the totals into offsets with a window over
   the small per-group range table, and finish with a window per (group, range).

The result gives, for every distinct value of a group, how many rows lie below
it and how many equal it, from which exact quantiles with linear interpolation
and average-of-ties percentile ranks follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
#: Split points in a run: about the root of their number, so that a value is compared with few of them.
STRIDE = 16


def _bucket_of(value: Column, splits: Column) -> Column:
    # Number of split points strictly below the value: 0 .. len(splits). Splits ascend and come in
    # runs of STRIDE, so the last splits of the runs tell which single run has to be looked at.
    runs = F.size(F.filter(splits["ends"], lambda s: s < value))
    return runs * STRIDE + F.size(F.filter(F.get(splits["runs"], runs), lambda s: s < value))


def _in_runs(splits: Column) -> Column:
    """Ascending split points cut into runs of STRIDE, and the last point of each full run."""
    starts = F.sequence(F.lit(0), F.size(splits), F.lit(STRIDE))
    runs = F.transform(starts, lambda i: F.slice(splits, i + 1, F.lit(STRIDE)))
    ends = F.transform(F.filter(runs, lambda r: F.size(r) == STRIDE), lambda r: F.element_at(r, -1))
    return F.struct(runs.alias("runs"), ends.alias("ends"))


def value_ranks(df: DataFrame, value: str, group_cols: list[str] | tuple[str, ...] = (),
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per distinct non-null (group, value).

    Columns: the group columns, ``value``, ``n_equal`` (rows with that value),
    ``n_below`` (rows of the group with a smaller value) and ``n`` (non-null rows
    of the group). NaN never reaches here: callers turn it into NULL first.
    """
    groups = list(group_cols)
    vals = df.select(*groups, F.col(value).alias("value")).where(F.col("value").isNotNull())
    counts = vals.groupBy(*groups, "value").agg(F.count(F.lit(1)).alias("n_equal"))
    probs = [i / buckets for i in range(1, buckets)]
    splits = vals.agg(F.percentile_approx("value", probs, 10 * buckets).alias("splits"))
    counts = (counts.crossJoin(F.broadcast(splits.select(_in_runs(F.col("splits")).alias("splits"))))
              .withColumn("bucket", _bucket_of(F.col("value"), F.col("splits")))
              .drop("splits"))
    per_bucket = counts.groupBy(*groups, "bucket").agg(F.sum("n_equal").alias("bucket_rows"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    offsets = per_bucket.select(
        *groups, "bucket",
        (F.sum("bucket_rows").over(by_group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("bucket_offset"),
        F.sum("bucket_rows").over(by_group).alias("n"),
    ).fillna(0, subset=["bucket_offset"])
    in_bucket = Window.partitionBy(*groups, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.join(offsets, [*groups, "bucket"])
    return ranked.select(
        *groups, "value", "n_equal",
        (F.col("bucket_offset") + F.coalesce(F.sum("n_equal").over(in_bucket), F.lit(0))).alias("n_below"),
        "n",
    )


def _holds_rank(rank: Column) -> Column:
    # The distinct value covers 0-based ranks n_below .. n_below + n_equal - 1.
    return (F.col("n_below") <= rank) & (rank < F.col("n_below") + F.col("n_equal"))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    group_cols: list[str] | tuple[str, ...] = (),
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    ``probs`` maps an output column name to a probability. Position ``p*(n-1)``
    in the ascending order is interpolated between its two neighbours, as
    NumPy's default and DuckDB's ``quantile_cont``. Groups without any non-null
    value are absent from the result.
    """
    groups = list(group_cols)
    ranks = value_ranks(df, value, groups, buckets)
    # n is the same on every row of a group, so each probability's two
    # neighbouring order statistics are picked by one conditional aggregate.
    picks = []
    for i, p in enumerate(probs.values()):
        pos = F.lit(float(p)) * (F.col("n") - 1)
        picks += [
            F.max(F.when(_holds_rank(F.floor(pos)), F.col("value"))).alias(f"_lo{i}"),
            F.max(F.when(_holds_rank(F.ceil(pos)), F.col("value"))).alias(f"_hi{i}"),
        ]
    agg = ranks.groupBy(*groups).agg(F.max("n").alias("_n"), *picks)
    outs = []
    for i, (name, p) in enumerate(probs.items()):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        outs.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return agg.select(*groups, *outs)


def approx_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                     group_cols: list[str] | tuple[str, ...] = (), accuracy: int = 10000) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: each is an observed value whose
    rank lies within ``n / accuracy`` of the exact position."""
    groups = list(group_cols)
    arr = F.percentile_approx(value, list(probs.values()), accuracy).alias("qs")
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(arr)
    return agg.select(*groups, *(F.col("qs")[i].alias(name) for i, name in enumerate(probs)))
