"""Section ranking: join the three geographic grains, scale, impute and score.

Global statistics (min/max, medians) are computed as small aggregates and
broadcast back as one-row or one-row-per-group tables, never with an
unpartitioned window, so no step moves a whole table into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.constants import REGIONAL_WEIGHTS, SCORE_WEIGHTS, TOP_N
from hydrorank.operators.stats import approx_quantiles, exact_quantiles

RANKING_COLUMNS = (
    "section_id", "municipality", "region", "cpro", "cmun", "codauto", "lon", "lat",
    "generation_norm", "drought_norm", "non_potability_norm", "demographic_fit_norm",
    "income_norm", "region_norm", "drought_imputed", "score",
)


def minmax_scale(df: DataFrame, column: str, output: str, values: DataFrame | None = None) -> DataFrame:
    """Add ``output`` = (x - min) / (max - min) over the non-null values of ``column``.

    A NULL stays NULL. When every value is NULL or the column is constant,
    every row (NULL ones included) gets 0.0. ``values``, when given, is a
    smaller table holding the same set of values of ``column``; the extremes
    are taken from it instead of from ``df``.
    """
    stats = (df if values is None else values).agg(F.min(column).alias("_mn"), F.max(column).alias("_mx"))
    x, mn, mx = F.col(column), F.col("_mn"), F.col("_mx")
    scaled = F.when(mx.isNull() | (mx == mn), F.lit(0.0)).otherwise((x - mn) / (mx - mn))
    return df.crossJoin(F.broadcast(stats)).withColumn(output, scaled).drop("_mn", "_mx")


def regional_composite(regions: DataFrame, weights: dict[str, float] = REGIONAL_WEIGHTS) -> DataFrame:
    """Composite of bottled-water demand, non-potable share and water stress, min-max scaled over regions."""
    composite = (F.col("population_norm")
                 * (F.lit(weights["bottled"]) * F.col("bottled_norm")
                    + F.lit(weights["non_potable"]) * F.col("non_potable_norm"))
                 + F.lit(weights["stress"]) * F.col("water_stress"))
    scored = regions.select("codauto", "region", composite.alias("composite"))
    return minmax_scale(scored, "composite", "region_norm")


def dedupe_first(df: DataFrame, keys: Sequence[str] = ("cpro", "cmun"), order: str = "row_no") -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value, all columns unchanged.

    An aggregate with ``min_by`` combines map-side, so a key repeated across
    many files costs one row per partition in the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.min_by(F.struct(*others), F.col(order)).alias("_first")
    return df.groupBy(*keys).agg(packed).select(*keys, "_first.*").select(*df.columns)


def towns(municipalities: DataFrame) -> DataFrame:
    """Municipalities reduced to their first row per (cpro, cmun) in file order."""
    return dedupe_first(municipalities)


def join_grains(sections: DataFrame, town_rows: DataFrame, drought: DataFrame, regions: DataFrame) -> DataFrame:
    """Attach municipal, drought and regional drivers to every census section.

    Town drivers and drought are both keyed by (cpro, cmun): they are joined to
    each other first, so the large section table is shuffled once. The regional
    table is tiny and adaptive execution broadcasts it from its measured size.
    """
    municipal = (town_rows.select("cpro", "cmun", "generation_norm", "non_potability")
                 .join(drought.select("cpro", "cmun", "drought_score"), ["cpro", "cmun"], "left"))
    composite = regional_composite(regions).select("codauto", "region", "region_norm")
    joined = (sections.join(municipal, ["cpro", "cmun"], "left")
              .join(composite, ["codauto"], "left"))
    joined = joined.withColumn("non_potability_norm", F.col("non_potability") / 100.0)
    # The sections' drought values are those of the towns some section points
    # to: take the extremes there, over distinct keys, not over a second pass
    # of the section join.
    reached = municipal.join(sections.select("cpro", "cmun").distinct(), ["cpro", "cmun"], "left_semi")
    return minmax_scale(joined, "drought_score", "drought_norm", values=reached)


def impute_median(df: DataFrame, column: str = "drought_norm", group: str = "codauto",
                  flag: str = "drought_imputed", approximate: bool = False) -> DataFrame:
    """Flag missing values, fill them with their group's median, then with the overall median.

    Group medians are over the non-null values; rows with a NULL group skip
    that step. The overall median is taken after the group fill. With
    ``approximate`` the medians come from a mergeable sketch instead.
    """
    median = approx_quantiles if approximate else exact_quantiles
    by_group = median(df.where(F.col(group).isNotNull()), column, {"_group_median": 0.5}, [group])
    flagged = (df.withColumn(flag, F.col(column).isNull())
               .join(F.broadcast(by_group), [group], "left")
               .withColumn(column, F.coalesce(F.col(column), F.col("_group_median")))
               .drop("_group_median"))
    overall = median(flagged, column, {"_overall_median": 0.5})
    return (flagged.crossJoin(F.broadcast(overall))
            .withColumn(column, F.coalesce(F.col(column), F.col("_overall_median")))
            .drop("_overall_median"))


def validate_weights(columns: Sequence[str], weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS) -> None:
    """Fail before any work when a driver column is missing or the weights do not sum to 1."""
    missing = [name for name, _ in weights if name not in columns]
    if missing:
        raise KeyError(f"missing driver columns: {', '.join(missing)}")
    total = sum(w for _, w in weights)
    if not math.isclose(total, 1.0, rel_tol=0.0, abs_tol=1e-9):
        raise ValueError(f"score weights sum to {total!r}, not 1")


def score_expression(weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS) -> Column:
    """Weighted sum of the drivers, added in the given order; NULL when any driver is NULL."""
    total = None
    for name, w in weights:
        term = F.lit(float(w)) * F.col(name)
        total = term if total is None else total + term
    return total


def weighted_score(df: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS,
                   output: str = "score") -> DataFrame:
    """Add the final score after checking the schema and weights."""
    validate_weights(df.columns, weights)
    return df.withColumn(output, score_expression(weights))


def ranking_order() -> list[Column]:
    """Score descending with NULL scores last, ties by section id."""
    return [F.col("score").desc_nulls_last(), F.col("section_id").asc()]


def top_sections(ranking: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` best sections with a 1-based rank.

    ``orderBy(...).limit(n)`` plans as a per-partition top-N followed by one
    merge of at most ``n`` rows per partition.
    """
    top = ranking.orderBy(*ranking_order()).limit(n)
    # top holds at most n rows, so a window over it is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())).cast("int"))
