"""Name resolution against a gazetteer table, with a coordinate cache.

A lookup service answers a text query with coordinates; here its answers are
a table ``(query, lat, lon)``. Reservoirs try one query per regional
reservoir term, in order, and the first hit wins; towns try the bare name.
Resolved names, misses included, go to the cache so they are never retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.constants import COUNTRY_SUFFIX, RESERVOIR_TERMS


def pending_names(names: DataFrame, cache: DataFrame | None, column: str = "reservoir") -> DataFrame:
    """Distinct non-null names that the cache does not hold (exact text); no cache means none cached."""
    distinct = names.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    if cache is None:
        return distinct
    return distinct.join(cache.select("name"), "name", "left_anti")


def resolve_names(pending: DataFrame, gazetteer: DataFrame,
                  terms: Sequence[str] | None = RESERVOIR_TERMS, suffix: str = COUNTRY_SUFFIX) -> DataFrame:
    """Coordinates of each name from the first query that the gazetteer answers.

    With ``terms`` the queries are ``"{term} {name}{suffix}"`` in term order;
    with ``terms=None`` the only query is ``"{name}{suffix}"``. Matching is exact.
    Output: name, term (NULL when none matched or in plain mode), lat, lon.
    """
    if terms:
        tries = pending.select("name", F.posexplode(F.array(*(F.lit(t) for t in terms))).alias("pos", "term"))
        tries = tries.withColumn("query", F.concat(F.col("term"), F.lit(" "), F.col("name"), F.lit(suffix)))
    else:
        tries = pending.select("name", F.lit(0).alias("pos"), F.lit(None).cast("string").alias("term"),
                               F.concat(F.col("name"), F.lit(suffix)).alias("query"))
    hits = tries.join(gazetteer.select("query", "lat", "lon"), "query")
    best = hits.groupBy("name").agg(F.min_by(F.struct("term", "lat", "lon"), F.col("pos")).alias("hit"))
    return (pending.select("name").join(best, "name", "left")
            .select("name", F.col("hit.term").alias("term"), F.col("hit.lat").alias("lat"),
                    F.col("hit.lon").alias("lon")))


def extend_cache(cache: DataFrame, resolved: DataFrame) -> DataFrame:
    """The whole cache after adding the resolved names (misses included), flagged ``is_new``."""
    old = cache.select("name", "lat", "lon", F.lit(False).alias("is_new"))
    new = resolved.select("name", "lat", "lon", F.lit(True).alias("is_new"))
    return old.unionByName(new)
