"""Learning missing non-potability from location.

Towns are clustered on their coordinates with k-means, and a random forest
predicts non-potability from latitude, longitude, the cluster label and the
distance to a fixed centre. Training and prediction run on Spark ML, which
distributes both over the town table; only model parameters (k centres, the
trees) live on the driver.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrorank.functions.constants import GEO_CLUSTERS, IMPUTATION_CENTRE
from hydrorank.functions.geo import haversine_km
from hydrorank.operators.stats import value_ranks
from hydrorank.sources.scratch import materialize

SEED = 42
#: Degrees that a centre may still move in the last round.
SETTLED = 1e-11
#: Rounds within Spark ML, which keeps the points in memory. Large tables need hundreds.
FAST_ROUNDS = 5000


def _nearest_centre(centres: list[tuple[float, float]]) -> tuple[Column, Column]:
    """Index of the nearest centre (Euclidean on lat/lon) and the distance to it, as Columns."""
    dists = F.array(*(F.struct(
        F.sqrt(F.pow(F.col("lat") - F.lit(c_lat), 2) + F.pow(F.col("lon") - F.lit(c_lon), 2)).alias("d"),
        F.lit(i).alias("i")) for i, (c_lat, c_lon) in enumerate(centres)))
    best = F.array_min(dists)
    return best["i"], best["d"]


def geo_clusters(points: DataFrame, keys: list[str], k: int = GEO_CLUSTERS, max_rounds: int = 1000) -> DataFrame:
    """Converged k-means partition of located points on (lat, lon).

    Spark ML's k-means runs until its centres settle; Lloyd rounds then run as
    DataFrame aggregates until every centre is the mean of its members, so
    each point is also closest to its own centre. An emptied cluster restarts
    at the point farthest from its centre. Output per point: cluster,
    centre_lat, centre_lon, distance. Raises when ``max_rounds`` do not suffice.
    """
    # Every round reads the points, so they are written once.
    located = materialize(points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*keys, "lat", "lon"), "cluster-points")
    distinct = located.select("lat", "lon").distinct().count()
    k = min(k, distinct)
    if k == 0:
        return located.select(*keys, F.lit(None).cast("int").alias("cluster"),
                              F.lit(None).cast("double").alias("centre_lat"),
                              F.lit(None).cast("double").alias("centre_lon"),
                              F.lit(None).cast("double").alias("distance"))
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=SEED, maxIter=FAST_ROUNDS, tol=SETTLED).fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    for _ in range(max_rounds):
        idx, _dist = _nearest_centre(centres)
        means = (located.select(idx.alias("cluster"), "lat", "lon").groupBy("cluster")
                 .agg(F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).collect())
        new = list(centres)
        seen = set()
        for row in means:
            new[row["cluster"]] = (row["lat"], row["lon"])
            seen.add(row["cluster"])
        for empty in sorted(set(range(k)) - seen):
            idx2, dist2 = _nearest_centre(new)
            far = located.select("lat", "lon", dist2.alias("d")).orderBy(F.col("d").desc()).first()
            new[empty] = (far["lat"], far["lon"])
        # Sums in another order differ in their last digits, so centres need not repeat exactly.
        moved = max(abs(a - b) for old, centre in zip(centres, new) for a, b in zip(old, centre))
        centres = new
        if moved <= SETTLED:
            break
    else:
        raise RuntimeError(f"clusters still move after {max_rounds} rounds")
    idx, dist = _nearest_centre(centres)
    lookup = F.array(*(F.struct(F.lit(a).alias("lat"), F.lit(b).alias("lon")) for a, b in centres))
    assigned = located.select(*keys, "lat", "lon", idx.alias("cluster"), dist.alias("distance"))
    return assigned.select(
        *keys, F.col("cluster").cast("int").alias("cluster"),
        F.element_at(lookup, F.col("cluster") + 1)["lat"].alias("centre_lat"),
        F.element_at(lookup, F.col("cluster") + 1)["lon"].alias("centre_lon"),
        "distance")


def location_features(towns: DataFrame, clusters: DataFrame, keys: list[str],
                      centre: tuple[float, float] = IMPUTATION_CENTRE) -> DataFrame:
    """Towns with lat, lon, cluster label and distance to the centre, as a feature vector."""
    feats = (towns.join(clusters.select(*keys, "cluster"), keys, "left")
             .withColumn("centre_km", haversine_km(F.col("lat"), F.col("lon"), F.lit(centre[0]), F.lit(centre[1])))
             .withColumn("cluster_f", F.col("cluster").cast("double")))
    located = feats.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return VectorAssembler(inputCols=["lat", "lon", "cluster_f", "centre_km"], outputCol="features").transform(located)


def is_held_out(keys: list[str], folds: int = 5) -> Column:
    """Deterministic one-in-``folds`` hold-out by a hash of the key, independent of partitioning."""
    return F.pmod(F.xxhash64(*keys), F.lit(folds)) == 0


def forest(label: str) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=label, predictionCol="prediction",
                                 numTrees=60, maxDepth=8, seed=SEED)


def imputation_quality(features: DataFrame, keys: list[str], label: str = "non_potability") -> DataFrame:
    """Hold-out R squared and RMSE of the forest, beside the RMSE of predicting the training mean."""
    measured = features.where(F.col(label).isNotNull())
    train = measured.where(~is_held_out(keys))
    test = measured.where(is_held_out(keys))
    model = forest(label).fit(train)
    scored = model.transform(test)
    mean = train.agg(F.avg(label).alias("_mean"))
    ev = RegressionEvaluator(labelCol=label, predictionCol="prediction")
    rmse = ev.setMetricName("rmse").evaluate(scored)
    r2 = ev.setMetricName("r2").evaluate(scored)
    baseline = (test.crossJoin(F.broadcast(mean))
                .agg(F.sqrt(F.avg(F.pow(F.col(label) - F.col("_mean"), 2))).alias("b")).first()["b"])
    n_pred = features.where(F.col(label).isNull()).count()
    spark = features.sparkSession
    row = (train.count(), test.count(), float(r2), float(rmse), float(baseline), n_pred)
    return spark.createDataFrame([row], "n_train bigint, n_test bigint, r2 double, rmse double, "
                                        "baseline_rmse double, n_predicted bigint")


def prediction_ranges(features: DataFrame, keys: list[str], label: str = "non_potability", sure: float = 0.9) -> DataFrame:
    """A prediction per town and the range that holds the true value with probability ``sure``.

    Measured towns are split at random, by a hash of their key: three fifths train the forests, a
    fifth calibrates the ranges and a fifth ('test') is left for the reader to check them on. A
    second forest learns the squares of the values; with the first it tells how much towns of a
    place vary. Errors of the calibration towns, in units of that variation, give the width of
    all ranges, so they are narrow where neighbours agree. With too few calibration towns to
    be sure, a range is all of 0 to 100; without any training town the prediction is null too.
    """
    fold = F.pmod(F.xxhash64(F.lit("ranges"), *keys), F.lit(5))
    part = F.when(F.col(label).isNull(), "predict").when(fold == 0, "test").when(fold == 1, "calibrate").otherwise("train")
    towns = materialize(features.select(*keys, "features", F.col(label).cast("double").alias("measured"), part.alias("part"))
                        .withColumn("square", F.pow("measured", 2)), "range-towns")
    train = towns.where("part = 'train'")
    if train.isEmpty():
        return towns.select(*keys, "part", "measured", F.lit(None).cast("double").alias("predicted"), F.lit(0.0).alias("low"), F.lit(100.0).alias("high"))
    expected = forest("measured").fit(train).transform(towns).withColumnRenamed("prediction", "mean")
    expected = forest("square").fit(train).transform(expected)
    # One more unit of variation keeps places whose towns all agree from a range of no width.
    varies = 1 + F.sqrt(F.greatest(F.col("prediction") - F.pow("mean", 2), F.lit(0.0)))
    guessed = materialize(expected.select(*keys, "part", "measured", F.least(F.greatest("mean", F.lit(0.0)), F.lit(100.0)).alias("predicted"), varies.alias("varies")), "ranges")
    errors = guessed.where("part = 'calibrate'").select((F.abs(F.col("measured") - F.col("predicted")) / F.col("varies")).alias("error"))
    width = value_ranks(errors, "error").where(F.col("n_below") + F.col("n_equal") >= F.ceil(F.lit(sure) * (F.col("n") + 1))).agg(F.min("value").alias("width"))
    reach = F.col("width") * F.col("varies")
    return guessed.crossJoin(F.broadcast(width)).select(
        *keys, "part", "measured", "predicted",
        F.when(reach.isNull(), 0.0).otherwise(F.greatest(F.col("predicted") - reach, F.lit(0.0))).alias("low"),
        F.when(reach.isNull(), 100.0).otherwise(F.least(F.col("predicted") + reach, F.lit(100.0))).alias("high"))


def impute_with_forest(towns: DataFrame, features: DataFrame, keys: list[str],
                       label: str = "non_potability") -> DataFrame:
    """Measured values unchanged; missing ones predicted (clipped to 0-100) and flagged.

    Towns without coordinates keep a NULL value.
    """
    model = forest(label).fit(features.where(F.col(label).isNotNull()))
    predicted = (model.transform(features.where(F.col(label).isNull()))
                 .select(*keys, F.least(F.greatest(F.col("prediction"), F.lit(0.0)), F.lit(100.0)).alias("_pred")))
    out = towns.select(*keys, label).join(predicted, keys, "left")
    return out.select(*keys, F.coalesce(F.col(label), F.col("_pred")).alias(label),
                      (F.col(label).isNull() & F.col("_pred").isNotNull()).alias("imputed"))
