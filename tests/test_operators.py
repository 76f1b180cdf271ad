"""Operator cases on small rows built here, including odd ones (NULL, NaN, ties, duplicates)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from hydrorank.functions.constants import ZONES
from hydrorank.functions.geo import assign_zone, haversine_km
from hydrorank.functions.text import parse_day_first_date, parse_decimal_comma
from hydrorank.operators import drought as dr
from hydrorank.operators import quality as q
from hydrorank.operators import scoring as sc
from hydrorank.operators import spatial as sp
from hydrorank.operators import stats
from hydrorank.operators.stats import exact_quantiles, value_ranks


def test_grading_bounds(spark):
    rows = [("Plomo", 5.0), ("Plomo", 10.0), ("Plomo", 15.0), ("PH", 6.5), ("PH", 9.5), ("PH", 6.4),
            ("PH", 9.6), ("Escherichia coli", 0.0), ("Escherichia coli", 1.0), ("Plomo", None), ("Unlisted", 1.0)]
    df = spark.createDataFrame(rows, "parameter string, value double")
    got = [r[0] for r in df.select(q.grade(F.col("parameter"), F.col("value"))).collect()]
    assert got == [True, True, False, True, True, False, False, True, False, False, None]


def test_text_parsing(spark):
    df = spark.createDataFrame([("0,125",), ("<0,5",), ("1.234,5",), ("nan",), (" 7",), ("sin dato",), (None,)], "v string")
    got = [r[0] for r in df.select(parse_decimal_comma(F.col("v"))).collect()]
    assert got == [0.125, None, None, None, 7.0, None, None]
    dates = spark.createDataFrame([("05/01/2015",), ("5/1/2015",), ("05-01-2015",), ("05/01/2015 09:30:00",),
                                   ("31/02/2019",), ("00/00/0000",), ("sin fecha",), ("05/01-2015",)], "d string")
    got = [str(r[0]) for r in dates.select(parse_day_first_date(F.col("d"))).collect()]
    assert got == ["2015-01-05"] * 4 + ["None"] * 4


def test_sample_summary_counts_and_potability(spark):
    rows = [(1, "A", "2020-01-01", "Plomo", 5.0), (2, "A", "2020-01-01", "Nitrato", 80.0),
            (3, "A", "2020-01-01", "PH", 7.0),
            # a repeated parameter: the later line wins even when its value is unreadable
            (4, "B", "2020-01-01", "Plomo", 5.0), (5, "B", "2020-01-01", "Plomo", None)]
    lines = (spark.createDataFrame(rows, "row_no long, city string, d string, parameter string, value double")
             .select("row_no", F.lit("R").alias("region"), F.lit("P").alias("province"), "city",
                     F.to_date("d").alias("sample_date"), "parameter", "value"))
    out = {r["city"]: r for r in q.summarize_latest(q.latest_readings(lines)).collect()}
    assert (out["A"]["n_ok"], out["A"]["n_fail"], out["A"]["potable"], out["A"]["ph"]) == (2, 1, False, 7.0)
    assert (out["B"]["n_ok"], out["B"]["n_fail"], out["B"]["potable"]) == (0, 1, False)


@pytest.mark.parametrize("hardness, ph, n_ok, n_fail, expected", [
    (300.0, 7.0, 10, 0, 0.0), (None, 7.0, 10, 0, 0.0), (300.0, 7.0, 0, 0, 0.0),
    (900.0, 7.0, 10, 0, 63.809483), (20.0, 7.0, 10, 0, 28.166667),
    (300.0, 7.0, 9, 1, 3.596843), (300.0, 7.0, 1, 9, 32.371586),
])
def test_non_potability_cases(spark, hardness, ph, n_ok, n_fail, expected):
    df = spark.createDataFrame([("X", hardness, ph, n_ok, n_fail)],
                               "city string, hardness_mean double, ph_mean double, n_ok long, n_fail long")
    got = q.non_potability_score(df).first()["non_potability"]
    assert got == pytest.approx(expected, abs=1e-6)


def test_reservoir_risk_cases(spark):
    rows = [("E1", "2020-03-01", 100.0, 30.0), ("E1", "2020-06-01", 100.0, 50.0),
            ("E2", "2020-03-01", 100.0, 0.0), ("E2", "2020-06-01", 100.0, 100.0), ("E2", "2021-03-01", 100.0, 0.0),
            ("E3", "2020-03-01", 0.0, 5.0)]
    levels = spark.createDataFrame(rows, "reservoir string, t string, capacity double, stored double") \
        .withColumn("reading_time", F.to_timestamp("t").cast("timestamp_ntz"))
    out = {r["reservoir"]: r["risk"] for r in dr.reservoir_risk(levels).collect()}
    assert out["E1"] == pytest.approx(0.6) and out["E2"] == pytest.approx(0.75) and out["E3"] is None


@pytest.mark.parametrize("spi, plain, escalated", [
    ((-2.0, -2.0, -2.0), 67.0, 115.0), ((-0.99, -0.5, 0.0), 0.0, 0.0), ((-1.01, -0.5, 0.0), 17.14, 17.14),
    ((-2.0, 0.0, 0.0), 31.0, 79.0), ((0.0, 0.0, -2.0), 47.0, 95.0), ((float("nan"), None, -2.0), 47.0, 95.0),
])
def test_station_risk_cases(spark, spi, plain, escalated):
    df = spark.createDataFrame([("S", "Station", 40.0, -3.0, *spi)],
                               "station_code string, station string, lat double, lon double, "
                               "spi_6 double, spi_12 double, spi_24 double")
    for escalate, expected in ((False, plain), (True, escalated)):
        got = dr.station_risk(df, escalate=escalate, scales=(6, 12, 24)).first()["risk_total"]
        assert got == pytest.approx(expected)


def test_percentile_scale_case(spark):
    rows = [(f"S{i}", "s", 0.0, 0.0, -1.1, -1.1, -1.1) for i in range(20)] + [("T", "t", 0.0, 0.0, -5.0, -5.0, -5.0)]
    df = spark.createDataFrame(rows, "station_code string, station string, lat double, lon double, "
                                     "spi_6 double, spi_12 double, spi_24 double")
    scaled = dr.percentile_scale(dr.station_risk(df, scales=(6, 12, 24))).collect()
    assert all(r["risk_norm"] == pytest.approx(100.0) for r in scaled)


def test_zones_and_distance(spark):
    df = spark.createDataFrame([(28.1, -15.4), (39.6, 2.9), (40.4, -3.7), (None, 2.0)], "lat double, lon double")
    assert [r[0] for r in df.select(assign_zone(F.col("lat"), F.col("lon"))).collect()] == [
        "islas_canarias", "islas_baleares", "peninsula", "peninsula"]
    d = spark.range(1).select(haversine_km(F.lit(40.0), F.lit(-3.7), F.lit(40.1), F.lit(-3.7))).first()[0]
    assert round(d, 2) == 11.12


def test_widening_radius_cases(spark):
    towns = spark.createDataFrame([(1, 1, "T", 40.0, -3.7), (1, 2, "Isla", 38.9, 1.4), (1, 3, "Far", 43.0, -3.7),
                                   (1, 4, "Nowhere", None, None)],
                                  "cpro long, cmun long, municipality string, lat double, lon double")
    res = sp.with_zone(spark.createDataFrame([("near", 40.1, -3.7), ("mid", 40.72, -3.7), ("main", 38.9, 0.1)],
                                             "reservoir string, lat double, lon double"))
    out = {r["cmun"]: r for r in sp.widening_radius_join(towns, res).collect()}
    assert out[1]["radius_km"] == 50 and [x["reservoir"] for x in out[1]["reservoirs"]] == ["near"]
    assert out[1]["reservoirs"][0]["distance_km"] == 11.12
    assert out[2]["n_reservoirs"] == 0 and out[2]["radius_km"] is None
    assert out[4]["n_reservoirs"] == 0 and out[4]["reservoirs"] == []
    only_mid = res.where(F.col("reservoir") == "mid")
    wide = sp.widening_radius_join(towns.where(F.col("cmun") == 1), only_mid, radii_km=(50, 100)).first()
    assert wide["radius_km"] == 100


def test_grid_join_equals_brute_force(spark):
    towns = spark.range(300).select(F.col("id").alias("cpro"), F.lit(1).cast("long").alias("cmun"),
                                    F.lit("t").alias("municipality"),
                                    (36 + (F.col("id") * 7919 % 700) / 100).alias("lat"),
                                    (-9 + (F.col("id") * 104729 % 1200) / 100).alias("lon"))
    res = sp.with_zone(spark.range(40).select(F.concat(F.lit("R"), F.col("id")).alias("reservoir"),
                                             (36 + (F.col("id") * 37 % 70) / 10).alias("lat"),
                                             (-9 + (F.col("id") * 53 % 120) / 10).alias("lon")))
    got = {(r["cpro"], x["reservoir"]) for r in sp.widening_radius_join(towns, res).collect() for x in r["reservoirs"]}
    t_rows, r_rows = towns.collect(), res.collect()

    def zone(lat, lon):
        for name, (a, b), (c, d) in ZONES:
            if a <= lat <= b and c <= lon <= d:
                return name
        return "peninsula"

    def km(a, b):
        h = (math.sin(math.radians(b["lat"] - a["lat"]) / 2) ** 2 + math.cos(math.radians(a["lat"]))
             * math.cos(math.radians(b["lat"])) * math.sin(math.radians(b["lon"] - a["lon"]) / 2) ** 2)
        return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))

    expected = set()
    for t in t_rows:
        dists = [(km(t, r), r["reservoir"]) for r in r_rows if zone(r["lat"], r["lon"]) == zone(t["lat"], t["lon"])]
        for radius in (50, 75, 100, 160):
            hits = [name for d, name in dists if d <= radius]
            if hits:
                expected |= {(t["cpro"], h) for h in hits}
                break
    assert got == expected


def test_nearest_stations_order_and_uncapped(spark):
    towns = spark.createDataFrame([(1, 1, 40.0, -3.7), (1, 2, 28.0, -16.0)], "cpro long, cmun long, lat double, lon double")
    stations = spark.createDataFrame([("A", 40.1, -3.7), ("B", 41.0, -3.7), ("C", 43.0, -3.7)],
                                     "station_code string, r_lat double, r_lon double")
    near = sp.nearest_neighbours(towns, stations, 2, ["cpro", "cmun"], "station_code")
    got = sorted((r["cmun"], r["nn_rank"], r["station_code"]) for r in near.collect())
    assert got == [(1, 1, "A"), (1, 2, "B"), (2, 1, "A"), (2, 2, "B")]


def test_nearest_points_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sp, "FEW_POINTS", 3)
    rng = random.Random(3)
    # A dense town, a spread-out country, places at the poles and the date line, equal places, and towns on far islands.
    places = [(rng.gauss(40.4, 0.01), rng.gauss(-3.7, 0.01)) for _ in range(150)] + [(rng.uniform(36, 44), rng.uniform(-9, 3)) for _ in range(60)]
    places += [(90.0, 0.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0)] + [(28.0, -16.0)] * 5 + [(None, 1.0)]
    towns = [(rng.uniform(36, 44), rng.uniform(-9, 3)) for _ in range(80)] + [(rng.gauss(40.4, 0.01), rng.gauss(-3.7, 0.01)) for _ in range(40)]
    towns += [(28.0, -16.0), (-40.0, 176.3), (0.0, 0.0), (10.0, 179.9), (89.0, 50.0), (None, None)]
    stations = [(f"{i:03d}", lat, lon, "ab"[i % 7 == 0]) for i, (lat, lon) in enumerate(places)]

    def km(a, b, c, d):
        a, b, c, d = map(math.radians, (a, b, c, d))
        return 2 * 6371 * math.asin(min(1.0, math.sqrt(math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2)))

    left = spark.createDataFrame([(i, *t, "abc"[i % 3]) for i, t in enumerate(towns)], "town int, lat double, lon double, zone string")
    right = spark.createDataFrame(stations, "code string, r_lat double, r_lon double, zone string")
    for match in ([], ["zone"]):
        found = sp.nearest_neighbours(left if match else left.drop("zone"), right if match else right.drop("zone"), 4, ["town"], "code", match)
        got = {(r["town"], r["nn_rank"]): (r["code"], r["distance_km"]) for r in found.collect()}
        want = {}
        for i, (lat, lon) in enumerate(towns):
            near = sorted((round(km(lat, lon, *s[1:3]), 7), s[0]) for s in stations if None not in (lat, s[1]) and (not match or s[3] == "abc"[i % 3]))
            want |= {(i, rank): (code, d) for rank, (d, code) in enumerate(near[:4], 1)}
        assert got.keys() == want.keys()
        assert all(got[x][1] == pytest.approx(want[x][1], abs=1e-6) for x in want)
        assert {x for x in want if got[x][0] != want[x][0]} <= {x for x in want if x[0] > 120}  # rounding decides between both sides of the date line
    assert sp.nearest_neighbours(left.limit(0), right.drop("zone"), 2, ["town"], "code").count() == 0
    assert sp.nearest_neighbours(left, right.drop("zone").limit(0), 2, ["town"], "code").count() == 0


def test_blend_cases(spark):
    schema = "cpro long, cmun long, municipality string, stations array<struct<station:string,risk_norm:double>>"
    rows = [(1, 1, "Soria", [("Soria Observatorio", 100.0), ("Other", 0.0)]),
            (1, 2, "Soria", [("Elsewhere", 100.0), ("Other", 0.0)]),
            (1, 3, "Soria", []), (1, 4, "San Pedro", [("San Pedro", 100.0), ("x", 0.0)])]
    out = {r["cmun"]: r for r in dr.blend_stations(spark.createDataFrame(rows, schema)).collect()}
    assert out[1]["station_risk"] == pytest.approx(65.0) and out[1]["own_station"]
    assert out[2]["station_risk"] == pytest.approx(50.0) and not out[2]["own_station"]
    assert out[3]["station_risk"] is None
    assert out[4]["station_risk"] == pytest.approx(50.0)


def test_reservoir_stress_cases(spark):
    linked = spark.createDataFrame([(1, 1, [("a", 10.0), ("b", 100.0)]), (1, 2, [("a", 0.0)])],
                                   "cpro long, cmun long, reservoirs array<struct<reservoir:string,distance_km:double>>")
    risk = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "reservoir string, risk double")
    out = {r["cmun"]: r["reservoir_stress"] for r in dr.reservoir_stress(linked, risk).collect()}
    assert out[1] == pytest.approx(0.055) and out[2] is None
    s = spark.createDataFrame([(42.0, None), (50.0, 2.0)], "r double, s double")
    assert [x[0] for x in s.select(dr.drought_score(F.col("r"), F.col("s"))).collect()] == [42.0, 100.0]


def test_minmax_cases(spark):
    for values, expected in (([10.0, 20.0, 30.0], [0.0, 0.5, 1.0]), ([0.0, None, 10.0], [0.0, None, 1.0]),
                             ([5.0, 5.0], [0.0, 0.0]), ([None, None], [0.0, 0.0])):
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
        got = [r["y"] for r in sc.minmax_scale(df, "x", "y").orderBy("i").collect()]
        assert got == expected


def test_impute_median_case(spark):
    df = spark.createDataFrame([("a", 1, 0.0), ("b", 1, 100.0), ("c", 1, None)],
                               "section_id string, codauto long, drought_score double")
    scaled = sc.minmax_scale(df, "drought_score", "drought_norm")
    out = {r["section_id"]: r for r in sc.impute_median(scaled).collect()}
    assert [out[k]["drought_norm"] for k in "abc"] == [0.0, 1.0, 0.5]
    assert [out[k]["drought_imputed"] for k in "abc"] == [False, False, True]


def test_impute_median_falls_back_to_overall_median(spark):
    df = spark.createDataFrame([("a", 1, 0.2), ("b", 1, 0.4), ("c", 2, None), ("d", None, None)],
                               "section_id string, codauto long, drought_norm double")
    out = {r["section_id"]: r["drought_norm"] for r in sc.impute_median(df).collect()}
    assert out["c"] == pytest.approx(0.3) and out["d"] == pytest.approx(0.3)


def test_weights_and_published_score(spark):
    drivers = [0.6214717032536644, 0.005194644425141921, 0.8765398706314627, 0.8863965470565692,
               0.1463538107170881, 1.0]
    names = [n for n, _ in sc.SCORE_WEIGHTS]
    df = spark.createDataFrame([tuple(drivers), tuple([1.0] * 6)], ", ".join(f"{n} double" for n in names))
    got = [r["score"] for r in sc.weighted_score(df).collect()]
    assert got[0] == pytest.approx(0.6408037785718396, abs=1e-12) and got[1] == pytest.approx(1.0)
    with pytest.raises(KeyError):
        sc.weighted_score(df.drop("income_norm"))
    with pytest.raises(ValueError):
        sc.validate_weights(names, [(n, 0.2) for n in names])


def test_regional_composite_case(spark):
    df = spark.createDataFrame([(1, "a", 0.0, 0.3, 0.4, 1.0), (2, "b", 0.0, 0.3, 0.4, 0.0)],
                               "codauto long, region string, population_norm double, bottled_norm double, "
                               "non_potable_norm double, water_stress double")
    out = {r["codauto"]: r for r in sc.regional_composite(df).collect()}
    assert out[1]["composite"] == pytest.approx(0.225) and out[2]["composite"] == 0.0
    assert (out[1]["region_norm"], out[2]["region_norm"]) == (1.0, 0.0)


def test_exact_quantiles_against_numpy(spark):
    import numpy as np
    vals = [float(x % 17) for x in range(1000)] + [3.0] * 300
    df = spark.createDataFrame([(i % 3, v) for i, v in enumerate(vals)], "g int, x double")
    got = {r["g"]: r for r in exact_quantiles(df, "x", {"p50": 0.5, "p95": 0.95}, ["g"], buckets=8).collect()}
    for g in range(3):
        arr = np.array([v for i, v in enumerate(vals) if i % 3 == g])
        assert got[g]["p50"] == pytest.approx(np.percentile(arr, 50))
        assert got[g]["p95"] == pytest.approx(np.percentile(arr, 95))
    ranks = {r["value"]: r for r in value_ranks(df, "x", buckets=4).collect()}
    assert ranks[0.0]["n_below"] == 0 and ranks[16.0]["n_below"] + ranks[16.0]["n_equal"] == len(vals)


def test_links_are_written_by_town_not_by_pair(spark, monkeypatch):
    written = []
    keep = sp.materialize
    monkeypatch.setattr(sp, "materialize", lambda df, label: written.append(keep(df, label)) or written[-1])
    near = spark.range(30).select("id", (40 + F.col("id") / 1000).alias("lat"), F.lit(-3.0).alias("lon"))
    towns = near.select("lat", "lon", F.lit(1).alias("cpro"), F.col("id").alias("cmun"), F.lit("T").alias("municipality"))
    reservoirs = sp.with_zone(near.withColumn("reservoir", F.col("id").cast("string")))
    assert {r["n_reservoirs"] for r in sp.widening_radius_join(towns, reservoirs).collect()} == {30}
    assert max(df.count() for df in written) == 30


def test_readings_and_samples_share_one_shuffle(spark):
    lines = spark.createDataFrame([], "row_no long, region string, province string, city string, sample_date date, parameter string, value double")
    plan = q.summarize_latest(q.latest_readings(lines.repartition(3)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_links_by_pair_are_the_same_links_and_are_not_written(spark, monkeypatch):
    written = []
    keep = sp.materialize
    monkeypatch.setattr(sp, "materialize", lambda df, label: written.append(keep(df, label)) or written[-1])
    place = spark.range(40).select("id", (40 + F.col("id") / 10).alias("lat"), F.lit(-3.0).alias("lon"))
    towns = place.select("lat", "lon", F.lit(1).alias("cpro"), F.col("id").alias("cmun"), F.lit("T").alias("municipality"))
    reservoirs = sp.with_zone(place.where("id < 9").withColumn("reservoir", F.col("id").cast("string")))
    by_town = sp.widening_radius_join(towns, reservoirs)
    want = {(r["cmun"], r["radius_km"], x["reservoir"], x["distance_km"]) for r in by_town.collect() for x in r["reservoirs"] or [{"reservoir": None, "distance_km": None}]}
    pairs = sp.widening_radius_join(towns, reservoirs, by_pair=True).collect()
    assert {(r["cmun"], r["radius_km"], r["reservoir"], r["distance_km"]) for r in pairs} == want and len(pairs) == len(want)
    assert all(not kind.startswith("array") and name != "reservoir" for df in written for name, kind in df.dtypes)


def test_quality_without_places_sorts_no_lines(spark, sf001, monkeypatch):
    plans = []
    keep = q.materialize
    monkeypatch.setattr(q, "materialize", lambda df, label: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, label))
    raw = spark.read.parquet(f"{sf001}/water_readings.parquet").where("row_no < 3000")
    scores = q.quality_table(raw, places=False)
    assert {tuple(r) for r in scores.select("city", "samples", "n_fail").collect()} == {
        tuple(r) for r in q.quality_table(raw).select("city", "samples", "n_fail").collect()}
    assert "SortAggregate" not in plans[0] and not {"region", "province"} & set(scores.columns)


def test_pairs_of_one_crowded_cell_are_formed_in_several_tasks(spark):
    near = spark.range(200).select("id", (40.01 + F.col("id") / 100_000).alias("lat"), F.lit(-3.01).alias("lon"))
    towns = near.select("lat", "lon", F.lit(1).alias("cpro"), F.col("id").alias("cmun"), F.lit("T").alias("municipality"))
    reservoirs = sp.with_zone(near.withColumn("reservoir", F.col("id").cast("string")))
    pairs = sp.widening_radius_join(towns, reservoirs, by_pair=True)
    tasks = pairs.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 200 * 200 and max(r["count"] for r in tasks) < 200 * 200 / 2


def test_values_are_placed_among_any_number_of_split_points(spark):
    for n in (0, 1, 15, 16, 17, 32, 255):
        splits = F.array(*(F.lit(float(i)) for i in range(n))) if n else F.array().cast("array<double>")
        values = spark.range(2 * n + 3).select((F.col("id") / 2 - 0.5).alias("x")).select("x", stats._in_runs(splits).alias("s"))
        assert all(r["b"] == sum(i < r["x"] for i in range(n)) for r in values.select("x", stats._bucket_of(F.col("x"), F.col("s")).alias("b")).collect())
