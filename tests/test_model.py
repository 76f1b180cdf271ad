"""Laws of the clustering and imputation jobs, which have no single right output."""

from __future__ import annotations

import math

from hydrorank.operators import impute
from hydrorank.plans import model
from hydrorank.sources.tables import Tables
from tests.conftest import data_dir


def test_geo_clusters_are_a_converged_partition(spark, sf001):
    rows = model.geo_clusters_query(spark, sf001).collect()
    towns = {(r["cpro"], r["cmun"]): r for r in Tables(spark, sf001).municipalities.collect()}
    centres = {}
    members = {}
    for r in rows:
        centres[r["cluster"]] = (r["centre_lat"], r["centre_lon"])
        members.setdefault(r["cluster"], []).append(towns[(r["cpro"], r["cmun"])])
    assert 1 <= len(centres) <= 20 and set(centres) == set(range(len(centres)))
    for c, pts in members.items():
        assert pts, "empty cluster"
        mean_lat = sum(p["lat"] for p in pts) / len(pts)
        mean_lon = sum(p["lon"] for p in pts) / len(pts)
        assert abs(mean_lat - centres[c][0]) < 1e-6 and abs(mean_lon - centres[c][1]) < 1e-6
    for r in rows:
        t = towns[(r["cpro"], r["cmun"])]
        own = math.dist((t["lat"], t["lon"]), centres[r["cluster"]])
        assert abs(own - r["distance"]) < 1e-9
        assert all(own <= math.dist((t["lat"], t["lon"]), c) + 1e-9 for c in centres.values())


def test_imputation_beats_the_mean_on_held_out_towns(spark, sf001):
    q = model.imputation_quality_query(spark, sf001).first()
    measured = (Tables(spark, sf001).municipalities
                .dropDuplicates(["cpro", "cmun"]).count())
    assert q["n_train"] > 0 and q["n_test"] > 0 and q["n_train"] + q["n_test"] <= measured
    assert q["rmse"] < q["baseline_rmse"]
    assert q["r2"] > 0


def test_imputation_keeps_measured_values_and_flags_predictions(spark, sf001):
    out = {(r["cpro"], r["cmun"]): r for r in model.geo_imputation_query(spark, sf001).collect()}
    first = {}
    for r in sorted(Tables(spark, sf001).municipalities.collect(), key=lambda r: r["row_no"]):
        first.setdefault((r["cpro"], r["cmun"]), r)
    assert set(out) == set(first)
    for key, town in first.items():
        got = out[key]
        if town["non_potability"] is not None:
            assert got["non_potability"] == town["non_potability"] and not got["imputed"]
        elif town["lat"] is None or town["lon"] is None:
            assert got["non_potability"] is None and not got["imputed"]
        else:
            assert got["imputed"] and 0.0 <= got["non_potability"] <= 100.0


def test_ranges_hold_nine_in_ten_towns_that_no_model_saw(spark):
    rows = model.non_potability_ranges_query(spark, data_dir("sf0.1")).collect()
    parts = {p: [r for r in rows if r["part"] == p] for p in ("train", "calibrate", "test", "predict")}
    assert all(0 <= r["low"] <= r["predicted"] <= r["high"] <= 100 for r in rows)
    assert all((r["measured"] is None) == (r["part"] == "predict") for r in rows)
    held = sum(r["low"] <= r["measured"] <= r["high"] for r in parts["test"]) / len(parts["test"])
    assert abs(held - 0.9) <= 0.01 + 1.2 * math.sqrt(1 / len(parts["calibrate"]) + 1 / len(parts["test"]))
    measured = sorted(r["measured"] for r in rows if r["measured"] is not None)
    spread = measured[len(measured) * 95 // 100] - measured[len(measured) * 5 // 100]
    assert sum(r["high"] - r["low"] for r in parts["predict"]) / len(parts["predict"]) < spread


def test_few_measured_towns_leave_the_whole_range(spark):
    towns = [(i, 1, 40.0 + i / 10, -3.0, 0, float(i) if i < 12 else None) for i in range(20)]
    rows = impute.prediction_ranges(impute.location_features(
        spark.createDataFrame(towns, "cpro long, cmun long, lat double, lon double, row_no int, non_potability double"),
        spark.createDataFrame([(i, 1, 0) for i in range(20)], "cpro long, cmun long, cluster int"), ["cpro", "cmun"]), ["cpro", "cmun"]).collect()
    assert len(rows) == 20 and {(r["low"], r["high"]) for r in rows} == {(0.0, 100.0)}


def test_alternative_rankings_keep_one_row_per_section(spark, sf001):
    sections = Tables(spark, sf001).census_sections.count()
    for job in (model.ranking_with_imputed_potability_query, model.ranking_from_raw_query):
        ranked = job(spark, sf001)
        rows = ranked.select("section_id", "score", "non_potability_norm").collect()
        assert len(rows) == sections == len({r["section_id"] for r in rows})
        assert all(0.0 <= r["score"] <= 1.0 for r in rows if r["score"] is not None)


def test_imputed_ranking_scores_at_least_as_many_sections(spark, sf001):
    from hydrorank.plans.ranking import ranking
    plain = ranking(spark, sf001).where("score IS NOT NULL").count()
    filled = model.ranking_with_imputed_potability_query(spark, sf001).where("score IS NOT NULL").count()
    assert filled >= plain
