"""Writers keep every row exactly once across pieces and re-runs, and reruns of the lookup add nothing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from hydrorank.plans import lookup, quality
from hydrorank.plans.quality import ingest_register
from hydrorank.sources.tables import SCHEMAS, Tables


def test_register_ingest_in_pieces_and_again_keeps_each_line_once(spark, sf001):
    raw = Tables(spark, sf001).water_readings
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines, quarantine = os.path.join(out, "lines"), os.path.join(out, "quarantine")
    ingest_register(raw, lines, quarantine, blocks=(0, 1), block_rows=20000)
    ingest_register(raw, lines, quarantine, blocks=(1, 9), block_rows=20000)
    ingest_register(raw, lines, quarantine, blocks=(2, 2), block_rows=20000)
    table = spark.read.parquet(lines)
    assert table.count() == raw.count() == table.select("row_no").distinct().count()
    flagged = spark.read.parquet(quarantine)
    assert flagged.count() == table.where("bad_city OR bad_date OR bad_value").count()


def test_register_ingest_starts_again_after_a_stopped_first_write(spark, tmp_path):
    rows = [(i, "Norte", "P", " Villa\t", "1/2/2020", "PH", v, "u") for i, v in enumerate(("7,1", ",5", "<3"))]
    raw = spark.createDataFrame(rows, "row_no long, region string, province string, city string, sample_date string, parameter string, value string, unit string")
    raw = raw.selectExpr("*", "'l' AS laboratory", "'b' AS bulletin_class")
    os.makedirs(tmp_path / "lines" / "_temporary")
    ingest_register(raw, str(tmp_path / "lines"), str(tmp_path / "quarantine"))
    assert [(r["city"], r["value"]) for r in spark.read.parquet(str(tmp_path / "lines")).orderBy("row_no").collect()] == [("VILLA", 7.1), ("VILLA", None), ("VILLA", None)]


def test_results_stay_readable_and_a_shrunk_register_gives_only_its_lines(spark, tmp_path, sf001):
    source = str(tmp_path / "tables")
    lines = Tables(spark, sf001).water_readings
    lines.write.parquet(f"{source}/water_readings.parquet")
    jobs = (quality.quality_job_query, quality.read_quality_register_query, quality.quality_register_ingest_query)
    before = [job(spark, source) for job in jobs]
    counts = [table.count() for table in before]
    lines.where("row_no < 500").write.mode("overwrite").parquet(f"{source}/water_readings.parquet")
    after = [job(spark, source) for job in jobs]
    assert after[2].count() == lines.where("row_no < 500").count() and [table.count() for table in before] == counts


def test_geocode_rerun_appends_nothing(spark, sf001):
    t = Tables(spark, sf001)
    cache = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "cache")
    lookup.seed_cache(spark, t.reservoir_geocodes, cache)
    first, unresolved = lookup.run_geocode_job(spark, t.reservoir_levels, t.gazetteer, cache)
    n_first = first.count()
    second, _ = lookup.run_geocode_job(spark, t.reservoir_levels, t.gazetteer, cache)
    assert second.count() == n_first and second.where("is_new").count() == 0
    names = [r["name"] for r in second.collect()]
    assert len(names) == len(set(names))
    assert unresolved == spark.read.parquet(cache).where("lat IS NULL").count()


def test_model_inputs_report_every_absent_input_at_once(spark, sf001):
    import pytest

    from hydrorank.plans.ranking import check_model_inputs
    from hydrorank.sources.tables import table_path
    missing = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    paths = {"census_sections": table_path(sf001, "census_sections"), "regions": table_path(sf001, "regions"),
             "municipalities": os.path.join(missing, "municipalities"),
             "municipal_drought": os.path.join(missing, "drought")}
    with pytest.raises(FileNotFoundError) as err:
        check_model_inputs(spark, paths)
    assert "municipalities" in str(err.value) and "municipal_drought" in str(err.value)
    present = {k: v for k, v in paths.items() if k in ("census_sections", "regions")}
    rows = {r["input"]: r for r in check_model_inputs(spark, present).collect()}
    assert rows["census_sections"]["present"] and rows["census_sections"]["missing_columns"] == []
    assert rows["regions"]["rows"] == Tables(spark, sf001).regions.count()


def test_each_block_of_the_register_is_written_by_one_task(spark, tmp_path):
    raw = spark.range(4000).select(F.col("id").alias("row_no"), *(F.lit("1").alias(c) for c in SCHEMAS["water_readings"].names[1:]))
    ingest_register(raw.repartition(6), str(tmp_path / "lines"), str(tmp_path / "quarantine"), block_rows=1000)
    assert [len(list(block.glob("*.parquet"))) for block in (tmp_path / "lines").glob("row_block=*")] == [1] * 4
