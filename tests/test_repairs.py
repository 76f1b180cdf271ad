"""Register ingest in pieces, folder tables in streams, and inputs that lack files or columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from hydrorank.functions.text import parse_day_first_date, parse_day_first_timestamp
from hydrorank.operators.impute import geo_clusters
from hydrorank.operators.quality import decode_sample_text
from hydrorank.plans import ranking
from hydrorank.plans.quality import ingest_register, quality_by_network_query
from hydrorank.sources.snapshots import reuse_or_build
from hydrorank.streaming.jobs import read_stream


def test_pieces_cut_inside_a_block_and_corrected_pieces(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/water_readings.parquet").where("row_no < 3000")
    lines, quarantine = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    for piece in (raw.where("row_no % 2 = 0"), raw.where("row_no % 2 = 1"), raw.where("row_no % 2 = 1")):
        ingest_register(piece, lines, quarantine, block_rows=1000)
    stored = spark.read.parquet(lines)
    assert stored.count() == stored.select("row_no").distinct().count() == raw.count()
    flagged = stored.where("bad_city or bad_date or bad_value").count()
    assert spark.read.parquet(quarantine).count() == flagged > 0
    good = raw.withColumn("city", F.lit("Villa")).withColumn("sample_date", F.lit("01/02/2020")).withColumn("value", F.lit("1,5"))
    ingest_register(good, lines, quarantine, block_rows=1000)
    assert spark.read.parquet(quarantine).count() == 0
    assert spark.read.parquet(lines).count() == raw.count()


def test_a_stream_reads_a_table_of_part_files(spark, sf001, tmp_path):
    table = spark.read.parquet(f"{sf001}/reservoir_levels.parquet")
    table.repartition(3).write.parquet(str(tmp_path / "reservoir_levels.parquet"))
    query = read_stream(spark, str(tmp_path), "reservoir_levels").writeStream.format("memory").queryName("parts").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("parts").count() == table.count()


def test_missing_files_and_columns_are_all_named(spark, sf001, tmp_path):
    for name in os.listdir(sf001):
        if name.split(".")[0] not in ("regions", "spi_stations"):
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    with pytest.raises(FileNotFoundError, match="regions, spi_stations"):
        ranking.read_model_tables_query(spark, str(tmp_path))
    spark.read.parquet(f"{sf001}/regions.parquet").drop("water_stress").write.parquet(str(tmp_path / "regions.parquet"))
    os.remove(tmp_path / "census_sections.parquet")
    spark.read.parquet(f"{sf001}/census_sections.parquet").drop("income_norm").write.parquet(str(tmp_path / "census_sections.parquet"))
    with pytest.raises(ValueError, match="census_sections.income_norm, regions.water_stress"):
        ranking.ranking_job_query(spark, str(tmp_path))


def test_a_table_stays_readable_after_its_rebuild(spark, tmp_path):
    first = reuse_or_build(spark, str(tmp_path / "t"), "one", lambda: spark.range(3))
    second = reuse_or_build(spark, str(tmp_path / "t"), "two", lambda: spark.range(5))
    assert (first.count(), second.count()) == (3, 5)


def test_times_are_checked_and_free_of_zones(spark):
    rows = spark.createDataFrame([("05/01/2015 99:99:99",), ("29/03/2015 2:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        found = rows.select(parse_day_first_date(F.col("t")).cast("string"), parse_day_first_timestamp(F.col("t")).cast("string")).collect()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert [tuple(r) for r in found] == [(None, None), ("2015-03-29", "2015-03-29 02:30:00")]


def test_bare_words_in_sample_text_only_lose_their_own_value(spark):
    text = "{'PH': 7.25, 'Plomo': ND, \"Nitrato\": None, 'Cloro': 'sin dato', 'Sodio': 1e1}"  # made up for the test
    rows = decode_sample_text(spark.createDataFrame([(text,), ("{}",), (None,)], "readings_text string")).collect()
    assert {(r["parameter"], r["value"]) for r in rows} == {
        ("PH", 7.25), ("Plomo", None), ("Nitrato", None), ("Cloro", None), ("Sodio", 10.0), (None, None)}


def test_clusters_that_still_move_are_an_error(spark):
    points = spark.createDataFrame([(i, float(i % 7), float(i % 5)) for i in range(40)], "id long, lat double, lon double")
    assert geo_clusters(points, ["id"], k=3).count() == 40
    with pytest.raises(RuntimeError, match="still move"):
        geo_clusters(points, ["id"], k=3, max_rounds=0)


def test_clusters_that_settle_slowly_need_few_rounds_over_the_table(spark):
    line = spark.range(4000).select("id", (F.col("id") / 100).alias("lat"), F.lit(0.0).alias("lon"))
    assert geo_clusters(line, ["id"], k=12, max_rounds=5).count() == 4000


def test_network_quality_reads_the_register_once(spark, sf001):
    report = quality_by_network_query(spark, sf001)
    assert report.count() > 0
    assert not [path for path in report.inputFiles() if "water_readings" in path]
