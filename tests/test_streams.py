"""Streaming jobs equal their batch jobs, whatever the batch sizes, across a restart."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrorank.operators import drought as dr
from hydrorank.operators import quality as q
from hydrorank.plans import drought, lookup, streams
from hydrorank.sources.tables import SCHEMAS, Tables
from hydrorank.streaming import jobs
from hydrorank.streaming.drought import stream_drought_scores
from hydrorank.streaming.keyed import KeyedRows
from tests.conftest import assert_same_rows, spark_rows


def _split(src: str, table: str, pieces: int) -> list[str]:
    """Cut a table into consecutive files (file order kept) in a fresh folder; return their paths."""
    data = pq.read_table(f"{src}/{table}.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    step = -(-data.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(out, f"{table}_{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def _stage() -> str:
    """A fresh, empty source folder; files are linked in as they "arrive"."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _link(folder: str, paths: list[str]) -> None:
    for p in paths:
        os.symlink(p, os.path.join(folder, os.path.basename(p)))


def test_reservoir_risk_stream_equals_batch_across_restart(spark, sf001):
    paths = _split(sf001, "reservoir_levels", 4)
    source, state = _stage(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _link(source, paths[:2])
    jobs.stream_reservoir_risk(spark, source, state, files_per_batch=1)
    _link(source, paths[2:])
    streamed = jobs.stream_reservoir_risk(spark, source, state, files_per_batch=1)
    batch = dr.reservoir_risk(dr.parse_reservoir_levels(Tables(spark, sf001).reservoir_levels))
    cols = ["reservoir", "stored_mean", "capacity_mean", "fill", "risk"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch.select(*cols)))


def test_quality_stream_equals_batch_across_restart(spark, sf001):
    paths = _split(sf001, "water_readings", 5)
    source, state = _stage(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _link(source, paths[:3])
    jobs.stream_quality_register(spark, source, state, files_per_batch=2)
    _link(source, paths[3:])
    streamed = jobs.stream_quality_register(spark, source, state, files_per_batch=1)
    batch = q.quality_table(Tables(spark, sf001).water_readings)
    cols = ["city", "region", "province", "ph_mean", "hardness_mean", "n_ok", "n_fail", "samples",
            "potable_samples", "non_potability"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch.select(*cols)))


def test_geocode_stream_equals_batch_job(spark, sf001):
    paths = _split(sf001, "reservoir_levels", 3)
    source, cache = _stage(), os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "cache")
    t = Tables(spark, sf001)
    _link(source, paths[:1])
    jobs.stream_geocode_cache(spark, source, cache, t.gazetteer, seed=t.reservoir_geocodes, files_per_batch=1)
    _link(source, paths[1:])
    streamed = jobs.stream_geocode_cache(spark, source, cache, t.gazetteer, seed=t.reservoir_geocodes,
                                         files_per_batch=1)
    batch = lookup.geocode_job_query(spark, sf001)
    cols = ["name", "lat", "lon", "is_new"]
    assert_same_rows(spark_rows(streamed.select(*cols)), spark_rows(batch.select(*cols)))
    names = [r["name"] for r in streamed.collect()]
    assert len(names) == len(set(names))


def test_drought_stream_equals_batch_job_across_restart(spark, sf001):
    paths = _split(sf001, "reservoir_levels", 4)
    source, state = _stage(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    t = Tables(spark, sf001)
    towns = streams.town_station_risk(t)
    reservoirs = t.reservoir_geocodes.withColumnRenamed("name", "reservoir")
    # The last rows come first, so late rows and new reservoirs change earlier results.
    _link(source, paths[3:])
    first = stream_drought_scores(spark, source, state, towns, reservoirs)
    assert first.count() == towns.count()
    _link(source, paths[:3])
    streamed = stream_drought_scores(spark, source, state, towns, reservoirs, files_per_batch=2)
    assert_same_rows(spark_rows(streamed), spark_rows(drought.drought_scores(t)))


def test_keyed_rows_give_the_newest_row_after_gathering(spark):
    schema = StructType.fromDDL("k int, part int, v int")
    state, table = {}, KeyedRows(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), schema, ["k", "part"], buckets=3, gather_every=2)
    table.write(spark.createDataFrame([], schema), 0)
    assert table.current().count() == 0
    for batch in range(1, 6):
        rows = [(k, p, batch * 100 + k) for k in range(batch, batch + 4) for p in (None, 1)]
        for _ in range(2):  # a batch that is run again changes nothing
            table.write(spark.createDataFrame(rows, schema), batch)
        state |= {r[:2]: r[2] for r in rows}
        assert {(r["k"], r["part"]): r["v"] for r in table.current().collect()} == state
    asked = spark.createDataFrame([(5,), (5,), (99,)], "k int")
    assert sorted(r["v"] for r in table.current(like=asked).collect()) == [505, 505]


def test_quality_stream_merges_batches_without_state_in_memory(spark):
    row = {name: "x" for name in SCHEMAS["water_readings"].names} | {"sample_date": "01/02/2020", "parameter": "Plomo"}
    source, state = _stage(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, (row_no, value) in enumerate([(5, "1"), (9, "99"), (7, "2")]):
        pq.write_table(pa.Table.from_pylist([row | {"row_no": row_no, "value": value}]), f"{source}/water_readings_{i}.parquet")
    result = jobs.stream_quality_register(spark, source, state, files_per_batch=1).first()
    assert (result["samples"], result["n_ok"], result["n_fail"]) == (1, 0, 1)
    assert not os.path.exists(f"{state}/checkpoint/state")


def test_drought_stream_stores_no_pairs(spark):
    source, state = _stage(), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    near = spark.range(30).select("id", (40 + F.col("id") / 1000).alias("lat"), F.lit(-3.0).alias("lon"))
    towns = near.select(F.lit(1).cast("long").alias("cpro"), F.col("id").alias("cmun"), F.lit("T").alias("municipality"), "lat", "lon", F.lit(1.0).alias("station_risk"))
    reservoirs = near.select(F.col("id").cast("string").alias("reservoir"), "lat", "lon")
    levels = [{"basin": "B", "reservoir": str(i), "reading_time": "01/02/2020 0:00:00", "capacity": "10", "stored": "5", "hydro": "x"} for i in range(30)]
    pq.write_table(pa.Table.from_pylist(levels), f"{source}/reservoir_levels_0.parquet")
    assert stream_drought_scores(spark, source, state, towns, reservoirs).where("reservoir_stress > 0").count() == 30
    stored = [path for path in glob.glob(f"{state}/**/*.parquet", recursive=True) if os.path.isfile(path)]
    assert sum(pq.read_metadata(path).num_rows for path in stored) == 4 * 30
