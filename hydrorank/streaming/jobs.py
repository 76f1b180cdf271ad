"""Incremental versions of the reservoir-risk, water-quality and lookup jobs.

Each job reads its raw table as a file stream with an explicit all-text
schema and keeps results current as micro-batches arrive. No watermark is
used: late revisions and repeats always count. A batch that is re-run after
a failure rewrites exactly what it wrote before, and the stream checkpoint
makes sure a committed batch never runs again, so every row counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.operators import drought as dr
from hydrorank.operators import lookup as lk
from hydrorank.operators import quality as q
from hydrorank.sources.tables import SCHEMAS, path_exists
from hydrorank.streaming.keyed import KeyedRows


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table's files as a stream, with its declared schema; the table may be files or folders of part files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{table}*.parquet")


def _write_batch(df: DataFrame, log: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log}/batch={batch_id}")


def run_to_end(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


# ---------------------------------------------------------------- reservoir risk

def stream_reservoir_risk(spark: SparkSession, source_dir: str, state_dir: str,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the reservoir stream to the end of its input and return the current risk table.

    The stream keeps per (reservoir, year) running aggregates in its state
    store; every micro-batch stores the (reservoir, year) rows it changed.
    """
    levels = dr.parse_reservoir_levels(read_stream(spark, source_dir, "reservoir_levels", files_per_batch))
    annual = dr.reservoir_annual_fill(levels)
    rows = KeyedRows(spark, f"{state_dir}/annual", annual.schema, ["reservoir", "year"])

    def store(batch: DataFrame, batch_id: int) -> None:
        rows.write(batch, batch_id)

    writer = annual.writeStream.outputMode("update").foreachBatch(store)
    run_to_end(writer, f"{state_dir}/checkpoint")
    return dr.risk_from_annual(rows.current())


# ---------------------------------------------------------------- water quality

def _quality_batch(readings: KeyedRows, cities: KeyedRows) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Read the stored rows back rather than recomputing the micro-batch.
        changed = readings.write(q.latest_readings(batch), batch_id)
        current = readings.touched(changed, batch_id)
        cities.write(q.municipal_quality(q.summarize_latest(current)), batch_id)
    return handle


def stream_quality_register(spark: SparkSession, source_dir: str, state_dir: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Run the register stream to the end of its input and return the municipal quality table.

    Each micro-batch stores its latest reading per (city, day, parameter) with the
    row_no, by which those of all batches are merged, so a late line with a larger
    row_no still wins. It re-aggregates only the cities it holds and stores
    their rows; the pH-relative score is applied on read.
    """
    raw = read_stream(spark, source_dir, "water_readings", files_per_batch)
    lines = q.read_quality_register(raw)
    latest = q.latest_readings(lines)
    readings = KeyedRows(spark, f"{state_dir}/readings", latest.schema, ["city", "sample_date", "parameter"], merge=q.merge_latest)
    cities = KeyedRows(spark, f"{state_dir}/cities", q.municipal_quality(q.summarize_latest(latest)).schema, ["city"])
    writer = lines.writeStream.outputMode("append").foreachBatch(_quality_batch(readings, cities))
    run_to_end(writer, f"{state_dir}/checkpoint")
    return q.non_potability_score(cities.current()).orderBy(F.col("non_potability").desc(), F.col("city"))


# ---------------------------------------------------------------- coordinate cache

def _geocode_batch(cache_dir: str, gazetteer: DataFrame) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Compare with the cache as it was before this batch, so a re-run of
        # the batch recomputes exactly the rows it wrote the first time.
        before = spark.read.parquet(cache_dir).where(F.col("batch") < batch_id)
        pending = lk.pending_names(batch, before)
        _write_batch(lk.resolve_names(pending, gazetteer).select("name", "lat", "lon"), cache_dir, batch_id)
    return handle


def stream_geocode_cache(spark: SparkSession, source_dir: str, cache_dir: str, gazetteer: DataFrame,
                         seed: DataFrame | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Resolve each new reservoir name once as the weekly report streams in; return the whole cache.

    ``seed`` (name, lat, lon) starts a cache that does not exist yet; without it the cache starts empty. Rows added by the
    stream are flagged ``is_new``.
    """
    if not path_exists(spark, cache_dir):
        seed = spark.createDataFrame([], "name string, lat double, lon double") if seed is None else seed
        seed.select("name", "lat", "lon").write.parquet(f"{cache_dir}/batch=-1")
    names = read_stream(spark, source_dir, "reservoir_levels", files_per_batch).select("reservoir")
    writer = names.writeStream.outputMode("append").foreachBatch(_geocode_batch(cache_dir, gazetteer))
    run_to_end(writer, f"{cache_dir}_checkpoint")
    cache = spark.read.parquet(cache_dir)
    return cache.select("name", "lat", "lon", (F.col("batch") >= 0).alias("is_new"))
