"""Water-quality jobs over the raw drinking-water register."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.functions.text import clean_city
from hydrorank.operators import quality as q
from hydrorank.operators.scoring import towns
from hydrorank.plans.drought import folder_tag
from hydrorank.sources.scratch import materialize
from hydrorank.sources.sinks import write_parquet
from hydrorank.sources.snapshots import store_build
from hydrorank.sources.tables import Tables, child_names, work_dir

QUALITY_COLUMNS = ("city", "region", "province", "ph_mean", "hardness_mean", "n_ok", "n_fail",
                   "samples", "potable_samples", "non_potability")
INGEST_BLOCK_ROWS = 1_000_000


def clean_lines(t: Tables) -> DataFrame:
    return q.read_quality_register(t.water_readings)


def run_quality_job(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the municipal quality table, worst water first, and return it read back.

    A table at ``output_path`` is overwritten; without one, each run has a folder of its own.
    """
    order = (F.col("non_potability").desc(), F.col("city"))
    table = q.quality_table(Tables(spark, tables_dir).water_readings).select(*QUALITY_COLUMNS).orderBy(*order)
    if output_path:
        write_parquet(table, output_path)
        return spark.read.parquet(output_path).orderBy(*order)
    return store_build(spark, work_dir(spark, folder_tag(tables_dir), "municipal_quality"), table).orderBy(*order)


def ingest_register(raw: DataFrame, table_path: str, quarantine_path: str,
                    blocks: tuple[int, int] | None = None, block_rows: int = INGEST_BLOCK_ROWS) -> None:
    """Write every register line, typed and flagged, plus the flagged lines to a quarantine.

    Lines are grouped into blocks of ``block_rows`` consecutive row numbers; each
    block is a partition that a write replaces as a whole. A piece may hold any part
    of a block: stored lines that it does not hold stay, those that it holds are
    replaced. So pieces, repeated pieces and corrected pieces leave every row_no
    exactly once. The quarantine is derived from the written table.
    """
    block = F.floor(F.col("row_no") / block_rows).cast("long")
    src = raw.withColumn("row_block", block)
    if blocks is not None:
        src = src.where(F.col("row_block").between(*blocks))
    typed = q.quality_register_ingest(src).withColumn("row_block", F.floor(F.col("row_no") / block_rows).cast("long"))
    spark = raw.sparkSession
    # A first write that was stopped leaves a folder without blocks.
    if any(name.startswith("row_block=") for name in child_names(spark, table_path)):
        typed = materialize(typed, "register_piece")
        stored = (spark.read.parquet(table_path).withColumn("row_block", F.col("row_block").cast("long"))
                  .join(typed.select("row_block").distinct(), "row_block", "left_semi")
                  .join(typed.select("row_no"), "row_no", "left_anti"))
        typed = materialize(typed.unionByName(stored), "register_blocks")
    # Rebalancing gives each task a limited part of a block, so it never sorts lines of many blocks.
    (typed.hint("rebalance", "row_block").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("row_block").parquet(table_path))
    flagged = spark.read.parquet(table_path).where(F.col("bad_city") | F.col("bad_date") | F.col("bad_value"))
    write_parquet(flagged, quarantine_path)


# ------------------------------------------------------------ query entry points

def read_quality_register_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_build(spark, work_dir(spark, folder_tag(tables_dir), "register_typed"), clean_lines(Tables(spark, tables_dir)))


def assemble_samples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.assemble_samples(clean_lines(Tables(spark, tables_dir)))


def grade_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.grade_readings(clean_lines(Tables(spark, tables_dir)))


def summarize_samples_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.summarize_samples(q.assemble_samples(clean_lines(Tables(spark, tables_dir))))


def municipal_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = clean_lines(Tables(spark, tables_dir))
    return q.municipal_quality(q.summarize_latest(q.latest_readings(lines)))


def non_potability_score_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.quality_table(Tables(spark, tables_dir).water_readings, places=False).select(
        "city", "hardness_mean", "ph_mean", "n_ok", "n_fail", "non_potability")


def quality_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_quality_job(spark, tables_dir)


def quality_register_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the whole register into a new table; pieces of a register go to ``ingest_register`` with one table."""
    base = work_dir(spark, folder_tag(tables_dir), "register_ingest", uuid.uuid4().hex)
    ingest_register(Tables(spark, tables_dir).water_readings, f"{base}/lines", f"{base}/quarantine")
    return spark.read.parquet(f"{base}/lines").drop("row_block")


def register_validation_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = q.quality_register_ingest(Tables(spark, tables_dir).water_readings)
    usable = F.col("graded") & ~F.col("bad_city") & ~F.col("bad_date") & ~F.col("bad_value")
    return lines.groupBy("region").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("graded").alias("graded"),
        F.count_if("bad_city").alias("bad_city"), F.count_if("bad_date").alias("bad_date"),
        F.count_if("bad_value").alias("bad_value"), F.count_if(usable).alias("usable"))


def parameter_failure_rates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    graded = q.grade_readings(clean_lines(Tables(spark, tables_dir)))
    return graded.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(~F.col("ok")).alias("failures"),
        F.count_if(F.col("value").isNull()).alias("unreadable"),
    ).withColumn("fail_share", F.col("failures") / F.col("readings"))


def limit_breach_episodes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.limit_breach_episodes(q.latest_readings(clean_lines(Tables(spark, tables_dir))))


def _town_names(t: Tables) -> DataFrame:
    return towns(t.municipalities).select("cpro", "cmun", "municipality",
                                          clean_city(F.col("municipality")).alias("name"))


def city_name_collisions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    named = _town_names(Tables(spark, tables_dir))
    return (named.groupBy("name")
            .agg(F.count(F.lit(1)).alias("towns"),
                 F.array_sort(F.collect_list(F.struct("cpro", "cmun"))).alias("keys"))
            .where(F.col("towns") >= 2))


def quality_by_municipality_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register non-potability per municipality key, matched by name only when the name is unique."""
    t = Tables(spark, tables_dir)
    named = _town_names(t)
    counts = named.groupBy("name").agg(F.count(F.lit(1)).alias("namesakes"))
    quality = run_quality_job(spark, tables_dir).select(F.col("city").alias("name"), "non_potability", "samples")
    joined = (named.join(counts, "name").join(quality, "name", "left"))
    unique = F.col("namesakes") == 1
    match = (F.when(~unique, F.lit("ambiguous"))
             .when(F.col("samples").isNotNull(), F.lit("unique")).otherwise(F.lit("none")))
    return joined.select(
        "cpro", "cmun", "municipality", "namesakes", match.alias("match"),
        F.when(unique, F.col("non_potability")).alias("non_potability"),
        F.when(unique, F.col("samples")).alias("samples"))


def unmatched_register_cities_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    lines = clean_lines(t)
    names = t.municipalities.select(clean_city(F.col("municipality")).alias("city")).distinct()
    keyed = lines.where(F.col("city").isNotNull() & F.col("sample_date").isNotNull())
    cities = keyed.groupBy("city").agg(F.count_distinct("sample_date").alias("samples"))
    line_counts = lines.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
    return (cities.join(names, "city", "left_anti").join(line_counts, "city", "left")
            .select("city", "samples", "lines"))


def _dated_lines(t: Tables, extra: tuple[str, ...] = ()) -> DataFrame:
    return q.read_quality_register(t.water_readings, extra=extra).where(F.col("city").isNotNull() & F.col("sample_date").isNotNull())


def namesake_quality_split_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of cities whose name several towns share, split by town where the province tells them apart.

    Lines whose province has no or several towns of the name form one row without a town key.
    """
    t = Tables(spark, tables_dir)
    named = _town_names(t).join(t.provinces.select("cpro", clean_city(F.col("province")).alias("in_province")), "cpro", "left")
    shared = named.groupBy(F.col("name").alias("city")).agg(F.count(F.lit(1)).alias("towns")).where(F.col("towns") >= 2).select("city")
    told_apart = (named.groupBy(F.col("name").alias("city"), "in_province").agg(F.count(F.lit(1)).alias("towns"), F.first("cpro").alias("cpro"), F.first("cmun").alias("cmun"))
                  .where((F.col("towns") == 1) & F.col("in_province").isNotNull()).drop("towns"))
    lines = _dated_lines(t)
    of_namesakes = (lines.join(shared, "city", "left_semi").withColumn("in_province", clean_city(F.col("province")))
                    .join(told_apart, ["city", "in_province"], "left"))
    cities = q.municipal_quality(q.summarize_latest(q.latest_readings(lines)))
    return q.non_potability_score(q.quality_of_parts(of_namesakes, ["cpro", "cmun"]), cities=cities)


def quality_by_network_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each distribution network of a city beside that of the whole city."""
    # Cities and networks both read the lines, and parsing them costs more than writing them once.
    lines = materialize(_dated_lines(Tables(spark, tables_dir), ("network",)), "dated-lines")
    cities = materialize(q.municipal_quality(q.summarize_latest(q.latest_readings(lines))).drop("region", "province"), "municipal-quality")
    # Scores and the number of networks both read the parts, which are few.
    parts = materialize(q.quality_of_parts(lines, ["network"], count_lines=False), "network-quality")
    scored = q.non_potability_score(parts, cities=cities, cap_ph=True)
    whole = q.non_potability_score(cities).select("city", F.col("non_potability").alias("city_non_potability"))
    networks = parts.groupBy("city").agg(F.count(F.lit(1)).alias("networks"))
    return (scored.join(whole, "city").join(networks, "city")
            .select("city", "network", "samples", "ph_mean", "hardness_mean", "n_ok", "n_fail", "non_potability", "city_non_potability", "networks"))
