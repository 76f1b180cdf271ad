"""Ranking job: census sections, municipal drivers, drought and regions to the
16-column section ranking and its top N.

The drought table is written first and read back as one of the four model
inputs, which also cuts the lineage before the ranking's global statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrorank.functions.constants import SCORE_WEIGHTS, TOP_N
from hydrorank.operators import scoring as sc
from hydrorank.plans.drought import DROUGHT_INPUTS, drought_table, drought_table_path, folder_tag
from hydrorank.sources.snapshots import current_folder, input_fingerprint, reuse_or_build
from hydrorank.sources.scratch import materialize
from hydrorank.sources.sinks import write_csv
from hydrorank.sources.tables import Tables, path_exists, table_path, work_dir

SECTION_COLUMNS = ("section_id", "codauto", "cpro", "cmun", "municipality", "lon", "lat",
                   "income_norm", "demographic_fit_norm")


def grains(t: Tables, drought: DataFrame) -> DataFrame:
    """join_grains over the tables of one folder and a drought table."""
    sections = t.census_sections.select(*SECTION_COLUMNS)
    return sc.join_grains(sections, sc.towns(t.municipalities), drought, t.regions)


def build_ranking(t: Tables, drought: DataFrame, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS,
                  approximate: bool = False, non_potability: DataFrame | None = None) -> DataFrame:
    """The 16-column ranking, one row per census section (unordered).

    ``non_potability``, when given, replaces the towns' measured values
    (columns cpro, cmun, non_potability), e.g. with imputed ones.
    """
    joined = materialize(grains(t, drought), "grains")
    if non_potability is not None:
        joined = (joined.drop("non_potability", "non_potability_norm")
                  .join(non_potability.select("cpro", "cmun", "non_potability"), ["cpro", "cmun"], "left")
                  .withColumn("non_potability_norm", F.col("non_potability") / 100.0))
    filled = sc.impute_median(joined, approximate=approximate)
    sc.validate_weights(filled.columns, weights)
    return sc.weighted_score(filled, weights).select(*sc.RANKING_COLUMNS)


RANKING_INPUTS = ("census_sections", "municipalities", "regions", *DROUGHT_INPUTS)


def require_columns(spark: SparkSession, tables_dir: str) -> None:
    """Raise one error naming every column that the ranking needs and the files themselves lack.

    Reading with a declared schema would turn an absent column into nulls.
    """
    missing = [f"{name}.{column}" for name, columns in MODEL_INPUT_COLUMNS.items() if name != "municipal_drought"
               for column in sorted(set(columns) - set(spark.read.parquet(table_path(tables_dir, name)).columns))]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")


def ranking(spark: SparkSession, tables_dir: str, escalate: bool = False, approximate: bool = False) -> DataFrame:
    """Ranking of the sections in one tables folder, as a table rebuilt only when its inputs change."""
    require_columns(spark, tables_dir)
    variant = f"ranking escalate={escalate} approximate={approximate} weights={SCORE_WEIGHTS!r}"
    fingerprint = input_fingerprint(spark, [table_path(tables_dir, n) for n in RANKING_INPUTS], extra=variant)
    name = "ranking" + ("_escalated" if escalate else "") + ("_approx" if approximate else "")

    def build() -> DataFrame:
        drought = drought_table(spark, tables_dir, escalate=escalate)
        return build_ranking(Tables(spark, tables_dir), drought, approximate=approximate)

    return reuse_or_build(spark, work_dir(spark, folder_tag(tables_dir), name), fingerprint, build)


def run_ranking_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    top_n: int = TOP_N, weights: Sequence[tuple[str, float]] = SCORE_WEIGHTS) -> DataFrame:
    """Write the full ranking (ordered) and the top N as one file; return the full ranking.

    Weights are checked before any data is read. Both outputs are overwritten,
    so a restart gives the same files.
    """
    sc.validate_weights([name for name, _ in SCORE_WEIGHTS], weights)
    require_columns(spark, tables_dir)
    out = output_dir or work_dir(spark, folder_tag(tables_dir), "ranking_job")
    if tuple(weights) == tuple(SCORE_WEIGHTS):
        # The default ranking is kept as a table rebuilt only when inputs change.
        unordered = ranking(spark, tables_dir)
    else:
        unordered = materialize(build_ranking(Tables(spark, tables_dir), drought_table(spark, tables_dir), weights), "ranking")
    full = unordered.orderBy(*sc.ranking_order())
    write_csv(full, f"{out}/full")
    write_csv(sc.top_sections(unordered, top_n).drop("rank"), f"{out}/top", single_file=True)
    # The table itself, as text cannot tell every name from an empty one.
    return full


# ------------------------------------------------------------ query entry points

def ranking_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_ranking_job(spark, tables_dir)


def minmax_scale_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    sections = Tables(spark, tables_dir).census_sections.select("section_id", "income_2024")
    return sc.minmax_scale(sections, "income_2024", "income_minmax")


def regional_composite_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.regional_composite(Tables(spark, tables_dir).regions)


def dedupe_first_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.dedupe_first(Tables(spark, tables_dir).municipalities)


def join_grains_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    drought = drought_table(spark, tables_dir)
    return grains(Tables(spark, tables_dir), drought).select(
        "section_id", "codauto", "cpro", "cmun", "generation_norm", "drought_score", "drought_norm",
        "non_potability_norm", "region", "region_norm")


def _imputed(spark: SparkSession, tables_dir: str, approximate: bool) -> DataFrame:
    drought = drought_table(spark, tables_dir)
    joined = materialize(grains(Tables(spark, tables_dir), drought), "grains")
    return sc.impute_median(joined, approximate=approximate).select(
        "section_id", "codauto", "drought_norm", "drought_imputed")


def impute_median_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imputed(spark, tables_dir, approximate=False)


def approx_impute_median_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _imputed(spark, tables_dir, approximate=True)


def weighted_score_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking(spark, tables_dir).select("section_id", "score")


def top_sections_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.top_sections(ranking(spark, tables_dir))


def top_sections_by_region_query(spark: SparkSession, tables_dir: str, per_region: int = 10) -> DataFrame:
    """The best sections of every region, ranked within it.

    The rank filter lets Spark prune each window partition to ``per_region``
    rows before the full sort, so a large region costs a bounded buffer.
    """
    scored = ranking(spark, tables_dir).where(F.col("score").isNotNull())
    order = Window.partitionBy("codauto").orderBy(F.col("score").desc(), F.col("section_id"))
    ranked = scored.withColumn("rank_in_region", F.row_number().over(order))
    return ranked.where(F.col("rank_in_region") <= per_region).select(
        "codauto", "region", "section_id", "municipality", "score",
        F.col("rank_in_region").cast("int").alias("rank_in_region"))


def escalation_ranking_shift_query(spark: SparkSession, tables_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Sections in the top N of either the plain or the escalated ranking, with both ranks."""
    plain = ranking(spark, tables_dir)
    esc = ranking(spark, tables_dir, escalate=True)
    ranks = (sc.top_sections(plain, top_n).select("section_id", F.col("rank").alias("rank_plain"))
             .join(sc.top_sections(esc, top_n).select("section_id", F.col("rank").alias("rank_escalated")),
                   "section_id", "full"))
    # At most 2 x top_n ids: broadcasting them bounds both score lookups.
    ids = F.broadcast(ranks.select("section_id"))
    return (ranks
            .join(plain.join(ids, "section_id", "left_semi").select("section_id", F.col("score").alias("score_plain")),
                  "section_id", "left")
            .join(esc.join(ids, "section_id", "left_semi").select("section_id", F.col("score").alias("score_escalated")),
                  "section_id", "left")
            .select("section_id", "rank_plain", "rank_escalated", "score_plain", "score_escalated"))


# Columns each model input must carry: the ones the ranking job reads.
MODEL_INPUT_COLUMNS = {
    "census_sections": SECTION_COLUMNS,
    "municipalities": ("row_no", "cpro", "cmun", "generation_norm", "non_potability"),
    "municipal_drought": ("cpro", "cmun", "drought_score"),
    "regions": ("codauto", "region", "population_norm", "bottled_norm", "non_potable_norm", "water_stress"),
}


def check_model_inputs(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per model input: present, row count and missing required columns.

    Raises one FileNotFoundError naming every absent input. ``section_id`` is
    typed as text so that leading zeros survive.
    """
    absent = sorted(name for name, path in paths.items() if not path_exists(spark, path))
    if absent:
        raise FileNotFoundError(f"missing model inputs: {', '.join(absent)}")
    rows = []
    for name, path in paths.items():
        df = spark.read.parquet(path)
        if "section_id" in df.columns:
            df = df.withColumn("section_id", F.col("section_id").cast("string"))
        missing = sorted(set(MODEL_INPUT_COLUMNS.get(name, ())) - set(df.columns))
        rows.append((name, True, df.count(), missing))
    return spark.createDataFrame(rows, "input string, present boolean, rows bigint, missing_columns array<string>")


def read_model_tables_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    paths = {name: table_path(tables_dir, name) for name in ("census_sections", "municipalities", "regions")}
    sources = paths | {name: table_path(tables_dir, name) for name in DROUGHT_INPUTS}
    absent = sorted(name for name, path in sources.items() if not path_exists(spark, path))
    if absent:
        raise FileNotFoundError(f"missing model inputs: {', '.join(absent)}")
    drought_table(spark, tables_dir)
    paths["municipal_drought"] = current_folder(spark, drought_table_path(spark, tables_dir))
    return check_model_inputs(spark, paths)
