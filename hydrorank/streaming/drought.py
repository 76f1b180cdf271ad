"""Drought score per town, kept current while weekly reservoir reports arrive.

A batch updates only the towns within reach of the reservoirs it reports on. Their links
are found anew each time, as pairs of towns and reservoirs far outnumber both.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hydrorank.functions.constants import RESERVOIR_RADII_KM
from hydrorank.operators import drought as dr
from hydrorank.operators import spatial as sp
from hydrorank.sources.scratch import materialize
from hydrorank.sources.tables import path_exists
from hydrorank.streaming.jobs import read_stream, run_to_end
from hydrorank.streaming.keyed import KeyedRows


def _stress_batch(annual: KeyedRows, stress: KeyedRows, towns: DataFrame, reservoirs: DataFrame, radii_km: Sequence[float]) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = annual.write(batch, batch_id).select("reservoir").distinct()
        risk = dr.risk_from_annual(annual.current(batch_id)).select("reservoir", "risk")
        # A reservoir counts for the radius as soon as the report names it, also without a readable level.
        reported = materialize(sp.with_zone(reservoirs.join(risk, "reservoir", "left_semi")), "reported")
        touched = sp.near_any(towns, reported.join(changed, "reservoir", "left_semi"), max(radii_km))
        links = sp.widening_radius_join(touched, reported, radii_km, by_pair=True)
        stress.write(dr.reservoir_stress(links, risk), batch_id)

    return handle


def stream_drought_scores(spark: SparkSession, source_dir: str, state_dir: str, town_risk: DataFrame, reservoirs: DataFrame,
                          files_per_batch: int | None = None, radii_km: Sequence[float] = RESERVOIR_RADII_KM) -> DataFrame:
    """Run the reservoir stream to the end of its input and return the drought score of every town.

    ``town_risk`` has one row per town: cpro, cmun, municipality, lat, lon, station_risk;
    ``reservoirs`` has reservoir, lat, lon. Both are fixed: they are stored in ``state_dir``
    on the first start and read from there afterwards. Every report row counts once, however late
    it is; neither the order of the rows nor the size of the batches changes the result.
    """
    for name, table in (("towns", town_risk), ("reservoirs", reservoirs)):
        # A stopped write leaves no success mark and starts again.
        if not path_exists(spark, f"{state_dir}/{name}/_SUCCESS"):
            table.write.mode("overwrite").parquet(f"{state_dir}/{name}")
    levels = dr.parse_reservoir_levels(read_stream(spark, source_dir, "reservoir_levels", files_per_batch), keep_names=True)
    fill = dr.reservoir_annual_fill(levels)
    annual = KeyedRows(spark, f"{state_dir}/annual", fill.schema, ["reservoir", "year"])
    stress = KeyedRows(spark, f"{state_dir}/stress", StructType.fromDDL("cpro long, cmun long, reservoir_stress double"), ["cpro", "cmun"])
    stored, points = spark.read.parquet(f"{state_dir}/towns"), spark.read.parquet(f"{state_dir}/reservoirs")
    writer = fill.writeStream.outputMode("update").foreachBatch(_stress_batch(annual, stress, stored, points, radii_km))
    run_to_end(writer, f"{state_dir}/checkpoint")
    return stored.join(stress.current(), ["cpro", "cmun"], "left").select(
        "cpro", "cmun", "municipality", "station_risk", "reservoir_stress",
        dr.drought_score(F.col("station_risk"), F.col("reservoir_stress")).alias("drought_score"))
