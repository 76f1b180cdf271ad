"""Drought scores: reservoir risk from weekly levels, station risk from SPI,
and their combination per town.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.constants import (
    DURATION_WEIGHT, INTENSITY_WEIGHT, OWN_STATION_WEIGHT, RESERVOIR_HISTORY_START,
    SPI_DRY_THRESHOLD, SPI_ESCALATION, SPI_SCALE_WEIGHTS, SPI_SCALES,
)
from hydrorank.functions.text import nan_to_null, parse_day_first_timestamp, parse_decimal_comma
from hydrorank.operators.stats import approx_quantiles, exact_quantiles
from hydrorank.sources.scratch import materialize


# ---------------------------------------------------------------- reservoirs

def parse_reservoir_levels(raw: DataFrame, start: str = RESERVOIR_HISTORY_START, keep_names: bool = False) -> DataFrame:
    """Typed weekly levels from the all-text report, from ``start`` onwards.

    Rows whose time lacks the time part, is NULL or does not parse are dropped,
    as are earlier rows. Capacity and stored volume use a decimal comma; any
    other text is NULL. Every input row is kept once, repeats included. With
    ``keep_names``, rows that would be dropped stay as a mere mention of their
    reservoir, without time and volumes.
    """
    ts = parse_day_first_timestamp(F.col("reading_time"))
    typed = raw.select(
        "basin", "reservoir", ts.alias("reading_time"),
        parse_decimal_comma(F.col("capacity")).alias("capacity"),
        parse_decimal_comma(F.col("stored")).alias("stored"),
    )
    usable = F.col("reading_time") >= F.lit(start).cast("timestamp_ntz")
    if keep_names:
        return typed.select("basin", "reservoir", *(F.when(usable, F.col(c)).alias(c) for c in ("reading_time", "capacity", "stored")))
    return typed.where(usable)


def reservoir_annual_fill(levels: DataFrame) -> DataFrame:
    """Yearly mean stored volume and capacity per reservoir name (namesakes merge)."""
    return (levels.groupBy("reservoir", F.year("reading_time").alias("year"))
            .agg(F.avg("stored").alias("stored_mean"), F.avg("capacity").alias("capacity_mean"),
                 F.count(F.lit(1)).alias("rows")))


def risk_from_annual(annual: DataFrame) -> DataFrame:
    """Mean of the yearly means, fill ratio and risk = 1 - fill (unclipped)."""
    per_reservoir = annual.groupBy("reservoir").agg(
        F.avg("stored_mean").alias("stored_mean"), F.avg("capacity_mean").alias("capacity_mean"))
    fill = F.when(F.col("capacity_mean") != 0, F.col("stored_mean") / F.col("capacity_mean"))
    return (per_reservoir.withColumn("fill", fill)
            .withColumn("risk", F.lit(1.0) - F.col("fill")))


def reservoir_risk(levels: DataFrame) -> DataFrame:
    """Drought risk per reservoir: one minus its long-run fill, averaging per year first."""
    return risk_from_annual(reservoir_annual_fill(levels))


def reservoir_risk_by_basin(levels: DataFrame) -> DataFrame:
    """Drought risk per (basin, reservoir), beside the risk that the name alone gets when namesakes merge."""
    annual = levels.groupBy("basin", "reservoir", F.year("reading_time").alias("year")).agg(
        F.avg("stored").alias("stored_mean"), F.avg("capacity").alias("capacity_mean"))
    own = annual.groupBy("basin", "reservoir").agg(
        F.avg("stored_mean").alias("stored_mean"), F.avg("capacity_mean").alias("capacity_mean"))
    fill = F.when(F.col("capacity_mean") != 0, F.col("stored_mean") / F.col("capacity_mean"))
    basins = own.groupBy(F.col("reservoir").alias("name")).agg(F.count("basin").alias("basins"))
    merged = reservoir_risk(levels).select(F.col("reservoir").alias("merged_name"), F.col("risk").alias("merged_risk"))
    return (own.withColumn("fill", fill).withColumn("risk", F.lit(1.0) - F.col("fill"))
            .join(merged, F.col("reservoir").eqNullSafe(F.col("merged_name")), "left")
            .join(basins, F.col("reservoir").eqNullSafe(F.col("name")), "left")
            .select("basin", "reservoir", "stored_mean", "capacity_mean", "fill", "risk", "merged_risk", "basins"))


def reservoir_fill_anomaly(levels: DataFrame) -> DataFrame:
    """Fill of each reservoir and month, less the mean fill of that calendar month over all years.

    Only rows with both volumes count. A month whose mean capacity is 0 has no fill and
    does not enter the normal.
    """
    both = levels.where(F.col("stored").isNotNull() & F.col("capacity").isNotNull())
    monthly = both.groupBy("basin", "reservoir", F.year("reading_time").alias("year"), F.month("reading_time").alias("month")).agg(
        F.avg("stored").alias("stored"), F.avg("capacity").alias("capacity"))
    # One row per year in each window, so it stays small however often a month is reported.
    season = Window.partitionBy("basin", "reservoir", "month")
    return (monthly.withColumn("fill", F.when(F.col("capacity") != 0, F.col("stored") / F.col("capacity")))
            .withColumn("normal", F.avg("fill").over(season)).withColumn("years", F.count("fill").over(season))
            .select("basin", "reservoir", "year", "month", "fill", "normal", (F.col("fill") - F.col("normal")).alias("anomaly"), "years"))


def reservoir_namesakes(raw: DataFrame) -> DataFrame:
    """Reservoir names reported under two or more basins, over the whole report."""
    return (raw.where(F.col("reservoir").isNotNull())
            .groupBy("reservoir")
            .agg(F.array_sort(F.collect_set("basin")).alias("basins"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("basins") >= 2))


# ---------------------------------------------------------------- SPI stations

def spi_column(scale: int) -> str:
    return f"spi_{scale}"


def scale_weight(scale: int) -> int:
    return SPI_SCALE_WEIGHTS.get(scale, 1)


def station_dry_scales(stations: DataFrame, scales: Sequence[int] = SPI_SCALES) -> DataFrame:
    """One row per station and timescale with its weight and dry flag (NaN becomes NULL)."""
    entries = F.array(*(F.struct(F.lit(s).alias("scale"), nan_to_null(F.col(spi_column(s))).alias("spi"))
                        for s in scales))
    long = stations.select("station_code", F.inline(entries))
    weight = F.lit(1)
    for s, w in SPI_SCALE_WEIGHTS.items():
        weight = F.when(F.col("scale") == s, F.lit(w)).otherwise(weight)
    return long.select(
        "station_code", F.col("scale").cast("int").alias("scale"), "spi",
        weight.cast("int").alias("weight"),
        F.coalesce(F.col("spi") <= SPI_DRY_THRESHOLD, F.lit(False)).alias("dry"))


def station_risk(stations: DataFrame, escalate: bool = False,
                 scales: Sequence[int] = SPI_SCALES) -> DataFrame:
    """Raw drought risk per station: deficit + 12 x intensity + 3 x duration.

    Computed row-wise across the scale columns, so it stays one projection.
    With ``escalate`` the worst dry value is multiplied by 3 at <= -2 and by 2
    at <= -1.5.
    """
    values = [nan_to_null(F.col(spi_column(s))) for s in scales]
    dry = [F.coalesce(v <= SPI_DRY_THRESHOLD, F.lit(False)) for v in values]
    deficit = sum((F.when(d, F.lit(float(scale_weight(s))) * F.abs(v)).otherwise(F.lit(0.0))
                   for s, v, d in zip(scales, values, dry)), F.lit(0.0))
    duration = sum((d.cast("int") for d in dry), F.lit(0))
    worst = F.least(*(F.when(d, v) for v, d in zip(values, dry)))
    multiplier: Column = F.lit(1.0)
    if escalate:
        chain = None
        for threshold, m in SPI_ESCALATION:
            cond = worst <= threshold
            chain = F.when(cond, F.lit(m)) if chain is None else chain.when(cond, F.lit(m))
        multiplier = chain.otherwise(F.lit(1.0))
    intensity = F.coalesce(F.abs(worst) * multiplier, F.lit(0.0))
    out = stations.select(
        "station_code", "station", "lat", "lon",
        deficit.alias("deficit"), intensity.alias("intensity"), duration.cast("int").alias("duration"))
    return out.withColumn(
        "risk_total",
        F.col("deficit") + F.lit(INTENSITY_WEIGHT) * F.col("intensity")
        + F.lit(DURATION_WEIGHT) * F.col("duration"))


def percentile_scale(risk: DataFrame, column: str = "risk_total", output: str = "risk_norm",
                     p: float = 0.95, approximate: bool = False) -> DataFrame:
    """clip(100 x value / p95, 0, 100) against one percentile of all rows; 0 when p95 <= 0."""
    quant = approx_quantiles if approximate else exact_quantiles
    p95 = quant(risk, column, {"_p95": p})
    ref = F.col("_p95")
    norm = F.when(ref > 0, F.least(F.greatest(F.lit(100.0) * F.col(column) / ref, F.lit(0.0)), F.lit(100.0)))
    # An empty table has no p95 row: the left join keeps every (zero) row.
    return (risk.join(F.broadcast(p95), how="left")
            .withColumn(output, F.when(F.col(column).isNotNull(), F.coalesce(norm, F.lit(0.0))))
            .drop("_p95"))


# ---------------------------------------------------------------- towns

def is_own_station(town: Column, station: Column) -> Column:
    """The lower-cased town name equals one white-space token of the station name."""
    tokens = F.split(F.lower(station), r"(?U)\s+")
    return F.array_contains(tokens, F.lower(town))


def blend_stations(linked: DataFrame) -> DataFrame:
    """Blend each town's linked station risks.

    ``linked`` has one row per town with ``municipality`` and ``stations``, an
    array of structs holding ``station`` and ``risk_norm``. With exactly two
    stations of which exactly one is named after the town, the risk is
    0.65 x own + 0.35 x other; otherwise the mean; NULL with no station.
    """
    own_flags = F.transform("stations", lambda s: is_own_station(F.col("municipality"), s["station"]))
    n = F.size("stations")
    n_own = F.size(F.filter(own_flags, lambda f: f))
    applies = (n == 2) & (n_own == 1)
    risks = F.transform("stations", lambda s: s["risk_norm"])
    own_first = own_flags[0]
    blended = F.when(own_first, F.lit(OWN_STATION_WEIGHT) * risks[0] + F.lit(1 - OWN_STATION_WEIGHT) * risks[1]) \
        .otherwise(F.lit(OWN_STATION_WEIGHT) * risks[1] + F.lit(1 - OWN_STATION_WEIGHT) * risks[0])
    # Mean of the risks; a NULL risk makes the mean NULL, as any missing value would.
    total = F.aggregate(risks, F.lit(0.0), lambda acc, r: acc + r)
    mean = F.when(n > 0, total / n)
    return linked.select(
        "cpro", "cmun",
        F.when(applies, blended).otherwise(mean).alias("station_risk"),
        F.coalesce(applies, F.lit(False)).alias("own_station"))


def reservoir_stress(linked: DataFrame, risk: DataFrame) -> DataFrame:
    """Per town, mean of risk / distance over linked reservoirs with a known risk and distance > 0.

    Divides by the count of qualifying reservoirs, using the rounded distance. ``linked`` has
    an array ``reservoirs`` per town, or a row per link (a null ``reservoir`` for a town without any).
    """
    if "reservoirs" in linked.columns:
        linked = linked.select("cpro", "cmun", F.explode_outer("reservoirs").alias("r")).select("cpro", "cmun", "r.*")
    # Once written, the risks have a known size: a small table is sent to the links, which stay where they are.
    known = materialize(risk.select("reservoir", "risk"), "reservoir-risk")
    share = F.when(F.col("distance_km") > 0, F.col("risk") / F.col("distance_km"))
    return linked.join(known, "reservoir", "left").groupBy("cpro", "cmun").agg(F.avg(share).alias("reservoir_stress"))


def drought_score(station_risk_col: Column, stress_col: Column) -> Column:
    """Station risk times reservoir stress, or station risk alone without stress."""
    return station_risk_col * F.coalesce(stress_col, F.lit(1.0))
