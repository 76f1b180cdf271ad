"""Water quality: register lines -> graded readings -> samples -> towns -> score.

A sample is every reading of one city on one day (all networks merge). The
jobs keep readings as long rows; the parameter -> value map is only built
when a caller asks for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hydrorank.functions.constants import (
    HARDNESS_PARAMETER, HARDNESS_RANGE, NON_POTABILITY_WEIGHTS, PH_PARAMETER, PH_RANGE, WATER_LIMITS,
)
from hydrorank.sources.scratch import materialize
from hydrorank.functions.text import (
    clean_city, clean_region, parse_day_first_date, parse_decimal_comma, trim_unicode,
)

GRADED_PARAMETERS = tuple(name for name, _, _ in WATER_LIMITS)


def _limits_map(limits=WATER_LIMITS) -> Column:
    entries = []
    for name, lo, hi in limits:
        entries += [F.lit(name), F.struct(F.lit(lo).cast("double").alias("lo"), F.lit(hi).cast("double").alias("hi"))]
    return F.create_map(*entries)


def grade(parameter: Column, value: Column, limits=WATER_LIMITS, missing_fails: bool = True) -> Column:
    """Verdict of one reading: lo <= value <= hi for a range, value <= hi otherwise.

    Unlisted parameters get NULL. A NULL value fails unless ``missing_fails`` is
    false, in which case it gets no verdict.
    """
    bound = F.element_at(_limits_map(limits), parameter)
    within = (value <= bound["hi"]) & (bound["lo"].isNull() | (value >= bound["lo"]))
    verdict = within if not missing_fails else F.coalesce(within, F.lit(False))
    return F.when(bound.isNotNull(), verdict)


def parse_register(raw: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Typed columns of every register line (graded or not), and those in ``extra`` as they are."""
    return raw.select(
        "row_no",
        clean_region(F.col("region")).alias("region"),
        "province",
        clean_city(F.col("city")).alias("city"),
        parse_day_first_date(F.col("sample_date")).alias("sample_date"),
        "laboratory", "bulletin_class", "parameter",
        parse_decimal_comma(F.col("value")).alias("value"),
        "unit", *extra,
    )


def read_quality_register(raw: DataFrame, parameters=GRADED_PARAMETERS, extra: Sequence[str] = ()) -> DataFrame:
    """Typed lines of the graded parameters only.

    The IN-list on the raw parameter column is pushed into the scan, so lines
    of other parameters are skipped before any parsing.
    """
    return parse_register(raw.where(F.col("parameter").isin(*parameters)), extra)


def quality_register_ingest(raw: DataFrame, parameters=GRADED_PARAMETERS) -> DataFrame:
    """Every register line, typed, with validation flags."""
    typed = parse_register(raw)
    return typed.select(
        "row_no", "region", "province", "city", "sample_date", "parameter", "value", "unit",
        F.col("parameter").isin(*parameters).alias("graded"),
        (F.col("city").isNull() | (F.col("city") == "")).alias("bad_city"),
        F.col("sample_date").isNull().alias("bad_date"),
        F.col("value").isNull().alias("bad_value"),
    )


def grade_readings(lines: DataFrame) -> DataFrame:
    """Verdict per cleaned reading; an unreadable (NULL) value fails."""
    return lines.select("row_no", "city", "sample_date", "parameter", "value",
                        grade(F.col("parameter"), F.col("value")).alias("ok"))


def _first_not_null(column: str, order: str) -> Column:
    # Value at the smallest order among rows where the column is set; rows with
    # a NULL value get a NULL ordering, which min_by skips.
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(order)))


def latest_readings(lines: DataFrame) -> DataFrame:
    """One row per (city, sample_date, parameter): the value of the last line (largest row_no).

    Also carries, per key, the first non-null region and province with the
    row_no they came from, so samples can pick theirs without a second pass
    over the lines. Lines with a NULL city or date are dropped.

    Lines are dealt by sample, so that roll-ups by parameter and by sample need no further
    shuffle. Few lines repeat a parameter, so combining them before the shuffle would not pay.
    """
    keyed = lines.where(F.col("city").isNotNull() & F.col("sample_date").isNotNull())
    used = keyed.select("city", "sample_date", "parameter", "value", "row_no", "region", "province")
    return used.repartition("city", "sample_date").groupBy("city", "sample_date", "parameter").agg(
        F.max_by("value", "row_no").alias("value"),
        F.max("row_no").alias("value_row"),
        F.min(F.when(F.col("region").isNotNull(), F.col("row_no"))).alias("region_row"),
        _first_not_null("region", "row_no").alias("region"),
        F.min(F.when(F.col("province").isNotNull(), F.col("row_no"))).alias("province_row"),
        _first_not_null("province", "row_no").alias("province"),
    )


def merge_latest(readings: DataFrame) -> DataFrame:
    """One row per (city, sample_date, parameter) from the latest readings of several parts of a register."""
    return readings.groupBy("city", "sample_date", "parameter").agg(
        F.max_by("value", "value_row").alias("value"),
        F.max("value_row").alias("value_row"),
        F.min("region_row").alias("region_row"),
        F.min_by("region", "region_row").alias("region"),
        F.min("province_row").alias("province_row"),
        F.min_by("province", "province_row").alias("province"),
    )


def assemble_samples(lines: DataFrame) -> DataFrame:
    """One row per (city, sample_date) with first region/province and a parameter -> value map."""
    latest = latest_readings(lines)
    return latest.groupBy("city", "sample_date").agg(
        F.min_by("region", "region_row").alias("region"),
        F.min_by("province", "province_row").alias("province"),
        F.map_from_entries(F.collect_list(F.struct("parameter", "value"))).alias("readings"),
    )


def summarize_latest(latest: DataFrame) -> DataFrame:
    """Per sample from long latest readings: pH, hardness, pass and fail counts, potability."""
    ok = grade(F.col("parameter"), F.col("value"))
    out = latest.groupBy("city", "sample_date").agg(
        F.min_by("region", "region_row").alias("region"),
        F.min_by("province", "province_row").alias("province"),
        F.max(F.when(F.col("parameter") == PH_PARAMETER, F.col("value"))).alias("ph"),
        F.max(F.when(F.col("parameter") == HARDNESS_PARAMETER, F.col("value"))).alias("hardness"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(~ok).alias("n_fail"),
    )
    return out.withColumn("potable", ((F.col("n_ok") + F.col("n_fail")) > 0) & (F.col("n_fail") == 0))


def summarize_samples(samples: DataFrame) -> DataFrame:
    """Per sample row holding a ``readings`` map: pH, hardness, counts and potability."""
    entries = F.map_entries("readings")
    verdicts = F.transform(entries, lambda e: grade(e["key"], e["value"]))
    n_ok = F.size(F.filter(verdicts, lambda v: v))
    n_fail = F.size(F.filter(verdicts, lambda v: ~v))
    return samples.select(
        "city", "sample_date", "region", "province",
        F.element_at("readings", F.lit(PH_PARAMETER)).alias("ph"),
        F.element_at("readings", F.lit(HARDNESS_PARAMETER)).alias("hardness"),
        n_ok.cast("long").alias("n_ok"), n_fail.cast("long").alias("n_fail"),
        ((n_ok + n_fail > 0) & (n_fail == 0)).alias("potable"),
    )


def municipal_quality(samples: DataFrame) -> DataFrame:
    """One row per city: earliest non-null region/province, means, sums and counts over samples."""
    return samples.groupBy("city").agg(
        _first_not_null("region", "sample_date").alias("region"),
        _first_not_null("province", "sample_date").alias("province"),
        F.avg("ph").alias("ph_mean"),
        F.avg("hardness").alias("hardness_mean"),
        F.sum("n_ok").cast("long").alias("n_ok"),
        F.sum("n_fail").cast("long").alias("n_fail"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if("potable").alias("potable_samples"),
    )


def limit_breach_episodes(latest: DataFrame) -> DataFrame:
    """Unbroken runs of failing samples per city and parameter, from one reading per city, day and parameter.

    Readings without a value neither extend nor end a run. ``worst_excess`` is the largest
    distance from the broken limit, ``ended`` the day of the next passing sample, if any.
    """
    bound = F.element_at(_limits_map(), F.col("parameter"))
    series = Window.partitionBy("city", "parameter")
    graded = (latest.where(F.col("value").isNotNull())
              .select("city", "parameter", "sample_date", grade(F.col("parameter"), F.col("value")).alias("ok"),
                      F.greatest(F.col("value") - bound["hi"], bound["lo"] - F.col("value")).alias("excess")))
    # A passing sample opens the next stretch; failing ones after it belong to that stretch.
    stretch = F.count_if("ok").over(series.orderBy("sample_date").rowsBetween(Window.unboundedPreceding, 0))
    runs = graded.withColumn("stretch", stretch).groupBy("city", "parameter", "stretch").agg(
        F.min(F.when(~F.col("ok"), F.col("sample_date"))).alias("first_date"),
        F.max(F.when(~F.col("ok"), F.col("sample_date"))).alias("last_date"),
        F.count_if(~F.col("ok")).alias("samples"),
        F.max(F.when(~F.col("ok"), F.col("excess"))).alias("worst_excess"),
        F.min(F.when(F.col("ok"), F.col("sample_date"))).alias("passed"))
    return (runs.withColumn("ended", F.lead("passed").over(series.orderBy("stretch"))).where("samples > 0")
            .select("city", "parameter", "first_date", "last_date", "samples", "worst_excess", "ended"))


def non_potability_score(towns: DataFrame, weights=NON_POTABILITY_WEIGHTS, cities: DataFrame | None = None, cap_ph: bool = False) -> DataFrame:
    """Add ``non_potability``: hardness, pH deviation and failure penalties, clipped to 0-100.

    The pH penalty is relative to the largest deviation over all cities, taken
    from a one-row aggregate broadcast to every row. ``cities`` gives them when
    ``towns`` holds parts of cities; as parts can deviate further, ``cap_ph`` keeps their penalty at 1 at most.
    """
    d, p = F.col("hardness_mean"), F.col("ph_mean")
    hard_lo, hard_hi = HARDNESS_RANGE
    ph_lo, ph_hi = PH_RANGE
    hard = (F.when(d > hard_hi, 1 - F.exp(-(d - hard_hi) / 100.0))
            .when(d < hard_lo, (hard_lo - d) / 300.0).otherwise(F.lit(0.0)))
    dev = F.when(p < ph_lo, F.pow(ph_lo - p, 2)).when(p > ph_hi, F.pow(p - ph_hi, 2)).otherwise(F.lit(0.0))
    extremes = (towns if cities is None else cities).agg(F.max("ph_mean").alias("_pmax"), F.min("ph_mean").alias("_pmin"))
    scale = F.coalesce(F.pow(F.greatest(F.col("_pmax") - ph_hi, ph_lo - F.col("_pmin")), 2), F.lit(0.0))
    ph_pen = F.when(scale > 0, dev / scale).otherwise(F.lit(0.0))
    ph_pen = F.least(ph_pen, F.lit(1.0)) if cap_ph else ph_pen
    n = F.col("n_ok") + F.col("n_fail")
    fails = F.when(n > 0, F.col("n_fail") / n * F.log1p(n)).otherwise(F.lit(0.0))
    raw = F.lit(100.0) * (F.lit(weights["hardness"]) * hard + F.lit(weights["ph"]) * ph_pen
                          + F.lit(weights["failures"]) * fails)
    return (towns.crossJoin(F.broadcast(extremes))
            .withColumn("non_potability", F.least(F.greatest(raw, F.lit(0.0)), F.lit(100.0)))
            .drop("_pmax", "_pmin"))


def quality_of_parts(lines: DataFrame, parts: Sequence[str], count_lines: bool = True) -> DataFrame:
    """Water quality of parts of cities: lines, samples, means and counts per city and the columns ``parts``.

    ``lines`` has a city and a date in every row. Within a part, lines of one date form a
    sample, and the last line of a repeated parameter counts. Null parts form rows of their own.
    Counting lines takes another pass over them; without ``count_lines`` there is no column ``lines``.
    """
    # The samples' functions go by the city, so each part is a city of its own to them.
    of_parts = lines.withColumn("city", F.struct("city", *parts))
    quality = municipal_quality(summarize_latest(latest_readings(of_parts)))
    columns = ("samples", "ph_mean", "hardness_mean", "n_ok", "n_fail")
    if not count_lines:
        return quality.select("city.*", *columns)
    counts = of_parts.groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
    return quality.join(counts, "city").select("city.*", "lines", *columns)


def quality_table(raw: DataFrame, places: bool = True) -> DataFrame:
    """Whole water-quality chain on long rows: register -> municipal quality with non-potability.

    Lines are shuffled once, by sample, and samples are combined before the
    shuffle by city, so a city with a large share of the register never
    reaches one task as raw lines. Without ``places`` there is no region and province;
    Spark then need not carry these texts along and sums up numbers without sorting the lines.
    """
    lines = read_quality_register(raw).where(F.col("city").isNotNull() & F.col("sample_date").isNotNull())
    latest = latest_readings(lines)
    # One row per city: written once, so the global pH extremes and the
    # scores read it back instead of replaying the whole register.
    quality = municipal_quality(summarize_latest(latest))
    return non_potability_score(materialize(quality if places else quality.drop("region", "province"), "municipal-quality"))


def decode_sample_text(df: DataFrame, text: str = "readings_text") -> DataFrame:
    """One reading row per entry of a dictionary-literal text such as ``{'PH': 7.25, 'Plomo': None}``.

    ``None``, ``nan`` and any non-numeric value give a NULL value. ``{}`` or a
    NULL text give one row with NULL parameter and value.
    """
    # Bare words are not JSON, so every bare value is quoted; only those that are numbers count below.
    as_json = F.regexp_replace(F.col(text), r"""(['"]\s*:\s*)([^'"\s,}][^,}]*)""", "$1\"$2\"")
    parsed = F.from_json(as_json, "map<string,string>", {"allowSingleQuotes": "true"})
    exploded = df.select(*(c for c in df.columns if c != text), F.explode_outer(parsed).alias("parameter", "_v"))
    number = trim_unicode(F.col("_v"))
    value = F.when(number.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), number.try_cast("double"))
    return exploded.withColumn("value", value).drop("_v")
