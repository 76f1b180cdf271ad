"""Reference SQL (DuckDB dialect) stating what the drought and spatial jobs return.

Each constant is a complete query over the input tables registered as views
under their own names. They compute the same results by brute force (cross
joins instead of grid joins) and serve as the tests' second opinion; they
are not part of any job.
"""

from __future__ import annotations

# Plain decimal after trimming and turning commas into dots, else NULL.
_DECIMAL = (
    "CASE WHEN regexp_matches(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ',', '.'), "
    "'^[+-]?[0-9]+(\\.[0-9]*)?$') "
    "THEN CAST(replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ',', '.') AS DOUBLE) END"
)

TYPED_LEVELS_CTE = f"""
typed_levels AS (
  SELECT basin, reservoir,
    try_strptime(reading_time, '%d/%m/%Y %H:%M:%S') AS reading_time,
    {_DECIMAL.format(x='capacity')} AS capacity,
    {_DECIMAL.format(x='stored')} AS stored
  FROM reservoir_levels
  WHERE regexp_matches(reading_time, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}$')
    AND try_strptime(reading_time, '%d/%m/%Y %H:%M:%S') >= TIMESTAMP '2015-01-01 00:00:00'
)"""

TYPED_LEVELS_SQL = f"WITH {TYPED_LEVELS_CTE} SELECT * FROM typed_levels"

ANNUAL_FILL_CTE = f"""{TYPED_LEVELS_CTE},
annual AS (
  SELECT reservoir, CAST(year(reading_time) AS INTEGER) AS year,
    avg(stored) AS stored_mean, avg(capacity) AS capacity_mean, count(*) AS rows
  FROM typed_levels GROUP BY reservoir, year(reading_time)
)"""

RESERVOIR_ANNUAL_FILL_SQL = f"WITH {ANNUAL_FILL_CTE} SELECT * FROM annual"

RESERVOIR_RISK_CTE = f"""{ANNUAL_FILL_CTE},
risk AS (
  SELECT reservoir, stored_mean, capacity_mean,
    CASE WHEN capacity_mean <> 0 THEN stored_mean / capacity_mean END AS fill,
    1 - CASE WHEN capacity_mean <> 0 THEN stored_mean / capacity_mean END AS risk
  FROM (SELECT reservoir, avg(stored_mean) AS stored_mean, avg(capacity_mean) AS capacity_mean
        FROM annual GROUP BY reservoir)
)"""

RESERVOIR_RISK_SQL = f"WITH {RESERVOIR_RISK_CTE} SELECT * FROM risk"


def _station_risk_cte(name: str, escalate: bool) -> str:
    mult = ("CASE WHEN worst <= -2 THEN 3 WHEN worst <= -1.5 THEN 2 ELSE 1 END" if escalate else "1")
    scales = [(1, 1), (3, 1), (6, 2), (12, 5), (24, 10)]
    vals = ", ".join(f"CASE WHEN NOT isnan(spi_{s}) THEN spi_{s} END AS v{s}" for s, _ in scales)
    deficit = " + ".join(f"(CASE WHEN v{s} <= -1 THEN {w} * abs(v{s}) ELSE 0 END)" for s, w in scales)
    duration = " + ".join(f"CAST(coalesce(v{s} <= -1, false) AS INTEGER)" for s, _ in scales)
    worst = ", ".join(f"CASE WHEN v{s} <= -1 THEN v{s} END" for s, _ in scales)
    return f"""
{name}_v AS (SELECT station_code, station, lat, lon, {vals} FROM spi_stations),
{name}_w AS (SELECT *, 0 + {deficit} AS deficit, {duration} AS duration, least({worst}) AS worst FROM {name}_v),
{name} AS (
  SELECT station_code, station, lat, lon, deficit,
    coalesce(abs(worst) * {mult}, 0) AS intensity, CAST(duration AS INTEGER) AS duration,
    deficit + 12 * coalesce(abs(worst) * {mult}, 0) + 3 * duration AS risk_total
  FROM {name}_w
)"""


def _scaled_cte(name: str, source: str) -> str:
    return f"""
{name}_p AS (SELECT quantile_cont(risk_total, 0.95) AS p95 FROM {source}),
{name} AS (
  SELECT s.*, CASE WHEN p.p95 > 0 THEN least(greatest(100 * s.risk_total / p.p95, 0), 100) ELSE 0 END AS risk_norm
  FROM {source} s CROSS JOIN {name}_p p
)"""


STATION_RISK_SQL = (f"WITH {_station_risk_cte('sr', False)} "
                    "SELECT station_code, station, deficit, intensity, duration, risk_total FROM sr")
STATION_RISK_ESCALATED_SQL = (f"WITH {_station_risk_cte('sr', True)} "
                              "SELECT station_code, station, deficit, intensity, duration, risk_total FROM sr")
PERCENTILE_SCALE_SQL = (f"WITH {_station_risk_cte('sr', False)}, {_scaled_cte('ss', 'sr')} "
                        "SELECT station_code, station, risk_total, risk_norm FROM ss")
ESCALATION_IMPACT_SQL = f"""
WITH {_station_risk_cte('sr', False)}, {_scaled_cte('ss', 'sr')},
{_station_risk_cte('er', True)}, {_scaled_cte('es', 'er')}
SELECT a.station_code, a.risk_norm AS risk_norm_plain, b.risk_norm AS risk_norm_escalated,
  abs(a.risk_norm - b.risk_norm) > 1e-9 AS moved
FROM ss a JOIN es b USING (station_code)
"""

STATION_DRY_SCALES_SQL = """
SELECT station_code, scale, spi, CAST(CASE scale WHEN 24 THEN 10 WHEN 12 THEN 5 WHEN 6 THEN 2 ELSE 1 END AS INTEGER) AS weight,
  coalesce(spi <= -1, false) AS dry
FROM (
  SELECT station_code, CAST(s.scale AS INTEGER) AS scale, CASE WHEN NOT isnan(s.v) THEN s.v END AS spi
  FROM spi_stations, (SELECT unnest([
      {'scale': 1, 'v': spi_1}, {'scale': 3, 'v': spi_3}, {'scale': 6, 'v': spi_6},
      {'scale': 12, 'v': spi_12}, {'scale': 24, 'v': spi_24}]) AS s)
)
"""

_ZONE = """CASE
  WHEN {lat} BETWEEN 27 AND 29.5 AND {lon} BETWEEN -18.5 AND -13 THEN 'islas_canarias'
  WHEN {lat} BETWEEN 38.5 AND 40.5 AND {lon} BETWEEN 1 AND 5 THEN 'islas_baleares'
  WHEN {lat} BETWEEN 35 AND 36 AND {lon} BETWEEN -5.5 AND -2.5 THEN 'ceuta_melilla'
  ELSE 'peninsula' END"""

_HAVERSINE = """(2 * 6371.0 * asin(sqrt(least(1.0,
  pow(sin(radians({lat2} - {lat1}) / 2), 2)
  + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))))"""

ASSIGN_ZONE_SQL = f"SELECT row_no, cpro, cmun, lat, lon, {_ZONE.format(lat='lat', lon='lon')} AS zone FROM municipalities"

TOWNS_CTE = """
towns AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cpro, cmun ORDER BY row_no) AS rn FROM municipalities)
  WHERE rn = 1
)"""

HAVERSINE_KM_SQL = f"""
WITH {TOWNS_CTE}
SELECT s.section_id, s.cpro, s.cmun, {_HAVERSINE.format(lat1='s.lat', lon1='s.lon', lat2='t.lat', lon2='t.lon')} AS distance_km
FROM census_sections s JOIN towns t ON s.cpro = t.cpro AND s.cmun = t.cmun
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND t.lat IS NOT NULL AND t.lon IS NOT NULL
"""

RESERVOIR_POINTS_CTE = f"""
points AS (
  SELECT n.reservoir, g.lat, g.lon, {_ZONE.format(lat='g.lat', lon='g.lon')} AS zone
  FROM (SELECT DISTINCT reservoir FROM reservoir_levels WHERE reservoir IS NOT NULL) n
  LEFT JOIN reservoir_geocodes g ON g.name = n.reservoir
)"""

RESERVOIR_POINTS_SQL = f"WITH {RESERVOIR_POINTS_CTE} SELECT * FROM points"

LINKS_CTE = f"""{TOWNS_CTE},
{RESERVOIR_POINTS_CTE},
tz AS (SELECT cpro, cmun, municipality, lat, lon, {_ZONE.format(lat='lat', lon='lon')} AS zone FROM towns),
pairs AS (
  SELECT t.cpro, t.cmun, p.reservoir,
    {_HAVERSINE.format(lat1='t.lat', lon1='t.lon', lat2='p.lat', lon2='p.lon')} AS d
  FROM tz t JOIN points p ON t.zone = p.zone
  WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lon IS NOT NULL
),
tiers AS (
  SELECT cpro, cmun, min(CASE WHEN d <= 50 THEN 50 WHEN d <= 75 THEN 75 WHEN d <= 100 THEN 100
                              WHEN d <= 160 THEN 160 END) AS radius_km
  FROM pairs GROUP BY cpro, cmun
),
kept AS (
  SELECT p.cpro, p.cmun, p.reservoir, p.d, round(p.d, 2) AS distance_km
  FROM pairs p JOIN tiers r USING (cpro, cmun) WHERE p.d <= r.radius_km
)"""

RESERVOIR_STRESS_CTE = f"""{LINKS_CTE},
{RESERVOIR_RISK_CTE.strip()},
stress AS (
  SELECT t.cpro, t.cmun, s.reservoir_stress FROM tz t LEFT JOIN (
    SELECT k.cpro, k.cmun, avg(r.risk / k.distance_km) AS reservoir_stress
    FROM kept k JOIN risk r USING (reservoir)
    WHERE r.risk IS NOT NULL AND k.distance_km > 0 GROUP BY k.cpro, k.cmun) s USING (cpro, cmun)
)"""

RESERVOIR_STRESS_SQL = f"WITH {RESERVOIR_STRESS_CTE} SELECT * FROM stress"

RESERVOIR_REACH_SQL = f"""
WITH {LINKS_CTE}
SELECT k.reservoir, max(t.zone) AS zone, count(*) AS towns, min(k.distance_km) AS min_km,
  avg(k.distance_km) AS mean_km, max(k.distance_km) AS max_km
FROM kept k JOIN tz t USING (cpro, cmun) GROUP BY k.reservoir
"""

UNMATCHED_TOWNS_SQL = f"""
WITH {LINKS_CTE},
lonely AS (SELECT * FROM tz WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.cpro = tz.cpro AND k.cmun = tz.cmun))
SELECT l.cpro, l.cmun, l.municipality, l.zone,
  (SELECT min({_HAVERSINE.format(lat1='l.lat', lon1='l.lon', lat2='p.lat', lon2='p.lon')})
   FROM points p WHERE p.zone = l.zone AND p.lat IS NOT NULL AND p.lon IS NOT NULL
     AND l.lat IS NOT NULL AND l.lon IS NOT NULL) AS nearest_km
FROM lonely l
"""


def _blend_cte(escalate: bool) -> str:
    return f"""{_station_risk_cte('sr', escalate)}, {_scaled_cte('ss', 'sr')},
near AS (
  SELECT * FROM (
    SELECT t.cpro, t.cmun, t.municipality, s.station_code, s.station, s.risk_norm,
      row_number() OVER (PARTITION BY t.cpro, t.cmun ORDER BY
        {_HAVERSINE.format(lat1='t.lat', lon1='t.lon', lat2='s.lat', lon2='s.lon')}, s.station_code) AS k
    FROM towns t CROSS JOIN ss s
    WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
  ) WHERE k <= 2
),
flagged AS (
  SELECT *, list_contains(string_split_regex(lower(station), '\\s+'), lower(municipality)) AS own FROM near
),
blend AS (
  SELECT cpro, cmun,
    CASE WHEN count(*) = 2 AND sum(CAST(own AS INTEGER)) = 1
      THEN 0.65 * max(CASE WHEN own THEN risk_norm END) + 0.35 * max(CASE WHEN NOT own THEN risk_norm END)
      ELSE CASE WHEN count(risk_norm) = count(*) THEN avg(risk_norm) END END AS station_risk,
    count(*) = 2 AND sum(CAST(own AS INTEGER)) = 1 AS own_station
  FROM flagged GROUP BY cpro, cmun
)"""


BLEND_STATIONS_SQL = f"WITH {TOWNS_CTE}, {_blend_cte(False)} SELECT * FROM blend"


def _drought_sql(escalate: bool) -> str:
    return f"""
WITH {RESERVOIR_STRESS_CTE}, {_blend_cte(escalate)}
SELECT t.cpro, t.cmun, t.municipality, b.station_risk, s.reservoir_stress,
  b.station_risk * coalesce(s.reservoir_stress, 1.0) AS drought_score
FROM towns t LEFT JOIN blend b USING (cpro, cmun) LEFT JOIN stress s USING (cpro, cmun)
"""


RESERVOIR_RISK_BY_BASIN_SQL = f"""
WITH {RESERVOIR_RISK_CTE},
own AS (
  SELECT basin, reservoir, avg(s) AS stored_mean, avg(c) AS capacity_mean
  FROM (SELECT basin, reservoir, avg(stored) AS s, avg(capacity) AS c FROM typed_levels GROUP BY basin, reservoir, year(reading_time))
  GROUP BY basin, reservoir
)
SELECT o.basin, o.reservoir, o.stored_mean, o.capacity_mean,
  CASE WHEN o.capacity_mean <> 0 THEN o.stored_mean / o.capacity_mean END AS fill,
  1 - CASE WHEN o.capacity_mean <> 0 THEN o.stored_mean / o.capacity_mean END AS risk,
  r.risk AS merged_risk, (SELECT count(DISTINCT l.basin) FROM typed_levels l WHERE l.reservoir = o.reservoir) AS basins
FROM own o JOIN risk r USING (reservoir)
"""

RESERVOIR_FILL_ANOMALY_SQL = f"""
WITH {TYPED_LEVELS_CTE},
monthly AS (
  SELECT basin, reservoir, CAST(year(reading_time) AS INTEGER) AS year, CAST(month(reading_time) AS INTEGER) AS month,
    CASE WHEN avg(capacity) <> 0 THEN avg(stored) / avg(capacity) END AS fill
  FROM typed_levels WHERE stored IS NOT NULL AND capacity IS NOT NULL GROUP BY ALL
),
normals AS (SELECT basin, reservoir, month, avg(fill) AS normal, count(fill) AS years FROM monthly GROUP BY ALL)
SELECT m.basin, m.reservoir, m.year, m.month, m.fill, n.normal, m.fill - n.normal AS anomaly, n.years
FROM monthly m JOIN normals n USING (basin, reservoir, month)
"""

STATION_COVERAGE_SQL = f"""
WITH {TOWNS_CTE},
pairs AS (
  SELECT t.cpro, t.cmun, s.station_code, {_HAVERSINE.format(lat1='t.lat', lon1='t.lon', lat2='s.lat', lon2='s.lon')} AS km
  FROM towns t CROSS JOIN spi_stations s
  WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL AND s.lat IS NOT NULL AND s.lon IS NOT NULL
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cpro, cmun ORDER BY km, station_code) AS k FROM pairs)
SELECT s.station_code, s.station, count(r.k) AS towns, count(r.k) FILTER (WHERE r.k = 1) AS nearest_towns,
  min(r.km) AS min_km, avg(r.km) AS mean_km, max(r.km) AS max_km
FROM spi_stations s LEFT JOIN (SELECT * FROM ranked WHERE k <= 2) r USING (station_code) GROUP BY s.station_code, s.station
"""

DROUGHT_JOB_SQL = _drought_sql(False)
DROUGHT_JOB_ESCALATED_SQL = _drought_sql(True)

RESERVOIR_RISK_BY_NAME = {
    "read_reservoir_levels": TYPED_LEVELS_SQL,
    "reservoir_annual_fill": RESERVOIR_ANNUAL_FILL_SQL,
    "reservoir_risk": RESERVOIR_RISK_SQL,
}

REFERENCE_SQL = {
    **RESERVOIR_RISK_BY_NAME,
    "station_risk": STATION_RISK_SQL,
    "station_risk_escalated": STATION_RISK_ESCALATED_SQL,
    "percentile_scale": PERCENTILE_SCALE_SQL,
    "station_dry_scales": STATION_DRY_SCALES_SQL,
    "escalation_impact": ESCALATION_IMPACT_SQL,
    "assign_zone": ASSIGN_ZONE_SQL,
    "haversine_km": HAVERSINE_KM_SQL,
    "reservoir_points": RESERVOIR_POINTS_SQL,
    "reservoir_stress": RESERVOIR_STRESS_SQL,
    "unmatched_towns": UNMATCHED_TOWNS_SQL,
    "reservoir_reach": RESERVOIR_REACH_SQL,
    "reservoir_risk_by_basin": RESERVOIR_RISK_BY_BASIN_SQL,
    "reservoir_fill_anomaly": RESERVOIR_FILL_ANOMALY_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "blend_stations": BLEND_STATIONS_SQL,
    "drought_job": DROUGHT_JOB_SQL,
    "drought_job_escalated": DROUGHT_JOB_ESCALATED_SQL,
}
