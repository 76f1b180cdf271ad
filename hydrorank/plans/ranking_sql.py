"""Reference SQL (DuckDB dialect) stating what the ranking, audit and lookup jobs return.

Complete queries over the input tables registered as views under their own
names; the drought score comes from the drought job's SQL, so these
check the whole chain from raw inputs.
"""

from __future__ import annotations

from hydrorank.plans.drought_sql import DROUGHT_JOB_SQL

_REGIONS_CTE = """
reg_raw AS (
  SELECT codauto, region,
    population_norm * (0.55 * bottled_norm + 0.225 * non_potable_norm) + 0.225 * water_stress AS composite
  FROM regions
),
reg AS (
  SELECT r.codauto, r.region, r.composite,
    CASE WHEN s.mx IS NULL OR s.mx = s.mn THEN 0.0 ELSE (r.composite - s.mn) / (s.mx - s.mn) END AS region_norm
  FROM reg_raw r CROSS JOIN (SELECT min(composite) AS mn, max(composite) AS mx FROM reg_raw) s
)"""

REGIONAL_COMPOSITE_SQL = f"WITH {_REGIONS_CTE} SELECT * FROM reg"

MINMAX_SCALE_SQL = """
SELECT section_id, income_2024,
  CASE WHEN s.mx IS NULL OR s.mx = s.mn THEN 0.0 ELSE (income_2024 - s.mn) / (s.mx - s.mn) END AS income_minmax
FROM census_sections CROSS JOIN (SELECT min(income_2024) AS mn, max(income_2024) AS mx FROM census_sections) s
"""

DEDUPE_FIRST_SQL = """
SELECT row_no, cpro, cmun, municipality, codauto, lat, lon, generation_l_day, generation_norm, non_potability
FROM (SELECT *, row_number() OVER (PARTITION BY cpro, cmun ORDER BY row_no) AS rn FROM municipalities) WHERE rn = 1
"""

# The drought job's SQL, as a relation.
_DROUGHT_CTE = f"drought AS ({DROUGHT_JOB_SQL})"

GRAINS_CTE = f"""{_DROUGHT_CTE}, {_REGIONS_CTE},
first_towns AS ({DEDUPE_FIRST_SQL}),
joined AS (
  SELECT s.section_id, s.codauto, s.cpro, s.cmun, s.municipality, s.lon, s.lat, s.income_norm,
    s.demographic_fit_norm, t.generation_norm, d.drought_score, t.non_potability / 100 AS non_potability_norm,
    r.region, r.region_norm
  FROM census_sections s
  LEFT JOIN first_towns t ON s.cpro = t.cpro AND s.cmun = t.cmun
  LEFT JOIN drought d ON s.cpro = d.cpro AND s.cmun = d.cmun
  LEFT JOIN reg r ON s.codauto = r.codauto
),
grains AS (
  SELECT j.*,
    CASE WHEN m.mx IS NULL OR m.mx = m.mn THEN 0.0 ELSE (j.drought_score - m.mn) / (m.mx - m.mn) END AS drought_norm
  FROM joined j CROSS JOIN (SELECT min(drought_score) AS mn, max(drought_score) AS mx FROM joined) m
)"""

JOIN_GRAINS_SQL = f"""WITH {GRAINS_CTE}
SELECT section_id, codauto, cpro, cmun, generation_norm, drought_score, drought_norm, non_potability_norm,
  region, region_norm FROM grains"""

IMPUTED_CTE = f"""{GRAINS_CTE},
region_median AS (
  SELECT codauto, quantile_cont(drought_norm, 0.5) AS med FROM grains
  WHERE codauto IS NOT NULL AND drought_norm IS NOT NULL GROUP BY codauto
),
filled AS (
  SELECT g.*, g.drought_norm IS NULL AS drought_imputed, coalesce(g.drought_norm, m.med) AS drought_fill
  FROM grains g LEFT JOIN region_median m ON g.codauto = m.codauto
),
imputed AS (
  SELECT f.* EXCLUDE (drought_norm, drought_fill), coalesce(f.drought_fill, o.med) AS drought_norm
  FROM filled f CROSS JOIN (SELECT quantile_cont(drought_fill, 0.5) AS med FROM filled) o
)"""

IMPUTE_MEDIAN_SQL = f"WITH {IMPUTED_CTE} SELECT section_id, codauto, drought_norm, drought_imputed FROM imputed"

RANKING_CTE = f"""{IMPUTED_CTE},
ranking AS (
  SELECT section_id, municipality, region, cpro, cmun, codauto, lon, lat, generation_norm, drought_norm,
    non_potability_norm, demographic_fit_norm, income_norm, region_norm, drought_imputed,
    0.10 * generation_norm + 0.1325 * drought_norm + 0.2125 * non_potability_norm
      + 0.16 * demographic_fit_norm + 0.17 * income_norm + 0.225 * region_norm AS score
  FROM imputed
),
top AS (
  SELECT *, CAST(row_number() OVER (ORDER BY score DESC NULLS LAST, section_id) AS INTEGER) AS rank
  FROM ranking ORDER BY score DESC NULLS LAST, section_id LIMIT 50
)"""

RANKING_JOB_SQL = f"WITH {RANKING_CTE} SELECT * FROM ranking"
WEIGHTED_SCORE_SQL = f"WITH {RANKING_CTE} SELECT section_id, score FROM ranking"
TOP_SECTIONS_SQL = f"WITH {RANKING_CTE} SELECT * FROM top"

TOP_SECTIONS_BY_REGION_SQL = f"""WITH {RANKING_CTE}
SELECT codauto, region, section_id, municipality, score, rank_in_region FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY codauto ORDER BY score DESC, section_id) AS INTEGER) AS rank_in_region
  FROM ranking WHERE score IS NOT NULL) WHERE rank_in_region <= 10"""

RANKING_SUMMARY_SQL = f"""WITH {RANKING_CTE}
SELECT count(*) AS sections, count(score) AS scored, min(score) AS score_min, max(score) AS score_max,
  count(*) FILTER (WHERE drought_imputed) AS imputed FROM ranking"""

_DRIVERS = (("generation_norm", 0.10), ("drought_norm", 0.1325), ("non_potability_norm", 0.2125),
            ("demographic_fit_norm", 0.16), ("income_norm", 0.17), ("region_norm", 0.225))

_LONG_CTE = "long AS (" + " UNION ALL ".join(
    f"SELECT '{name}' AS driver, {w} AS weight, {name} AS value FROM ranking" for name, w in _DRIVERS) + ")"

DRIVER_CONTRIBUTION_SQL = f"""WITH {RANKING_CTE}, {_LONG_CTE},
m AS (SELECT driver, any_value(weight) AS weight, avg(value) AS mean_value FROM long GROUP BY driver)
SELECT driver, weight, mean_value, weight * mean_value AS contribution,
  weight * mean_value / sum(weight * mean_value) OVER () AS share FROM m"""

_SLOPES = " UNION ALL ".join(
    f"SELECT section_id, '{name}' AS driver, {w} AS weight, score, ({name} - score) / (1 - {w}) AS slope FROM ranking WHERE score IS NOT NULL" for name, w in _DRIVERS)

# Every outsider against every member; a line meets another where the difference of scores is made up by that of slopes.
WEIGHT_TOLERANCE_SQL = f"""WITH {RANKING_CTE},
lines AS ({_SLOPES}),
meets AS (
  SELECT o.driver, o.weight, o.weight + (m.score - o.score) / (o.slope - m.slope) AS t, o.slope > m.slope AS upwards
  FROM lines o JOIN lines m ON o.driver = m.driver AND abs(o.slope - m.slope) > 1e-12
  WHERE m.section_id IN (SELECT section_id FROM top) AND o.section_id NOT IN (SELECT section_id FROM top)
),
bounds AS (
  SELECT driver, max(t) FILTER (WHERE NOT upwards AND t > 0) AS weight_down, min(t) FILTER (WHERE upwards AND t < 1) AS weight_up
  FROM meets GROUP BY driver
)
SELECT driver, weight, weight_down, weight_up, least(weight_up - weight, weight - weight_down) AS move
FROM (SELECT DISTINCT driver, weight FROM lines) LEFT JOIN bounds USING (driver)"""

DRIVER_VARIANCE_SHARE_SQL = " UNION ALL ".join(
    f"(WITH {RANKING_CTE} SELECT '{name}' AS driver, {w} AS weight, covar_pop({w} * {name}, score) / nullif(var_pop(score), 0) AS share FROM ranking WHERE score IS NOT NULL)"
    for name, w in _DRIVERS)

DRIVER_PROFILE_SQL = f"""WITH {RANKING_CTE}, {_LONG_CTE}
SELECT driver, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
  quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.9) AS p90, quantile_cont(value, 0.99) AS p99,
  max(value) AS max, count(*) FILTER (WHERE value < 0.05) / count(*) AS below_005
FROM long GROUP BY driver"""

DRIVER_HISTOGRAM_SQL = f"""WITH {RANKING_CTE},
v AS (SELECT drought_norm AS x FROM ranking WHERE drought_norm IS NOT NULL),
r AS (SELECT CASE WHEN max(x) = min(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN max(x) = min(x) THEN min(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 60 AS w FROM r WHERE lo IS NOT NULL),
bins AS (SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * w AS bin_lo, lo + b * w AS bin_hi
         FROM w, range(1, 61) t(b))
SELECT b.bin, b.bin_lo, b.bin_hi,
  (SELECT count(*) FROM v WHERE (v.x >= b.bin_lo AND v.x < b.bin_hi) OR (b.bin = 60 AND v.x >= b.bin_lo)) AS sections
FROM bins b"""

PERCENTILE_RANK_SQL = f"""WITH {RANKING_CTE}
SELECT section_id, drought_norm,
  CASE WHEN drought_norm IS NOT NULL THEN
    ((SELECT count(*) FROM ranking r2 WHERE r2.drought_norm < r.drought_norm)
     + ((SELECT count(*) FROM ranking r3 WHERE r3.drought_norm = r.drought_norm) + 1) / 2.0)
    / (SELECT count(drought_norm) FROM ranking) END AS drought_pct
FROM ranking r"""

SCORING_FIXES_SQL = f"""WITH {RANKING_CTE},
pct AS (
  SELECT r.*, (rank() OVER (ORDER BY drought_norm) - 1 + (count(*) OVER (PARTITION BY drought_norm) + 1) / 2.0)
    / (SELECT count(drought_norm) FROM ranking) AS p
  FROM ranking r WHERE drought_norm IS NOT NULL
  UNION ALL SELECT r.*, NULL FROM ranking r WHERE drought_norm IS NULL
),
plain AS (SELECT section_id, row_number() OVER (ORDER BY score DESC, section_id) AS plain_rank FROM ranking WHERE score IS NOT NULL),
scored AS (
  SELECT 'plain' AS scoring, section_id, municipality, region, score FROM pct
  UNION ALL SELECT 'drought_ranked', section_id, municipality, region, 0.10 * generation_norm + 0.1325 * p
    + 0.2125 * non_potability_norm + 0.16 * demographic_fit_norm + 0.17 * income_norm + 0.225 * region_norm FROM pct
  UNION ALL SELECT 'no_region', section_id, municipality, region, (0.10 * generation_norm + 0.1325 * drought_norm
    + 0.2125 * non_potability_norm + 0.16 * demographic_fit_norm + 0.17 * income_norm) / 0.775 FROM pct
  UNION ALL SELECT 'both', section_id, municipality, region, (0.10 * generation_norm + 0.1325 * p
    + 0.2125 * non_potability_norm + 0.16 * demographic_fit_norm + 0.17 * income_norm) / 0.775 FROM pct
),
placed AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY scoring ORDER BY score DESC, section_id) AS INTEGER) AS rank FROM scored WHERE score IS NOT NULL
)
SELECT scoring, rank, section_id, municipality, region, score, CAST(plain_rank AS INTEGER) AS plain_rank
FROM placed LEFT JOIN plain USING (section_id) WHERE rank <= 50"""

REPRESENTATION_CTE = f"""{RANKING_CTE},
representation AS (
  SELECT g.region, g.region_norm, g.sections, coalesce(t.n, 0) AS in_top50
  FROM (SELECT region, max(region_norm) AS region_norm, count(*) AS sections FROM ranking
        WHERE region IS NOT NULL GROUP BY region) g
  LEFT JOIN (SELECT region, count(*) AS n FROM top WHERE region IS NOT NULL GROUP BY region) t USING (region)
)"""

REGIONAL_REPRESENTATION_SQL = f"WITH {REPRESENTATION_CTE} SELECT * FROM representation"

REGIONAL_HEAD_START_SQL = f"""WITH {REPRESENTATION_CTE}
SELECT region, region_norm, 0.225 * (1 - region_norm) AS head_start,
  (SELECT max(score) - min(score) FROM top) AS band FROM representation"""

TOP_CONCENTRATION_SQL = f"""WITH {RANKING_CTE}
SELECT region, municipality, count(*) AS sections, max(score) AS best FROM top GROUP BY region, municipality"""

JOIN_COVERAGE_SQL = f"""WITH {GRAINS_CTE},
n AS (
  SELECT count(*) AS sections,
    count(*) FILTER (WHERE EXISTS (SELECT 1 FROM municipalities m WHERE m.cpro = g.cpro AND m.cmun = g.cmun))
      AS municipal,
    count(*) FILTER (WHERE drought_score IS NOT NULL) AS drought,
    count(*) FILTER (WHERE codauto IN (SELECT codauto FROM regions)) AS region
  FROM grains g
)
SELECT 'municipal' AS "join", municipal AS matched, sections, municipal / sections AS share FROM n
UNION ALL SELECT 'drought', drought, sections, drought / sections FROM n
UNION ALL SELECT 'region', region, sections, region / sections FROM n"""

PENDING_NAMES_SQL = """
SELECT DISTINCT reservoir AS name FROM reservoir_levels
WHERE reservoir IS NOT NULL AND reservoir NOT IN (SELECT name FROM reservoir_geocodes)"""

RESOLVE_NAMES_CTE = f"""
pending AS ({PENDING_NAMES_SQL}),
tries AS (
  SELECT p.name, t.pos, t.term, t.term || ' ' || p.name || ', España' AS query
  FROM pending p, (VALUES (0, 'embalse'), (1, 'encoro'), (2, 'presa'), (3, 'embassament'), (4, 'urtegia'),
                          (5, 'pantano')) t(pos, term)
),
hits AS (
  SELECT name, arg_min(term, pos) AS term, arg_min(lat, pos) AS lat, arg_min(lon, pos) AS lon
  FROM tries JOIN gazetteer USING (query) GROUP BY name
),
resolved AS (SELECT p.name, h.term, h.lat, h.lon FROM pending p LEFT JOIN hits h USING (name))"""

RESOLVE_NAMES_SQL = f"WITH {RESOLVE_NAMES_CTE} SELECT * FROM resolved"

RESOLVE_TOWNS_SQL = """
SELECT n.name, g.lat, g.lon
FROM (SELECT DISTINCT municipality AS name FROM municipalities) n
LEFT JOIN gazetteer g ON g.query = n.name || ', España'"""

EXTEND_CACHE_SQL = f"""WITH {RESOLVE_NAMES_CTE}
SELECT name, lat, lon, false AS is_new FROM reservoir_geocodes
UNION ALL SELECT name, lat, lon, true FROM resolved"""

REFERENCE_SQL = {
    "regional_composite": REGIONAL_COMPOSITE_SQL,
    "minmax_scale": MINMAX_SCALE_SQL,
    "dedupe_first": DEDUPE_FIRST_SQL,
    "join_grains": JOIN_GRAINS_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "weighted_score": WEIGHTED_SCORE_SQL,
    "ranking_job": RANKING_JOB_SQL,
    "top_sections": TOP_SECTIONS_SQL,
    "top_sections_by_region": TOP_SECTIONS_BY_REGION_SQL,
    "ranking_summary": RANKING_SUMMARY_SQL,
    "driver_contribution": DRIVER_CONTRIBUTION_SQL,
    "driver_profile": DRIVER_PROFILE_SQL,
    "weight_tolerance": WEIGHT_TOLERANCE_SQL,
    "driver_variance_share": DRIVER_VARIANCE_SHARE_SQL,
    "scoring_fixes": SCORING_FIXES_SQL,
    "driver_histogram": DRIVER_HISTOGRAM_SQL,
    "percentile_rank": PERCENTILE_RANK_SQL,
    "regional_representation": REGIONAL_REPRESENTATION_SQL,
    "regional_head_start": REGIONAL_HEAD_START_SQL,
    "top_concentration": TOP_CONCENTRATION_SQL,
    "join_coverage": JOIN_COVERAGE_SQL,
    "pending_names": PENDING_NAMES_SQL,
    "resolve_names": RESOLVE_NAMES_SQL,
    "resolve_towns": RESOLVE_TOWNS_SQL,
    "extend_cache": EXTEND_CACHE_SQL,
    "geocode_job": EXTEND_CACHE_SQL,
}
