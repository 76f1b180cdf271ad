"""Reference SQL (DuckDB dialect) stating what the water-quality jobs return.

Complete queries over the input tables registered as views under their own
names; the tests compare each job with its query.
"""

from __future__ import annotations

from hydrorank.functions.constants import WATER_LIMITS


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


# The legal limits as an inline table (parameter, lo, hi).
LIMITS_CTE = "limits(parameter, lo, hi) AS (VALUES " + ", ".join(
    f"({_sql_text(name)}, {'NULL' if lo is None else repr(float(lo))}::DOUBLE, {float(hi)!r}::DOUBLE)"
    for name, lo, hi in WATER_LIMITS) + ")"

_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"
_DECIMAL = (
    f"CASE WHEN regexp_matches(replace({_TRIM.format(x='{x}')}, ',', '.'), '^[+-]?[0-9]+(\\.[0-9]*)?$') "
    f"THEN CAST(replace({_TRIM.format(x='{x}')}, ',', '.') AS DOUBLE) END"
)
_DATE_RE = "'^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4})( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$'"
_DATE = (f"CASE WHEN regexp_matches(sample_date, {_DATE_RE}) THEN CAST(try_strptime("
         "replace(regexp_extract(sample_date, '^[0-9]{1,2}[/-][0-9]{1,2}[/-][0-9]{4}'), '-', '/'), '%d/%m/%Y') AS DATE) END")

PARSED_CTE = f"""{LIMITS_CTE},
parsed AS (
  SELECT row_no,
    {_TRIM.format(x="regexp_replace(region, '[0-9]', '', 'g')")} AS region,
    province,
    upper({_TRIM.format(x='city')}) AS city,
    {_DATE} AS sample_date,
    laboratory, bulletin_class, parameter,
    {_DECIMAL.format(x='value')} AS value,
    unit
  FROM water_readings
)"""

CLEAN_CTE = f"""{PARSED_CTE},
clean AS (SELECT * FROM parsed WHERE parameter IN (SELECT parameter FROM limits))"""

READ_QUALITY_REGISTER_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

GRADE_READINGS_SQL = f"""
WITH {CLEAN_CTE}
SELECT c.row_no, c.city, c.sample_date, c.parameter, c.value,
  coalesce(c.value <= l.hi AND (l.lo IS NULL OR c.value >= l.lo), false) AS ok
FROM clean c JOIN limits l USING (parameter)
"""

SAMPLES_CTE = f"""{CLEAN_CTE},
keyed AS (SELECT * FROM clean WHERE city IS NOT NULL AND sample_date IS NOT NULL),
latest AS (
  SELECT city, sample_date, parameter, arg_max_null(value, row_no) AS value
  FROM keyed GROUP BY city, sample_date, parameter
),
graded AS (
  SELECT t.*, coalesce(t.value <= l.hi AND (l.lo IS NULL OR t.value >= l.lo), false) AS ok
  FROM latest t JOIN limits l USING (parameter)
),
heads AS (
  SELECT city, sample_date, arg_min(region, row_no) AS region, arg_min(province, row_no) AS province
  FROM keyed GROUP BY city, sample_date
),
samples AS (
  SELECT g.city, g.sample_date, h.region, h.province,
    max(CASE WHEN g.parameter = 'PH' THEN g.value END) AS ph,
    max(CASE WHEN g.parameter = 'Dureza Total (CaCO3)' THEN g.value END) AS hardness,
    CAST(count(*) FILTER (WHERE g.ok) AS BIGINT) AS n_ok,
    CAST(count(*) FILTER (WHERE NOT g.ok) AS BIGINT) AS n_fail
  FROM graded g JOIN heads h USING (city, sample_date)
  GROUP BY g.city, g.sample_date, h.region, h.province
),
summary AS (SELECT *, n_ok + n_fail > 0 AND n_fail = 0 AS potable FROM samples)"""

SUMMARIZE_SAMPLES_SQL = f"WITH {SAMPLES_CTE} SELECT * FROM summary"

MUNICIPAL_CTE = f"""{SAMPLES_CTE},
municipal AS (
  SELECT city, arg_min(region, sample_date) AS region, arg_min(province, sample_date) AS province,
    avg(ph) AS ph_mean, avg(hardness) AS hardness_mean,
    CAST(sum(n_ok) AS BIGINT) AS n_ok, CAST(sum(n_fail) AS BIGINT) AS n_fail,
    count(*) AS samples, count(*) FILTER (WHERE potable) AS potable_samples
  FROM summary GROUP BY city
)"""

MUNICIPAL_QUALITY_SQL = f"WITH {MUNICIPAL_CTE} SELECT * FROM municipal"

QUALITY_CTE = f"""{MUNICIPAL_CTE},
extremes AS (SELECT max(ph_mean) AS pmax, min(ph_mean) AS pmin FROM municipal),
penalties AS (
  SELECT m.*,
    CASE WHEN hardness_mean > 500 THEN 1 - exp(-(hardness_mean - 500) / 100.0)
         WHEN hardness_mean < 150 THEN (150 - hardness_mean) / 300.0 ELSE 0 END AS hard,
    CASE WHEN ph_mean < 6.5 THEN pow(6.5 - ph_mean, 2) WHEN ph_mean > 9.5 THEN pow(ph_mean - 9.5, 2) ELSE 0 END AS dev,
    coalesce(pow(greatest(e.pmax - 9.5, 6.5 - e.pmin), 2), 0) AS scale,
    CASE WHEN n_ok + n_fail > 0 THEN n_fail / (n_ok + n_fail) * ln(1 + n_ok + n_fail) ELSE 0 END AS fails
  FROM municipal m CROSS JOIN extremes e
),
quality AS (
  SELECT city, region, province, ph_mean, hardness_mean, n_ok, n_fail, samples, potable_samples,
    least(greatest(100 * (0.65 * hard + 0.20 * CASE WHEN scale > 0 THEN dev / scale ELSE 0 END + 0.15 * fails), 0), 100)
      AS non_potability
  FROM penalties
)"""

NON_POTABILITY_SCORE_SQL = (f"WITH {QUALITY_CTE} "
                            "SELECT city, hardness_mean, ph_mean, n_ok, n_fail, non_potability FROM quality")
QUALITY_JOB_SQL = f"WITH {QUALITY_CTE} SELECT * FROM quality"

PARAMETER_FAILURE_RATES_SQL = f"""
WITH {CLEAN_CTE},
graded AS (
  SELECT c.parameter, c.value, coalesce(c.value <= l.hi AND (l.lo IS NULL OR c.value >= l.lo), false) AS ok
  FROM clean c JOIN limits l USING (parameter)
)
SELECT parameter, count(*) AS readings, count(*) FILTER (WHERE NOT ok) AS failures,
  count(*) FILTER (WHERE value IS NULL) AS unreadable,
  count(*) FILTER (WHERE NOT ok) / count(*) AS fail_share
FROM graded GROUP BY parameter
"""

INGEST_CTE = f"""{PARSED_CTE},
ingest AS (
  SELECT row_no, region, province, city, sample_date, parameter, value, unit,
    parameter IN (SELECT parameter FROM limits) AS graded,
    city IS NULL OR city = '' AS bad_city, sample_date IS NULL AS bad_date, value IS NULL AS bad_value
  FROM parsed
)"""

QUALITY_REGISTER_INGEST_SQL = f"WITH {INGEST_CTE} SELECT * FROM ingest"

REGISTER_VALIDATION_REPORT_SQL = f"""
WITH {INGEST_CTE}
SELECT region, count(*) AS lines, count(*) FILTER (WHERE graded) AS graded,
  count(*) FILTER (WHERE bad_city) AS bad_city, count(*) FILTER (WHERE bad_date) AS bad_date,
  count(*) FILTER (WHERE bad_value) AS bad_value,
  count(*) FILTER (WHERE graded AND NOT bad_city AND NOT bad_date AND NOT bad_value) AS usable
FROM ingest GROUP BY region
"""

_TOWN_NAMES_CTE = """
towns AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cpro, cmun ORDER BY row_no) AS rn FROM municipalities)
  WHERE rn = 1
),
named AS (SELECT cpro, cmun, municipality, upper(regexp_replace(municipality, '^\\s+|\\s+$', '', 'g')) AS name FROM towns)"""

QUALITY_BY_MUNICIPALITY_KEY_SQL = f"""
WITH {QUALITY_CTE}, {_TOWN_NAMES_CTE},
counts AS (SELECT name, count(*) AS namesakes FROM named GROUP BY name)
SELECT n.cpro, n.cmun, n.municipality, c.namesakes,
  CASE WHEN c.namesakes > 1 THEN 'ambiguous' WHEN q.city IS NOT NULL THEN 'unique' ELSE 'none' END AS match,
  CASE WHEN c.namesakes = 1 THEN q.non_potability END AS non_potability,
  CASE WHEN c.namesakes = 1 THEN q.samples END AS samples
FROM named n JOIN counts c USING (name) LEFT JOIN quality q ON q.city = n.name
"""

UNMATCHED_REGISTER_CITIES_SQL = f"""
WITH {SAMPLES_CTE},
names AS (SELECT DISTINCT upper(regexp_replace(municipality, '^\\s+|\\s+$', '', 'g')) AS city FROM municipalities)
SELECT s.city, s.samples, l.lines
FROM (SELECT city, count(*) AS samples FROM summary GROUP BY city) s
LEFT JOIN (SELECT city, count(*) AS lines FROM clean WHERE city IS NOT NULL GROUP BY city) l USING (city)
WHERE s.city NOT IN (SELECT city FROM names)
"""

LIMIT_BREACH_EPISODES_SQL = f"""
WITH {SAMPLES_CTE},
verdicts AS (
  SELECT g.city, g.parameter, g.sample_date, g.ok,
    CASE WHEN g.value > l.hi THEN g.value - l.hi ELSE l.lo - g.value END AS excess
  FROM graded g JOIN limits l USING (parameter) WHERE g.value IS NOT NULL
),
failures AS (
  SELECT *, (SELECT min(p.sample_date) FROM verdicts p
             WHERE p.ok AND p.city = f.city AND p.parameter = f.parameter AND p.sample_date > f.sample_date) AS ended
  FROM verdicts f WHERE NOT f.ok
)
SELECT city, parameter, min(sample_date) AS first_date, max(sample_date) AS last_date, count(*) AS samples,
  max(excess) AS worst_excess, ended
FROM failures GROUP BY city, parameter, ended
"""

def _parts_cte(parts: str, cap: str) -> str:
    """Quality of parts of cities, from part_lines (city, the parts, sample_date, parameter, value, row_no)."""
    return f"""
part_latest AS (
  SELECT city, {parts}, sample_date, parameter, arg_max_null(value, row_no) AS value
  FROM part_lines GROUP BY city, {parts}, sample_date, parameter
),
part_samples AS (
  SELECT city, {parts}, sample_date, max(CASE WHEN parameter = 'PH' THEN value END) AS ph,
    max(CASE WHEN parameter = 'Dureza Total (CaCO3)' THEN value END) AS hardness,
    count(*) FILTER (WHERE coalesce(value <= hi AND (lo IS NULL OR value >= lo), false)) AS n_ok, count(*) AS n
  FROM part_latest JOIN limits USING (parameter) GROUP BY city, {parts}, sample_date
),
part_lines_count AS (SELECT city, {parts}, count(*) AS lines FROM part_lines GROUP BY city, {parts}),
part_quality AS (
  SELECT city, {parts}, count(*) AS samples, avg(ph) AS ph_mean, avg(hardness) AS hardness_mean,
    CAST(sum(n_ok) AS BIGINT) AS n_ok, CAST(sum(n - n_ok) AS BIGINT) AS n_fail
  FROM part_samples GROUP BY city, {parts}
),
part_scored AS (
  SELECT p.*, least(greatest(100 * (
      0.65 * CASE WHEN hardness_mean > 500 THEN 1 - exp(-(hardness_mean - 500) / 100.0) WHEN hardness_mean < 150 THEN (150 - hardness_mean) / 300.0 ELSE 0 END
      + 0.20 * CASE WHEN s.scale > 0 THEN least({cap}, CASE WHEN ph_mean < 6.5 THEN pow(6.5 - ph_mean, 2) WHEN ph_mean > 9.5 THEN pow(ph_mean - 9.5, 2) ELSE 0 END / s.scale) ELSE 0 END
      + 0.15 * n_fail / (n_ok + n_fail) * ln(1 + n_ok + n_fail)), 0), 100) AS non_potability
  FROM part_quality p CROSS JOIN (SELECT coalesce(pow(greatest(pmax - 9.5, 6.5 - pmin), 2), 0) AS scale FROM extremes) s
)"""


NAMESAKE_QUALITY_SPLIT_SQL = f"""WITH {QUALITY_CTE},
named AS (
  SELECT m.cpro, m.cmun, upper({_TRIM.format(x='m.municipality')}) AS city, upper({_TRIM.format(x='p.province')}) AS in_province
  FROM (SELECT cpro, cmun, arg_min(municipality, row_no) AS municipality FROM municipalities GROUP BY cpro, cmun) m LEFT JOIN provinces p USING (cpro)
),
part_lines AS (
  SELECT k.city, CASE WHEN n.towns = 1 THEN n.cpro END AS cpro, CASE WHEN n.towns = 1 THEN n.cmun END AS cmun, k.sample_date, k.parameter, k.value, k.row_no
  FROM keyed k LEFT JOIN (SELECT city, in_province, count(*) AS towns, min(cpro) AS cpro, min(cmun) AS cmun FROM named GROUP BY city, in_province) n
    ON n.city = k.city AND n.in_province = upper({_TRIM.format(x='k.province')})
  WHERE k.city IN (SELECT city FROM named GROUP BY city HAVING count(*) >= 2)
),{_parts_cte("cpro, cmun", "1e9")}
SELECT s.city, s.cpro, s.cmun, c.lines, s.samples, s.ph_mean, s.hardness_mean, s.n_ok, s.n_fail, s.non_potability
FROM part_scored s JOIN part_lines_count c ON s.city = c.city AND s.cpro IS NOT DISTINCT FROM c.cpro AND s.cmun IS NOT DISTINCT FROM c.cmun"""

QUALITY_BY_NETWORK_SQL = f"""WITH {QUALITY_CTE},
part_lines AS (SELECT k.city, w.network, k.sample_date, k.parameter, k.value, k.row_no FROM keyed k JOIN water_readings w USING (row_no)),
{_parts_cte("network", "1")}
SELECT s.city, s.network, s.samples, s.ph_mean, s.hardness_mean, s.n_ok, s.n_fail, s.non_potability, q.non_potability AS city_non_potability,
  count(*) OVER (PARTITION BY s.city) AS networks
FROM part_scored s JOIN quality q USING (city)"""

REFERENCE_SQL = {
    "limit_breach_episodes": LIMIT_BREACH_EPISODES_SQL,
    "read_quality_register": READ_QUALITY_REGISTER_SQL,
    "grade_readings": GRADE_READINGS_SQL,
    "summarize_samples": SUMMARIZE_SAMPLES_SQL,
    "municipal_quality": MUNICIPAL_QUALITY_SQL,
    "non_potability_score": NON_POTABILITY_SCORE_SQL,
    "quality_job": QUALITY_JOB_SQL,
    "parameter_failure_rates": PARAMETER_FAILURE_RATES_SQL,
    "quality_register_ingest": QUALITY_REGISTER_INGEST_SQL,
    "register_validation_report": REGISTER_VALIDATION_REPORT_SQL,
    "quality_by_municipality_key": QUALITY_BY_MUNICIPALITY_KEY_SQL,
    "unmatched_register_cities": UNMATCHED_REGISTER_CITIES_SQL,
    "namesake_quality_split": NAMESAKE_QUALITY_SPLIT_SQL,
    "quality_by_network": QUALITY_BY_NETWORK_SQL,
}
