"""SQL statements of what the queries return, for checking the Spark plans with another engine.

Written for DuckDB over views named after the input tables (baseline, observations, segments,
process_groups, holiday_lines), with default parameters. They state each result by a different
route than the Spark code: the adaptive harmonic mean, for example, as a band self-join grouped
by distance.
"""

from __future__ import annotations


# Holiday lines parsed whole: exactly three tab-separated fields, numeric ids or empty.
HOLIDAYS = """
holidays AS (
  SELECT CASE WHEN f[1] = '' THEN NULL ELSE TRY_CAST(f[1] AS INTEGER) END AS holiday_type_id,
         CASE WHEN f[2] = '' THEN NULL ELSE TRY_CAST(f[2] AS INTEGER) END AS holiday_region_id,
         f[3] AS holiday_date
  FROM (SELECT string_split(line, chr(9)) AS f FROM holiday_lines WHERE line IS NOT NULL)
  WHERE len(f) = 3
    AND (f[1] = '' OR (regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL))
    AND (f[2] = '' OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL))
),
hdays AS (
  SELECT DISTINCT holiday_region_id, TRY_CAST(trim(holiday_date) AS DATE) AS holiday_day
  FROM holidays
  WHERE holiday_type_id IS NOT NULL AND holiday_region_id IS NOT NULL
    AND regexp_full_match(trim(holiday_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_CAST(trim(holiday_date) AS DATE) IS NOT NULL
)"""

# Candidate segments: weekday dispersion and peaks.
CANDIDATES = """
dispersion AS (
  SELECT tilegroup, segment_id, CAST(bin % 96 AS INTEGER) AS slot, stddev_samp(speed_mph) AS sd_mph
  FROM baseline WHERE bin BETWEEN 96 AND 575
  GROUP BY tilegroup, segment_id, bin % 96
  HAVING stddev_samp(speed_mph) > 10.0
),
peaks AS (
  SELECT tilegroup, segment_id, max(speed_mph) / nullif(quantile_cont(speed_mph, 0.85), 0) AS max_ratio
  FROM baseline GROUP BY tilegroup, segment_id
  HAVING max(speed_mph) / nullif(quantile_cont(speed_mph, 0.85), 0) > 1.25
),
candidates AS (
  SELECT tilegroup, segment_id FROM dispersion UNION SELECT tilegroup, segment_id FROM peaks
)"""

# Target profile rows and candidate readings through to bin statistics.
TARGET = """
target AS (
  SELECT b.tilegroup, b.segment_id, b.bin, b.speed_mph AS baseline_mph, b.points, b.stddev, b.week_count,
         quantile_cont(b.speed_mph, 0.85) OVER (PARTITION BY b.tilegroup, b.segment_id) AS p85_mph
  FROM baseline b
  WHERE b.bin < 672
    AND EXISTS (SELECT 1 FROM candidates c WHERE c.tilegroup = b.tilegroup AND c.segment_id = b.segment_id)
)"""

ENRICHED = """
enriched AS (
  SELECT c.tilegroup, c.segment_id, s.process_group_id, g.time_zone, g.country_code, g.holiday_region_id
  FROM candidates c
  JOIN segments s ON s.segment_id = c.segment_id
  JOIN process_groups g ON g.process_group_id = s.process_group_id
)"""


def _located(locale_join: str) -> str:
    return f"""
located AS (
  SELECT o.tilegroup, o.segment_id, o.speed_kph, o.utc_minute, e.time_zone, e.country_code,
         e.holiday_region_id, o.speed_kph * 0.621371 AS speed_mph,
         timezone(e.time_zone, to_timestamp(o.utc_minute * 60)) AS local_ts
  FROM observations o JOIN {locale_join}
),
scored AS (
  SELECT *, quantile_cont(speed_mph, 0.85) OVER (PARTITION BY tilegroup, segment_id) AS p85 FROM located
),
cleaned AS (
  SELECT s.* FROM scored s
  WHERE s.local_ts IS NOT NULL
    AND s.speed_mph / nullif(s.p85, 0) <= 1.25
    AND NOT EXISTS (SELECT 1 FROM hdays h
                    WHERE h.holiday_region_id = s.holiday_region_id AND h.holiday_day = CAST(s.local_ts AS DATE))
),
binsums AS (
  SELECT tilegroup, segment_id, country_code, bin,
         sum(1.0 / (speed_mph + 0.1)) AS inv_speed_sum, CAST(count(*) AS BIGINT) AS n_obs
  FROM (SELECT *, CAST((isodow(local_ts) % 7) * 96 + hour(local_ts) * 4 + minute(local_ts) // 15 AS INTEGER) AS bin
        FROM cleaned)
  GROUP BY tilegroup, segment_id, country_code, bin
),
stats AS (
  SELECT tilegroup, segment_id, country_code,
         CAST(CASE WHEN bin // 96 = 0 THEN 7 ELSE bin // 96 END AS INTEGER) AS iso_weekday,
         CASE WHEN bin // 96 IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
         CAST(bin % 96 AS INTEGER) AS slot, bin, inv_speed_sum, n_obs
  FROM binsums
)"""


LOCATED = _located("enriched e ON e.tilegroup = o.tilegroup AND e.segment_id = o.segment_id")

# The adaptive harmonic mean as a band self-join: distances whose preceding count is below 24.
SMOOTHED = """
nb AS (
  SELECT a.tilegroup, a.segment_id, a.country_code, a.bin, abs(b.bin - a.bin) AS d,
         sum(b.n_obs) AS n, sum(b.inv_speed_sum) AS s
  FROM stats a JOIN stats b
    ON a.tilegroup = b.tilegroup AND a.segment_id = b.segment_id
   AND b.bin BETWEEN a.bin - 44 AND a.bin + 44 AND b.inv_speed_sum > 0
  GROUP BY a.tilegroup, a.segment_id, a.country_code, a.bin, abs(b.bin - a.bin)
),
nb_cum AS (
  SELECT *, coalesce(sum(n) OVER (PARTITION BY tilegroup, segment_id, country_code, bin ORDER BY d
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM nb
),
taken AS (
  SELECT tilegroup, segment_id, country_code, bin, sum(n) AS n, sum(s) AS s, max(d) AS d
  FROM nb_cum WHERE before < 24
  GROUP BY tilegroup, segment_id, country_code, bin
),
smoothed AS (
  SELECT f.*, t.n / t.s AS local_mph, CAST(CASE WHEN t.n >= 24 THEN t.d ELSE 44 END AS INTEGER) AS radius
  FROM stats f LEFT JOIN taken t
    ON t.tilegroup = f.tilegroup AND t.segment_id = f.segment_id
   AND t.country_code IS NOT DISTINCT FROM f.country_code AND t.bin = f.bin
)"""

_SEG_ORDER = "PARTITION BY tilegroup, segment_id ORDER BY rid"

CORRECTED = f"""
aligned AS (
  SELECT s.tilegroup, s.segment_id, s.bin, s.country_code, s.iso_weekday, s.day_type, s.slot,
         s.inv_speed_sum, s.n_obs, s.local_mph, t.baseline_mph, t.stddev, t.p85_mph,
         row_number() OVER (PARTITION BY s.tilegroup, s.segment_id
                            ORDER BY s.bin, s.country_code NULLS FIRST, t.baseline_mph NULLS FIRST,
                                     t.stddev NULLS FIRST) AS rid
  FROM smoothed s JOIN target t ON s.tilegroup = t.tilegroup AND s.segment_id = t.segment_id AND s.bin = t.bin
),
signals AS (
  SELECT *,
         max(stddev) OVER ({_SEG_ORDER} ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS stddev_max,
         avg(local_mph) OVER (PARTITION BY tilegroup, day_type, slot) AS pooled_mph,
         inv_speed_sum / nullif(n_obs, 0) AS mean_pace,
         baseline_mph / nullif(p85_mph, 0) AS peak_ratio
  FROM aligned
),
classified AS (
  SELECT *,
         CASE WHEN stddev_max > 20 AND n_obs < 36 THEN 3
              WHEN stddev_max > 10 AND n_obs < 24 THEN 2
              WHEN peak_ratio > 1.25 THEN 1 ELSE 0 END AS rule_flag,
         CASE WHEN stddev_max > 20 AND n_obs < 36 THEN pooled_mph
              WHEN stddev_max > 10 AND n_obs < 24 THEN local_mph
              WHEN peak_ratio > 1.25 THEN local_mph ELSE baseline_mph END AS replacement_mph
  FROM signals
),
blended AS (
  SELECT *,
         avg(replacement_mph) OVER ({_SEG_ORDER} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS blended_mph,
         max(rule_flag) OVER ({_SEG_ORDER} ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS near
  FROM classified
),
corrected AS (
  SELECT tilegroup, segment_id, country_code, bin, slot, stddev, stddev_max, iso_weekday, day_type,
         mean_pace, baseline_mph, n_obs, blended_mph,
         CASE WHEN near > 0 THEN blended_mph ELSE baseline_mph END AS corrected_mph,
         CASE WHEN rule_flag = 0 AND near > 0 THEN 4 ELSE rule_flag END AS flag
  FROM blended
)"""

COMPLETED = """
target_bins AS (
  SELECT tilegroup, segment_id, bin, min(baseline_mph) AS baseline_mph FROM target GROUP BY ALL
),
picked AS (
  SELECT tilegroup, segment_id, bin, corrected_mph, flag, n_obs,
         row_number() OVER (PARTITION BY tilegroup, segment_id, bin
                            ORDER BY country_code IS NOT NULL, country_code, flag, corrected_mph, n_obs) AS rn
  FROM corrected
),
completed AS (
  SELECT b.tilegroup, b.segment_id, b.bin, b.baseline_mph,
         CASE WHEN p.bin IS NULL THEN b.baseline_mph ELSE p.corrected_mph END AS corrected_mph,
         CAST(coalesce(p.flag, 0) AS INTEGER) AS flag, CAST(coalesce(p.n_obs, 0) AS BIGINT) AS n_obs
  FROM target_bins b LEFT JOIN picked p
    ON p.tilegroup = b.tilegroup AND p.segment_id = b.segment_id AND p.bin = b.bin AND p.rn = 1
),
overlaid AS (
  SELECT b.tilegroup, b.segment_id, b.bin, b.speed_mph, b.points, b.stddev, b.week_count,
         CASE WHEN c.bin IS NOT NULL THEN c.corrected_mph ELSE b.speed_mph END AS corrected_mph,
         CAST(CASE WHEN c.bin IS NOT NULL THEN c.flag ELSE 0 END AS INTEGER) AS flag
  FROM baseline b LEFT JOIN completed c
    ON c.tilegroup = b.tilegroup AND c.segment_id = b.segment_id AND c.bin = b.bin
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


STEP_ONE = (HOLIDAYS, CANDIDATES, TARGET, ENRICHED, LOCATED)
STEP_TWO = STEP_ONE + (SMOOTHED, CORRECTED)

WEEKDAY_DISPERSION = _with(CANDIDATES) + "SELECT tilegroup, segment_id, slot, sd_mph FROM dispersion"
PEAK_SEGMENTS = _with(CANDIDATES) + "SELECT tilegroup, segment_id, max_ratio FROM peaks"
CANDIDATE_SEGMENTS = _with(CANDIDATES) + "SELECT tilegroup, segment_id FROM candidates"
CANDIDATE_REASONS = _with(CANDIDATES) + """
SELECT c.tilegroup, c.segment_id,
       CASE WHEN d.n IS NOT NULL AND p.max_ratio IS NOT NULL THEN 'both'
            WHEN d.n IS NOT NULL THEN 'dispersion' ELSE 'peak' END AS reason,
       CAST(coalesce(d.n, 0) AS BIGINT) AS dispersion_slots, d.max_sd AS max_sd_mph,
       p.max_ratio AS max_ratio
FROM candidates c
LEFT JOIN (SELECT tilegroup, segment_id, count(*) AS n, max(sd_mph) AS max_sd FROM dispersion GROUP BY ALL) d
  ON d.tilegroup = c.tilegroup AND d.segment_id = c.segment_id
LEFT JOIN peaks p ON p.tilegroup = c.tilegroup AND p.segment_id = c.segment_id"""
CANDIDATE_COUNTS_BY_TILE = _with(CANDIDATES) + """
SELECT r.tilegroup, r.reason, CAST(count(DISTINCT r.segment_id) AS BIGINT) AS segments,
       CAST(max(p.n) AS BIGINT) AS profiled_segments
FROM (SELECT c.tilegroup, c.segment_id,
             CASE WHEN EXISTS (SELECT 1 FROM dispersion d WHERE d.tilegroup = c.tilegroup AND d.segment_id = c.segment_id)
                   AND EXISTS (SELECT 1 FROM peaks p WHERE p.tilegroup = c.tilegroup AND p.segment_id = c.segment_id) THEN 'both'
                  WHEN EXISTS (SELECT 1 FROM dispersion d WHERE d.tilegroup = c.tilegroup AND d.segment_id = c.segment_id)
                  THEN 'dispersion' ELSE 'peak' END AS reason
      FROM candidates c) r
JOIN (SELECT tilegroup, count(DISTINCT segment_id) AS n FROM baseline GROUP BY tilegroup) p ON p.tilegroup = r.tilegroup
GROUP BY r.tilegroup, r.reason"""
WEEKDAY_SLOTS = """
SELECT tilegroup, segment_id, bin, CAST(bin // 96 AS INTEGER) AS day, CAST(bin % 96 AS INTEGER) AS slot, speed_mph
FROM baseline WHERE bin BETWEEN 96 AND 575"""
REGULAR_WEEK = "SELECT tilegroup, segment_id, bin, speed_mph, points, stddev, week_count FROM baseline WHERE bin < 672"
SEGMENT_PERCENTILE = """
SELECT tilegroup, segment_id, bin, speed_mph,
       quantile_cont(speed_mph, 0.85) OVER (PARTITION BY tilegroup, segment_id) AS p85_mph
FROM baseline"""
CANDIDATE_PROFILES = _with(CANDIDATES) + """
SELECT b.tilegroup, b.segment_id, b.bin, b.speed_mph, b.points, b.stddev, b.week_count
FROM baseline b WHERE EXISTS (SELECT 1 FROM candidates c WHERE c.tilegroup = b.tilegroup AND c.segment_id = b.segment_id)"""
TARGET_ROWS = _with(CANDIDATES, TARGET) + """
SELECT tilegroup, segment_id, bin, baseline_mph, points, stddev, week_count, p85_mph FROM target"""
PARSED_HOLIDAYS = _with(HOLIDAYS) + "SELECT holiday_type_id, holiday_region_id, holiday_date FROM holidays"
PROCESS_GROUP_ROWS = """
SELECT process_group_id, name, utc_offset_hours, observes_dst, dst_region_id, holiday_region_id, country_code,
       time_zone, region FROM process_groups"""
SEGMENT_ROWS = """
SELECT segment_id, projected_travel_path, length_miles, avg_speed, std_dev, frc, process_group_id, speed_limit, region
FROM segments"""
BASELINE_ROWS = "SELECT tilegroup, segment_id, bin, speed_mph, points, stddev, week_count FROM baseline"
OBSERVATION_ROWS = "SELECT tilegroup, segment_id, speed_kph, utc_minute FROM observations"
MPH_READINGS = "SELECT tilegroup, segment_id, speed_kph * 0.621371 AS speed_mph, utc_minute FROM observations"
CANDIDATE_LOCALES = _with(CANDIDATES, ENRICHED) + """
SELECT tilegroup, segment_id, process_group_id, time_zone, country_code, holiday_region_id FROM enriched"""
LOCATED_READINGS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, speed_kph, utc_minute, time_zone, country_code, holiday_region_id FROM located"""
LOCAL_READINGS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, speed_kph, utc_minute, time_zone, local_ts, CAST(local_ts AS DATE) AS local_date
FROM located"""
BINNED_READINGS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, speed_kph, local_ts, CAST(isodow(local_ts) AS INTEGER) AS iso_weekday,
       CASE WHEN isodow(local_ts) IN (6, 7) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(hour(local_ts) * 4 + minute(local_ts) // 15 AS INTEGER) AS slot,
       CAST((isodow(local_ts) % 7) * 96 + hour(local_ts) * 4 + minute(local_ts) // 15 AS INTEGER) AS bin
FROM located WHERE local_ts IS NOT NULL"""
NON_HOLIDAY_READINGS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, speed_kph, utc_minute, time_zone, local_ts, CAST(local_ts AS DATE) AS local_date
FROM located l
WHERE NOT EXISTS (SELECT 1 FROM hdays h
                  WHERE h.holiday_region_id = l.holiday_region_id AND h.holiday_day = CAST(l.local_ts AS DATE))"""
HOLIDAY_EXCLUSIONS = _with(*STEP_ONE) + """
SELECT holiday_region_id, CAST(local_ts AS DATE) AS local_date, CAST(count(*) AS BIGINT) AS readings,
       CAST(count(DISTINCT CAST(tilegroup AS VARCHAR) || ':' || CAST(segment_id AS VARCHAR)) AS BIGINT) AS segments
FROM located l
WHERE EXISTS (SELECT 1 FROM hdays h
              WHERE h.holiday_region_id = l.holiday_region_id AND h.holiday_day = CAST(l.local_ts AS DATE))
GROUP BY 1, 2"""
TRIMMED_READINGS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, speed_mph, utc_minute, p85 AS p85_mph
FROM scored WHERE speed_mph / nullif(p85, 0) <= 1.25"""
TRIM_COUNTS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, CAST(count(*) AS BIGINT) AS readings, max(p85) AS p85_mph,
       CAST(sum(CASE WHEN speed_mph IS NOT NULL AND coalesce(p85, 0) <> 0 AND speed_mph / p85 > 1.25
                     THEN 1 ELSE 0 END) AS BIGINT) AS trimmed,
       CAST(sum(CASE WHEN speed_mph IS NULL OR coalesce(p85, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS unusable,
       CAST(count(*) - sum(CASE WHEN speed_mph IS NOT NULL AND coalesce(p85, 0) <> 0 AND speed_mph / p85 > 1.25
                                THEN 1 ELSE 0 END)
                     - sum(CASE WHEN speed_mph IS NULL OR coalesce(p85, 0) = 0 THEN 1 ELSE 0 END) AS BIGINT) AS kept
FROM scored GROUP BY tilegroup, segment_id"""
UNCLEANED_BIN_SUMS = _with(*STEP_ONE) + """
SELECT tilegroup, segment_id, country_code,
       CAST(CASE WHEN bin // 96 = 0 THEN 7 ELSE bin // 96 END AS INTEGER) AS iso_weekday,
       CASE WHEN bin // 96 IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
       CAST(bin % 96 AS INTEGER) AS slot, bin, inv_speed_sum, n_obs
FROM (SELECT tilegroup, segment_id, country_code, bin, sum(1.0 / (speed_mph + 0.1)) AS inv_speed_sum,
             CAST(count(*) AS BIGINT) AS n_obs
      FROM (SELECT *, CAST((isodow(local_ts) % 7) * 96 + hour(local_ts) * 4 + minute(local_ts) // 15 AS INTEGER) AS bin
            FROM located WHERE local_ts IS NOT NULL AND speed_kph IS NOT NULL)
      GROUP BY ALL)"""
_STATS_OUT = """
SELECT tilegroup, segment_id, country_code, iso_weekday, day_type, slot, bin,
       inv_speed_sum, n_obs FROM stats"""
BIN_STATISTICS = _with(*STEP_ONE) + _STATS_OUT
ALL_SEGMENT_BIN_STATISTICS = _with(
    HOLIDAYS,
    """
all_locales AS (
  SELECT s.segment_id, g.time_zone, g.country_code, g.holiday_region_id
  FROM segments s JOIN process_groups g ON g.process_group_id = s.process_group_id
)""",
    _located("all_locales e ON e.segment_id = o.segment_id"),
) + _STATS_OUT
# Every reading placed in the week by each clock: the zones of its segment and all fixed offsets.
ZONE_MATCHES = """
WITH r AS (
  SELECT DISTINCT tilegroup, segment_id, utc_minute, speed_kph * 0.621371 AS mph FROM observations
  WHERE utc_minute IS NOT NULL AND speed_kph > 0
),
p AS (SELECT tilegroup, segment_id, bin, min(speed_mph) AS speed_mph FROM baseline GROUP BY ALL),
week AS (SELECT * FROM p WHERE bin BETWEEN 0 AND 671 AND speed_mph IS NOT NULL),
zones AS (
  SELECT DISTINCT s.segment_id, g.time_zone FROM segments s JOIN process_groups g USING (process_group_id)
  WHERE g.time_zone IS NOT NULL
),
local AS (SELECT r.*, time_zone, timezone(time_zone, to_timestamp(utc_minute * 60)) AS ts FROM r LEFT JOIN zones USING (segment_id)),
by_zone AS (
  SELECT l.tilegroup, l.segment_id, time_zone, count(*) AS readings, sqrt(avg((mph - speed_mph) ** 2)) AS zone_misfit
  FROM local l LEFT JOIN week w ON w.tilegroup = l.tilegroup AND w.segment_id = l.segment_id
    AND w.bin = (isodow(ts) % 7) * 96 + hour(ts) * 4 + minute(ts) // 15
  GROUP BY ALL
),
by_offset AS (
  SELECT r.tilegroup, r.segment_id, o, sqrt(avg((mph - speed_mph) ** 2)) AS misfit
  FROM r CROSS JOIN range(-720, 841, 15) f(o)
  JOIN week w ON w.tilegroup = r.tilegroup AND w.segment_id = r.segment_id
    AND w.bin = (utc_minute + 4 * 1440 + o) % 10080 // 15
  GROUP BY ALL
),
least AS (SELECT tilegroup, segment_id, min(misfit) AS misfit FROM by_offset GROUP BY ALL),
best AS (
  SELECT b.tilegroup, b.segment_id, min(o) AS o, arg_min(b.misfit, o) AS misfit
  FROM by_offset b JOIN least l ON l.tilegroup = b.tilegroup AND l.segment_id = b.segment_id AND b.misfit <= l.misfit * (1 + 1e-9)
  WHERE (b.tilegroup, b.segment_id) IN (
    SELECT (tilegroup, segment_id) FROM week GROUP BY tilegroup, segment_id HAVING count(DISTINCT speed_mph) > 1)
  GROUP BY ALL
)
SELECT z.tilegroup, z.segment_id, time_zone, readings, zone_misfit, CAST(o AS INTEGER) AS best_offset_minutes, misfit AS best_misfit
FROM by_zone z LEFT JOIN best b ON b.tilegroup = z.tilegroup AND b.segment_id = z.segment_id
WHERE (z.tilegroup, z.segment_id) IN (SELECT (tilegroup, segment_id) FROM p)"""
# Clean readings of every segment: positive, complete, counted once, located, not on holidays, trimmed.
CLEAN = """
c_located AS (
  SELECT o.tilegroup, o.segment_id, o.utc_minute, o.speed_kph * 0.621371 AS speed_mph, g.holiday_region_id,
         timezone(g.time_zone, to_timestamp(o.utc_minute * 60)) AS local_ts
  FROM (SELECT DISTINCT tilegroup, segment_id, speed_kph, utc_minute FROM observations
        WHERE speed_kph > 0 AND utc_minute IS NOT NULL) o
  JOIN segments s ON s.segment_id = o.segment_id
  JOIN process_groups g ON g.process_group_id = s.process_group_id
),
c_scored AS (
  SELECT *, quantile_cont(speed_mph, 0.85) OVER (PARTITION BY tilegroup, segment_id) AS p85 FROM c_located
),
clean AS (
  SELECT tilegroup, segment_id, utc_minute, speed_mph, local_ts, CAST(local_ts AS DATE) AS local_date,
         CAST((isodow(local_ts) % 7) * 96 + hour(local_ts) * 4 + minute(local_ts) // 15 AS INTEGER) AS bin
  FROM c_scored s
  WHERE local_ts IS NOT NULL AND speed_mph / p85 <= 1.25
    AND NOT EXISTS (SELECT 1 FROM hdays h
                    WHERE h.holiday_region_id = s.holiday_region_id AND h.holiday_day = CAST(s.local_ts AS DATE))
)"""

# Every bin with its own readings, then the first radius whose window holds 24 of them.
WEEKLY = """
own AS (
  SELECT tilegroup, segment_id, bin, count(*) AS n, sum(1 / (speed_mph + 0.1)) AS s, stddev_samp(speed_mph) AS stddev,
         count(DISTINCT date_trunc('week', local_date + 1)) AS weeks
  FROM clean GROUP BY ALL
),
grid AS (
  SELECT tilegroup, segment_id, CAST(b AS INTEGER) AS bin FROM (SELECT DISTINCT tilegroup, segment_id FROM own), range(672) r(b)
),
by_distance AS (
  SELECT g.tilegroup, g.segment_id, g.bin, abs(o.bin - g.bin) AS d, sum(o.n) AS n, sum(o.s) AS s
  FROM grid g JOIN own o ON o.tilegroup = g.tilegroup AND o.segment_id = g.segment_id AND o.bin BETWEEN g.bin - 44 AND g.bin + 44
  GROUP BY ALL
),
within AS (
  SELECT *, sum(n) OVER (PARTITION BY tilegroup, segment_id, bin ORDER BY d) - n AS nearer FROM by_distance
),
weekly AS (
  SELECT g.tilegroup, g.segment_id, g.bin, w.speed_mph, CAST(coalesce(o.n, 0) AS INTEGER) AS points, o.stddev,
         CAST(coalesce(o.weeks, 0) AS INTEGER) AS week_count
  FROM grid g
  LEFT JOIN (SELECT tilegroup, segment_id, bin, sum(n) / sum(s) AS speed_mph FROM within WHERE nearer < 24 GROUP BY ALL) w
    USING (tilegroup, segment_id, bin)
  LEFT JOIN own o USING (tilegroup, segment_id, bin)
)"""
COMPARED = """
profile AS (SELECT tilegroup, segment_id, bin, min(speed_mph) AS speed_mph FROM baseline GROUP BY ALL),
gaps AS (
  SELECT c.tilegroup, c.segment_id, c.speed_mph - p.speed_mph AS gap
  FROM clean c JOIN profile p USING (tilegroup, segment_id, bin) WHERE p.speed_mph IS NOT NULL
),
compared AS (
  SELECT tilegroup, segment_id, count(*) AS readings, quantile_cont(gap, 0.5) AS median_gap,
         count(*) >= 24 AND abs(quantile_cont(gap, 0.5)) > 10 AS outdated,
         (tilegroup, segment_id) IN (SELECT (tilegroup, segment_id) FROM candidates) AS candidate
  FROM gaps GROUP BY tilegroup, segment_id
)"""
WEEKLY_PROFILES = _with(HOLIDAYS, CLEAN, WEEKLY) + "SELECT * FROM weekly"
PROFILES_AGAINST_READINGS = _with(HOLIDAYS, CANDIDATES, CLEAN, COMPARED) + "SELECT * FROM compared"
SMOOTHED_BINS = _with(*STEP_ONE, SMOOTHED) + """
SELECT tilegroup, segment_id, country_code, iso_weekday, day_type, slot, bin, inv_speed_sum,
       n_obs, local_mph, radius FROM smoothed"""
_ALIGNED_ONLY = """
aligned AS (
  SELECT s.tilegroup, s.segment_id, s.bin, s.country_code, s.iso_weekday, s.day_type, s.slot,
         s.inv_speed_sum, s.n_obs, s.local_mph, t.baseline_mph, t.stddev, t.p85_mph
  FROM smoothed s JOIN target t ON s.tilegroup = t.tilegroup AND s.segment_id = t.segment_id AND s.bin = t.bin
)"""
ALIGNED_BINS = _with(*STEP_ONE, SMOOTHED, _ALIGNED_ONLY) + """
SELECT tilegroup, segment_id, bin, country_code, iso_weekday, day_type, slot, inv_speed_sum,
       n_obs, local_mph, baseline_mph, stddev, p85_mph FROM aligned"""
ROLLING_MAX_STDDEV = _with(*STEP_TWO) + "SELECT tilegroup, segment_id, bin, stddev, stddev_max FROM signals"
POOLED_BY_TILE = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, bin, day_type, slot, local_mph, pooled_mph
FROM signals"""
POOLED_BY_SEGMENT = _with(*STEP_ONE, SMOOTHED, _ALIGNED_ONLY) + """
SELECT tilegroup, segment_id, bin, day_type, slot, local_mph,
       avg(local_mph) OVER (PARTITION BY tilegroup, segment_id, day_type, slot) AS pooled_mph
FROM aligned"""
BIN_RATIOS = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, bin, mean_pace, peak_ratio FROM signals"""
RULE_FLAGS = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, bin, rule_flag, replacement_mph FROM classified"""
BLENDED_REPLACEMENTS = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, bin, rule_flag, replacement_mph,
       blended_mph FROM blended"""
DILATED_FLAGS = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, bin, rule_flag, CASE WHEN rule_flag = 0 AND near > 0 THEN 4 ELSE rule_flag END AS flag
FROM blended"""
CORRECTIONS = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, country_code, bin, slot, stddev, stddev_max, iso_weekday, day_type,
       mean_pace, baseline_mph, n_obs, blended_mph,
       corrected_mph, flag
FROM corrected"""
COMPLETE_PROFILES = _with(*STEP_TWO, COMPLETED) + """
SELECT tilegroup, segment_id, bin, baseline_mph, corrected_mph, flag, n_obs FROM completed"""
OVERLAID_PROFILES = _with(*STEP_TWO, COMPLETED) + """
SELECT tilegroup, segment_id, bin, speed_mph, points, stddev, week_count, corrected_mph, flag
FROM overlaid"""
DELIVERY_PROFILES = _with(*STEP_TWO, COMPLETED) + """
SELECT tilegroup, segment_id, bin, CAST(round(corrected_mph) AS INTEGER) AS speed_mph, points, stddev, week_count
FROM overlaid"""
FLAG_COUNTS = _with(*STEP_TWO) + """
SELECT tilegroup, flag, CAST(count(*) AS BIGINT) AS bins, CAST(count(DISTINCT segment_id) AS BIGINT) AS segments
FROM corrected GROUP BY tilegroup, flag"""
CORRECTION_IMPACT = _with(*STEP_TWO) + """
SELECT tilegroup, segment_id, CAST(count(*) AS BIGINT) AS bins,
       CAST(sum(CASE WHEN flag > 0 THEN 1 ELSE 0 END) AS BIGINT) AS changed_bins,
       max(chg) AS max_abs_change, avg(chg) AS mean_abs_change,
       CAST(min(CASE WHEN chg = maxchg THEN bin END) AS INTEGER) AS worst_bin
FROM (SELECT *, abs(corrected_mph - baseline_mph) AS chg,
             max(abs(corrected_mph - baseline_mph)) OVER (PARTITION BY tilegroup, segment_id) AS maxchg
      FROM corrected)
GROUP BY tilegroup, segment_id"""
CORRECTION_IMPACT_BY_SLOT = _with(*STEP_TWO) + """
SELECT tilegroup, day_type, slot, CAST(count(*) AS BIGINT) AS bins,
       CAST(sum(CASE WHEN flag > 0 THEN 1 ELSE 0 END) AS BIGINT) AS changed_bins,
       avg(abs(corrected_mph - baseline_mph)) AS mean_abs_change,
       max(abs(corrected_mph - baseline_mph)) AS max_abs_change
FROM corrected GROUP BY tilegroup, day_type, slot"""
UNCORRECTABLE = _with(*STEP_TWO) + """
SELECT c.tilegroup, c.segment_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM segments s WHERE s.segment_id = c.segment_id) THEN 'no_segment'
            WHEN NOT EXISTS (SELECT 1 FROM segments s JOIN process_groups g ON g.process_group_id = s.process_group_id
                             WHERE s.segment_id = c.segment_id) THEN 'no_group'
            ELSE 'no_readings' END AS reason
FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM corrected r WHERE r.tilegroup = c.tilegroup AND r.segment_id = c.segment_id)"""
STAGE_REPORT = _with(*STEP_ONE) + """
SELECT 'bin_stats' AS output, tilegroup, CAST(count(*) AS BIGINT) AS rows, CAST(1 AS BIGINT) AS files
FROM stats GROUP BY tilegroup
UNION ALL
SELECT 'target', tilegroup, CAST(count(*) AS BIGINT), CAST(1 AS BIGINT) FROM target GROUP BY tilegroup"""
BASELINE_QUARANTINE = """
WITH g AS (
  SELECT tilegroup, segment_id, bin, speed_mph, points, stddev, week_count, count(*) AS n
  FROM baseline GROUP BY ALL
), v AS (
  SELECT *, count(*) OVER (PARTITION BY tilegroup, segment_id, bin) AS variants FROM g
), r AS (
  SELECT *,
         CASE WHEN bin < 0 OR bin > 671 THEN 'bin_out_of_range' WHEN speed_mph IS NULL THEN 'null_speed'
              WHEN variants > 1 THEN 'conflicting_bin' WHEN n > 1 THEN 'repeated' END AS reason,
         CASE WHEN bin < 0 OR bin > 671 OR speed_mph IS NULL OR variants > 1 THEN n ELSE n - 1 END AS k
  FROM v
)
SELECT tilegroup, segment_id, bin, speed_mph, points, stddev, week_count, reason
FROM r, generate_series(1, r.k) AS t(i) WHERE reason IS NOT NULL AND k > 0"""
OBSERVATION_QUARANTINE = """
WITH g AS (
  SELECT tilegroup, segment_id, speed_kph, utc_minute, count(*) AS n FROM observations GROUP BY ALL
), r AS (
  SELECT g.*, EXISTS (SELECT 1 FROM segments s WHERE s.segment_id = g.segment_id) AS known FROM g
), parts AS (
  SELECT tilegroup, segment_id, speed_kph, utc_minute, 'null_minute' AS reason, n AS c FROM r WHERE utc_minute IS NULL
  UNION ALL SELECT tilegroup, segment_id, speed_kph, utc_minute, 'null_speed', n FROM r
    WHERE utc_minute IS NOT NULL AND speed_kph IS NULL
  UNION ALL SELECT tilegroup, segment_id, speed_kph, utc_minute, 'negative_speed', n FROM r
    WHERE utc_minute IS NOT NULL AND speed_kph < 0
  UNION ALL SELECT tilegroup, segment_id, speed_kph, utc_minute, 'repeated', n - 1 FROM r
    WHERE utc_minute IS NOT NULL AND speed_kph >= 0 AND n > 1
  UNION ALL SELECT tilegroup, segment_id, speed_kph, utc_minute, 'unknown_segment', 1 FROM r
    WHERE utc_minute IS NOT NULL AND speed_kph >= 0 AND NOT known
)
SELECT tilegroup, segment_id, speed_kph, utc_minute, reason FROM parts, generate_series(1, parts.c) AS t(i) WHERE c > 0"""
PROFILE_COVERAGE = """
WITH g AS (
  SELECT tilegroup, segment_id, bin, speed_mph, points, stddev, week_count, count(*) AS n FROM baseline GROUP BY ALL
)
SELECT tilegroup, segment_id, CAST(sum(n) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN bin BETWEEN 0 AND 671 THEN bin END) AS BIGINT) AS week_bins,
       CAST(672 - count(DISTINCT CASE WHEN bin BETWEEN 0 AND 671 THEN bin END) AS BIGINT) AS missing_bins,
       CAST(count(DISTINCT CASE WHEN bin < 0 OR bin > 671 THEN bin END) AS BIGINT) AS extra_bins,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN speed_mph IS NULL THEN n ELSE 0 END) AS BIGINT) AS null_speed_rows,
       coalesce(bool_and(CASE WHEN speed_mph IS NOT NULL THEN speed_mph = 0 END), true) AS zero_profile
FROM g GROUP BY tilegroup, segment_id"""
OBSERVATION_QUALITY = """
WITH g AS (
  SELECT tilegroup, segment_id, speed_kph, utc_minute, count(*) AS n FROM observations GROUP BY ALL
), per AS (
  SELECT tilegroup, segment_id, sum(n) AS readings,
         sum(CASE WHEN speed_kph IS NULL THEN n ELSE 0 END) AS null_speed,
         sum(CASE WHEN utc_minute IS NULL THEN n ELSE 0 END) AS null_minute,
         sum(CASE WHEN speed_kph <= 0 THEN n ELSE 0 END) AS nonpositive_speed,
         sum(n) - count(*) AS repeated, min(utc_minute) AS first_minute, max(utc_minute) AS last_minute
  FROM g GROUP BY tilegroup, segment_id
)
SELECT tilegroup, segment_id, CAST(readings AS BIGINT) AS readings, CAST(null_speed AS BIGINT) AS null_speed,
       CAST(null_minute AS BIGINT) AS null_minute, CAST(nonpositive_speed AS BIGINT) AS nonpositive_speed,
       CAST(repeated AS BIGINT) AS repeated, first_minute, last_minute,
       EXISTS (SELECT 1 FROM baseline b WHERE b.tilegroup = per.tilegroup AND b.segment_id = per.segment_id) AS in_baseline,
       EXISTS (SELECT 1 FROM segments s WHERE s.segment_id = per.segment_id) AS in_segments
FROM per"""
LOOKUP_PROBLEMS = """
SELECT 'process_groups' AS table_name, CAST(process_group_id AS BIGINT) AS key_value, 'repeated_key' AS problem,
       CAST(count(*) AS BIGINT) AS rows
FROM process_groups GROUP BY process_group_id HAVING count(*) > 1
UNION ALL
SELECT 'segments', segment_id, 'repeated_key', CAST(count(*) AS BIGINT) FROM segments GROUP BY segment_id HAVING count(*) > 1
UNION ALL
SELECT 'segments', segment_id, 'unknown_group', CAST(count(*) AS BIGINT) FROM segments s
WHERE s.process_group_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM process_groups g WHERE g.process_group_id = s.process_group_id)
GROUP BY segment_id
UNION ALL
SELECT 'process_groups', process_group_id, 'missing_zone', CAST(count(*) AS BIGINT) FROM process_groups
WHERE time_zone IS NULL GROUP BY process_group_id
UNION ALL
SELECT 'process_groups', process_group_id, 'missing_holiday_region', CAST(count(*) AS BIGINT) FROM process_groups
WHERE holiday_region_id IS NULL GROUP BY process_group_id"""
THRESHOLD_SWEEP = """
WITH slots AS (
  SELECT tilegroup, segment_id, stddev_samp(speed_mph) AS sd FROM baseline WHERE bin BETWEEN 96 AND 575
  GROUP BY tilegroup, segment_id, bin % 96
), disp AS (
  SELECT tilegroup, segment_id, max(sd) AS max_sd FROM slots GROUP BY ALL
), pk AS (
  SELECT tilegroup, segment_id, max(speed_mph) / nullif(quantile_cont(speed_mph, 0.85), 0) AS r
  FROM baseline GROUP BY ALL
), seg AS (
  SELECT d.max_sd, p.r FROM disp d FULL OUTER JOIN pk p ON p.tilegroup = d.tilegroup AND p.segment_id = d.segment_id
), grid AS (
  SELECT CAST(s AS DOUBLE) AS max_sd, CAST(r AS DOUBLE) AS max_ratio
  FROM (VALUES (5.0), (7.5), (10.0), (12.5), (15.0)) a(s), (VALUES (1.15), (1.20), (1.25), (1.30), (1.40)) b(r)
)
SELECT g.max_sd, g.max_ratio,
       CAST(count(*) FILTER (WHERE seg.max_sd > g.max_sd) AS BIGINT) AS dispersion_segments,
       CAST(count(*) FILTER (WHERE seg.r > g.max_ratio) AS BIGINT) AS peak_segments,
       CAST(count(*) FILTER (WHERE seg.max_sd > g.max_sd OR seg.r > g.max_ratio) AS BIGINT) AS candidates
FROM grid g, seg GROUP BY g.max_sd, g.max_ratio"""


FULL_WEEKS = _with(*STEP_TWO, COMPLETED, CLEAN, WEEKLY, COMPARED) + """
SELECT g.tilegroup, g.segment_id, g.bin,
       CAST(round(CASE source WHEN 'readings' THEN w_mph WHEN 'corrected' THEN c_mph ELSE p_mph END) AS INTEGER) AS speed_mph,
       CASE source WHEN 'readings' THEN w_points ELSE p_points END AS points,
       CASE source WHEN 'readings' THEN w_stddev ELSE p_stddev END AS stddev,
       CASE source WHEN 'readings' THEN w_weeks ELSE p_weeks END AS week_count, source
FROM (
  SELECT k.tilegroup, k.segment_id, CAST(r.b AS INTEGER) AS bin,
         w.speed_mph AS w_mph, w.points AS w_points, w.stddev AS w_stddev, w.week_count AS w_weeks,
         p.speed_mph AS p_mph, p.points AS p_points, p.stddev AS p_stddev, p.week_count AS p_weeks, c.corrected_mph AS c_mph,
         CASE WHEN coalesce(m.outdated, false) AND w.speed_mph IS NOT NULL THEN 'readings'
              WHEN c.corrected_mph IS NOT NULL THEN 'corrected'
              WHEN p.speed_mph IS NOT NULL THEN 'profile'
              WHEN w.speed_mph IS NOT NULL THEN 'readings' ELSE 'none' END AS source
  FROM (SELECT DISTINCT tilegroup, segment_id FROM baseline) k CROSS JOIN range(672) r(b)
  LEFT JOIN weekly w ON w.tilegroup = k.tilegroup AND w.segment_id = k.segment_id AND w.bin = r.b
  LEFT JOIN (SELECT DISTINCT * FROM baseline) p ON p.tilegroup = k.tilegroup AND p.segment_id = k.segment_id AND p.bin = r.b
  LEFT JOIN (SELECT * FROM completed WHERE flag > 0) c
    ON c.tilegroup = k.tilegroup AND c.segment_id = k.segment_id AND c.bin = r.b
  LEFT JOIN compared m ON m.tilegroup = k.tilegroup AND m.segment_id = k.segment_id
) g"""


# Each side sees its own readings only, under the name of the whole table.
BACKTEST = f"""
SELECT p.tilegroup, p.flag, count(*) AS readings, avg(abs(h.speed_mph - p.baseline_mph)) AS baseline_mae,
       avg(abs(h.speed_mph - p.corrected_mph)) AS corrected_mae
FROM ({_with("observations AS (SELECT * FROM observations WHERE utc_minute >= 28843200)", *STEP_ONE)}
      SELECT tilegroup, segment_id, speed_mph,
             CAST((isodow(local_ts) % 7) * 96 + hour(local_ts) * 4 + minute(local_ts) // 15 AS INTEGER) AS bin
      FROM cleaned) h
JOIN ({_with("observations AS (SELECT * FROM observations WHERE utc_minute < 28843200)", *STEP_TWO, COMPLETED)}
      SELECT * FROM completed WHERE baseline_mph IS NOT NULL AND corrected_mph IS NOT NULL) p
  ON p.tilegroup = h.tilegroup AND p.segment_id = h.segment_id AND p.bin = h.bin
GROUP BY p.tilegroup, p.flag"""


SLOWDOWNS = _with(HOLIDAYS, CLEAN, WEEKLY, """
minutes AS (
  SELECT c.tilegroup, c.segment_id, c.utc_minute, avg(c.speed_mph / w.speed_mph) AS ratio, count(*) AS n
  FROM clean c JOIN weekly w USING (tilegroup, segment_id, bin) GROUP BY ALL
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY tilegroup, segment_id ORDER BY utc_minute) AS i FROM minutes),
slow AS (
  SELECT *, coalesce(i - lag(i) OVER w > 1 OR utc_minute - lag(utc_minute) OVER w > 30, true) AS starts
  FROM numbered WHERE ratio < 0.8 WINDOW w AS (PARTITION BY tilegroup, segment_id ORDER BY utc_minute)
),
runs AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY tilegroup, segment_id ORDER BY utc_minute) AS run FROM slow)""") + """
SELECT tilegroup, segment_id, min(utc_minute) AS first_minute, max(utc_minute) AS last_minute, CAST(sum(n) AS BIGINT) AS readings,
       avg(ratio) AS mean_ratio, min(ratio) AS min_ratio
FROM runs GROUP BY tilegroup, segment_id, run
HAVING count(*) >= 3 AND max(utc_minute) - min(utc_minute) >= 15"""
LEVEL_SHIFTS = _with(HOLIDAYS, CLEAN, """
days AS (
  SELECT tilegroup, segment_id, local_date, avg(speed_mph - usual) AS v, count(*) AS n
  FROM (SELECT *, avg(speed_mph) OVER (PARTITION BY tilegroup, segment_id, isodow(local_ts) > 5, hour(local_ts)) AS usual FROM clean)
  GROUP BY ALL
),
splits AS (
  SELECT s.tilegroup, s.segment_id, s.local_date, sum(d.n) AS readings,
         avg(d.v) FILTER (WHERE d.local_date >= s.local_date) - avg(d.v) FILTER (WHERE d.local_date < s.local_date) AS shift,
         var_pop(d.v) FILTER (WHERE d.local_date >= s.local_date) * count(*) FILTER (WHERE d.local_date >= s.local_date)
         + var_pop(d.v) FILTER (WHERE d.local_date < s.local_date) * count(*) FILTER (WHERE d.local_date < s.local_date) AS squares
  FROM days s JOIN days d USING (tilegroup, segment_id) GROUP BY ALL
  HAVING count(*) FILTER (WHERE d.local_date >= s.local_date) >= 7 AND count(*) FILTER (WHERE d.local_date < s.local_date) >= 7
     AND sum(d.n) FILTER (WHERE d.local_date >= s.local_date) >= 24 AND sum(d.n) FILTER (WHERE d.local_date < s.local_date) >= 24
)""") + """
SELECT tilegroup, segment_id, CAST(readings AS BIGINT) AS readings, local_date AS shift_date, shift AS shift_mph,
       abs(shift) > 10 AS shifted
FROM splits
QUALIFY row_number() OVER (PARTITION BY tilegroup, segment_id ORDER BY round(squares, 6), local_date) = 1"""
# hdays is emptied for the cleaning and read under another name for the audit.
HOLIDAY_AUDIT = _with(HOLIDAYS.replace("hdays AS", "listed_days AS"), """
hdays AS (SELECT * FROM listed_days WHERE false)""", CLEAN.replace("SELECT tilegroup, segment_id, utc_minute, speed_mph,", "SELECT holiday_region_id, tilegroup, segment_id, utc_minute, speed_mph,"), """
dated AS (
  SELECT c.*, hour(local_ts) AS h, isodow(local_ts) > 5 AS weekend, l.holiday_day IS NOT NULL AS listed
  FROM clean c LEFT JOIN listed_days l ON l.holiday_region_id = c.holiday_region_id AND l.holiday_day = c.local_date
  WHERE c.holiday_region_id IS NOT NULL
),
usual AS (
  SELECT holiday_region_id, tilegroup, segment_id, h, avg(speed_mph) FILTER (WHERE NOT weekend) AS w, avg(speed_mph) FILTER (WHERE weekend) AS e
  FROM dated WHERE NOT listed GROUP BY ALL
),
fitted AS (
  SELECT holiday_region_id, local_date, listed, speed_mph - w AS x, e - w AS d,
         sum((speed_mph - w) * (e - w)) OVER (PARTITION BY holiday_region_id, local_date)
         / nullif(sum((e - w) * (e - w)) OVER (PARTITION BY holiday_region_id, local_date), 0) AS likeness
  FROM dated JOIN usual USING (holiday_region_id, tilegroup, segment_id, h)
  WHERE NOT weekend AND w IS NOT NULL AND e IS NOT NULL
)""") + """
SELECT holiday_region_id, local_date, readings, listed, weekend_likeness, std_error,
       coalesce(readings >= 24 AND CASE WHEN listed THEN weekend_likeness + 3 * std_error < 0.5
                                        ELSE weekend_likeness - 3 * std_error > 0.5 END, false) AS suspect
FROM (SELECT holiday_region_id, local_date, count(*) AS readings, listed, max(likeness) AS weekend_likeness,
             sqrt(sum((x - likeness * d) * (x - likeness * d)) / nullif(count(*) - 1, 0) / nullif(sum(d * d), 0)) AS std_error
      FROM fitted GROUP BY holiday_region_id, local_date, listed)"""


def by_query() -> dict[str, str]:
    """SQL per query name, for the queries whose result it states exactly."""
    return {
        "weekday_slots": WEEKDAY_SLOTS,
        "detect_weekday_dispersion": WEEKDAY_DISPERSION,
        "detect_peaks": PEAK_SEGMENTS,
        "select_candidates": CANDIDATE_SEGMENTS,
        "candidate_reasons": CANDIDATE_REASONS,
        "candidate_counts_by_tile": CANDIDATE_COUNTS_BY_TILE,
        "threshold_sweep": THRESHOLD_SWEEP,
        "regular_week": REGULAR_WEEK,
        "with_segment_percentile": SEGMENT_PERCENTILE,
        "restrict_to_candidates": CANDIDATE_PROFILES,
        "build_target": TARGET_ROWS,
        "profile_bin_coverage": PROFILE_COVERAGE,
        "validate_baseline": BASELINE_QUARANTINE,
        "read_holidays": PARSED_HOLIDAYS,
        "filter_holiday_years": PARSED_HOLIDAYS,
        "read_process_groups": PROCESS_GROUP_ROWS,
        "read_segments": SEGMENT_ROWS,
        "validate_lookups": LOOKUP_PROBLEMS,
        "enrich_segments": CANDIDATE_LOCALES,
        "read_baseline": BASELINE_ROWS,
        "read_observations": OBSERVATION_ROWS,
        "to_mph": MPH_READINGS,
        "attach_locale": LOCATED_READINGS,
        "localize": LOCAL_READINGS,
        "assign_week_bins": BINNED_READINGS,
        "exclude_holidays": NON_HOLIDAY_READINGS,
        "holiday_exclusion_report": HOLIDAY_EXCLUSIONS,
        "trim_high_outliers": TRIMMED_READINGS,
        "trim_report": TRIM_COUNTS,
        "harmonic_bin_stats": UNCLEANED_BIN_SUMS,
        "summarize_observations": BIN_STATISTICS,
        "order_bin_stats": BIN_STATISTICS,
        "read_stage": BIN_STATISTICS,
        "segment_filtering_job": BIN_STATISTICS,
        "stream_bin_stats": BIN_STATISTICS,
        "summarize_all_observations": ALL_SEGMENT_BIN_STATISTICS,
        "observation_quality_by_segment": OBSERVATION_QUALITY,
        "validate_observations": OBSERVATION_QUARANTINE,
        "stream_quarantine_observations": OBSERVATION_QUARANTINE,
        "match_time_zones": ZONE_MATCHES,
        "build_weekly_profiles": WEEKLY_PROFILES,
        "compare_profiles_to_readings": PROFILES_AGAINST_READINGS,
        "adaptive_harmonic_mean": SMOOTHED_BINS,
        "align_bins": ALIGNED_BINS,
        "rolling_max_stddev": ROLLING_MAX_STDDEV,
        "pooled_slot_speed": POOLED_BY_TILE,
        "pooled_slot_speed_by_segment": POOLED_BY_SEGMENT,
        "add_bin_ratios": BIN_RATIOS,
        "classify_bins": RULE_FLAGS,
        "blend_replacements": BLENDED_REPLACEMENTS,
        "dilate_flags": DILATED_FLAGS,
        "merge_corrections": CORRECTIONS,
        "correct_profiles": CORRECTIONS,
        "detect_and_correct": CORRECTIONS,
        "correction_job": CORRECTIONS,
        "rerun_tile_range": CORRECTIONS,
        "complete_profiles": COMPLETE_PROFILES,
        "overlay_corrections": OVERLAID_PROFILES,
        "to_delivery_schema": DELIVERY_PROFILES,
        "publish_corrected_profiles": DELIVERY_PROFILES,
        "find_slowdowns": SLOWDOWNS,
        "detect_level_shifts": LEVEL_SHIFTS,
        "audit_holiday_calendar": HOLIDAY_AUDIT,
        "publish_full_weeks": FULL_WEEKS,
        "backtest_corrections": BACKTEST,
        "flag_counts_by_tile": FLAG_COUNTS,
        "correction_impact_by_segment": CORRECTION_IMPACT,
        "correction_impact_by_slot": CORRECTION_IMPACT_BY_SLOT,
        "uncorrectable_candidates": UNCORRECTABLE,
        "write_stage": STAGE_REPORT,
    }
