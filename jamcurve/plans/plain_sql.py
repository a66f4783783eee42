"""Plain SQL (DuckDB dialect) stating what several queries return.

Each constant is an independent, plain-SQL statement of a query's result over
the input tables registered as views under their own names (``jams``,
``street_aliases`` ...).  The test suite runs them in DuckDB and compares with
the Spark queries; they are not used by the Spark jobs themselves.

Conventions: local time is UTC - 3 h, handled as integer microseconds;
buckets round half to even; the dashboard period is 2024-03-11 .. 2024-03-25
and "today" is 2024-04-22.
"""

# Cleaning, alias mapping, dedup and bucketing shared by the base-derived queries.
_CLEAN_TEMPLATE = """
mapped AS (
    SELECT epoch_us(j.pub_utc_date) - 10800000000 AS ts_us, j.street, a.new_street, a.line_no,
           j.level, j.length, j.line_geojson
    FROM jams j JOIN street_aliases a ON j.street = a.street
    WHERE j.level IN (3, 4, 5) AND j.city = 'São Paulo' {extra}
),
dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY ts_us, line_geojson
                                     ORDER BY street DESC, level DESC, length DESC NULLS LAST,
                                              line_no ASC) AS rn
        FROM mapped WHERE line_geojson IS NOT NULL)
    WHERE rn = 1
)"""
_CLEAN = _CLEAN_TEMPLATE.format(extra="")


def _bucketed(width_us: int) -> str:
    return f"""
bucketed AS (
    SELECT *, (ts_us // {width_us} + CASE WHEN 2 * (ts_us % {width_us}) > {width_us}
                   OR (2 * (ts_us % {width_us}) = {width_us} AND (ts_us // {width_us}) % 2 = 1)
                   THEN 1 ELSE 0 END) * {width_us} AS bucket_us
    FROM dedup
),
base AS (
    SELECT '3-4-5' AS category, bucket_us, new_street, street, line_geojson,
           avg(length) / 1000.0 AS length_km
    FROM bucketed GROUP BY ALL
    UNION ALL
    SELECT '4-5' AS category, bucket_us, new_street, street, line_geojson,
           avg(length) / 1000.0 AS length_km
    FROM bucketed WHERE level >= 4 GROUP BY ALL
),
base_cal AS (
    SELECT *, make_timestamp(bucket_us) AS bucket,
           CAST(isodow(make_timestamp(bucket_us)) - 1 AS INTEGER) AS week,
           CASE WHEN isodow(make_timestamp(bucket_us)) >= 6 THEN 'FD' ELSE 'BD' END AS weekday,
           strftime(make_timestamp(bucket_us), '%H:%M') AS time_hm
    FROM base
)"""


_BASE30 = "WITH " + _CLEAN + "," + _bucketed(1_800_000_000)
_BASE5 = "WITH " + _CLEAN + "," + _bucketed(300_000_000)


def _round_us(expr: str, width_us: int) -> str:
    """Half-even rounding of integer microseconds to a multiple of ``width_us``."""
    return (f"(({expr}) // {width_us} + CASE WHEN 2 * (({expr}) % {width_us}) > {width_us} "
            f"OR (2 * (({expr}) % {width_us}) = {width_us} AND (({expr}) // {width_us}) % 2 = 1) "
            f"THEN 1 ELSE 0 END) * {width_us}")


def _period(categories: str = "('3-4-5')", dims: str = "") -> str:
    """Base rows in the closed period [2024-03-11 00:00, 2024-03-25 00:00] and profile steps 1-2."""
    return f""",
period AS (
    SELECT * FROM base_cal
    WHERE category IN {categories} AND length_km IS NOT NULL
      AND bucket BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-25 00:00:00'
),
step1 AS (SELECT {dims} bucket, new_street, time_hm, sum(length_km) AS length_km FROM period GROUP BY ALL),
step2 AS (SELECT {dims} time_hm, new_street, avg(length_km) AS length_km FROM step1 GROUP BY ALL)
"""


_PERIOD = _period()

# The loader run for local dates 2024-03-11 .. 2024-03-25 (whole days) only.
HISTORICAL_BASE_LOAD_SQL = _BASE30 + """
SELECT category, bucket, new_street, street, line_geojson, length_km, week, weekday, time_hm
FROM base_cal WHERE CAST(bucket AS DATE) BETWEEN DATE '2024-03-11' AND DATE '2024-03-25'
"""

BASE_30MIN_SQL = _BASE30 + """
SELECT category, bucket, new_street, street, line_geojson, length_km, week, weekday, time_hm
FROM base_cal
"""

BASE_5MIN_SQL = _BASE5 + """
SELECT category, bucket, new_street, street, line_geojson, length_km, week, weekday, time_hm
FROM base_cal
"""

CONGESTION_PROFILE_SQL = _BASE30 + _PERIOD + """
SELECT time_hm, sum(length_km) AS length_km FROM step2 GROUP BY time_hm
"""

STREET_BUCKET_SUM_SQL = _BASE30 + _PERIOD + """
SELECT bucket, new_street, time_hm, length_km FROM step1
"""

STREET_SLOT_MEAN_SQL = _BASE30 + _PERIOD + """
SELECT time_hm, new_street, length_km FROM step2
"""

PROFILE_STREET_SQL = _BASE30 + _PERIOD + """
SELECT new_street, time_hm, length_km FROM step2
"""

# --- loader building blocks ---------------------------------------------------------------

SCAN_JAMS_SQL = """
SELECT pub_utc_date, street, level, length, line_geojson
FROM jams
WHERE level IN (3, 4, 5) AND city = 'São Paulo'
  AND CAST(make_timestamp(epoch_us(pub_utc_date) - 10800000000) AS DATE)
      BETWEEN DATE '2024-03-11' AND DATE '2024-03-25'
"""

STREET_ALIAS_MAP_SQL = """
SELECT street, arg_min(new_street, line_no) AS new_street, CAST(min(line_no) AS INTEGER) AS line_no,
       CAST(count(DISTINCT new_street) AS INTEGER) AS n_aliases
FROM street_aliases GROUP BY street
"""

KNOWN_STREETS_SQL = """
SELECT pub_utc_date, street, level, length, line_geojson
FROM jams
WHERE level IN (3, 4, 5) AND city = 'São Paulo' AND street IS NOT NULL
  AND street IN (SELECT street FROM street_aliases)
"""

LOCAL_TIME_SQL = """
WITH t AS (
    SELECT DISTINCT pub_utc_date, make_timestamp(epoch_us(pub_utc_date) - 10800000000) AS ts_local FROM jams
)
SELECT pub_utc_date, ts_local, CAST(ts_local AS DATE) AS local_date,
       CAST(hour(ts_local) AS INTEGER) AS hour, CAST(minute(ts_local) AS INTEGER) AS minute
FROM t
"""

ROUND_BUCKET_SQL = f"""
WITH t AS (SELECT DISTINCT pub_utc_date, epoch_us(pub_utc_date) - 10800000000 AS us FROM jams)
SELECT pub_utc_date, make_timestamp({_round_us("us", 1_800_000_000)}) AS b30,
       make_timestamp({_round_us("us", 300_000_000)}) AS b5
FROM t
"""

DAY_TYPE_SQL = f"""
WITH t AS (SELECT DISTINCT pub_utc_date,
                  make_timestamp({_round_us("epoch_us(pub_utc_date) - 10800000000", 1_800_000_000)}) AS b30
           FROM jams)
SELECT pub_utc_date, CAST(isodow(b30) - 1 AS INTEGER) AS week,
       CASE WHEN isodow(b30) >= 6 THEN 'FD' ELSE 'BD' END AS weekday, strftime(b30, '%H:%M') AS time_hm
FROM t
"""

MAP_STREETS_SQL = "WITH " + _CLEAN + """
SELECT make_timestamp(ts_us) AS ts_local, street, new_street, line_no, level, length, line_geojson
FROM mapped
"""

DEDUP_JAMS_SQL = "WITH " + _CLEAN + """
SELECT make_timestamp(ts_us) AS ts_local, line_geojson, street, new_street, level, length, line_no
FROM dedup
"""

# --- profiles -----------------------------------------------------------------------------

PROFILE_DAYTYPE_SQL = _BASE30 + _period(dims="weekday,") + """
SELECT weekday, time_hm, sum(length_km) AS length_km FROM step2 GROUP BY ALL
"""

PROFILE_BY_DOW_SQL = _BASE30 + _period(dims="week,") + """
SELECT week, time_hm, sum(length_km) AS length_km FROM step2 GROUP BY ALL
"""

PROFILE_CATEGORY_SQL = _BASE30 + _period(categories="('3-4-5', '4-5')", dims="category,") + """
SELECT category, time_hm, sum(length_km) AS length_km FROM step2 GROUP BY ALL
"""

PROFILE_CUBE_SQL = _BASE30 + """,
p AS (
    SELECT * FROM base_cal
    WHERE length_km IS NOT NULL
      AND bucket BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-25 00:00:00'
),
x AS (SELECT *, 'ALL' AS day_type FROM p UNION ALL SELECT *, weekday AS day_type FROM p),
s1 AS (SELECT category, day_type, bucket, new_street, time_hm, sum(length_km) AS km FROM x GROUP BY ALL),
s2 AS (SELECT category, day_type, time_hm, new_street, avg(km) AS km FROM s1 GROUP BY ALL)
SELECT category, day_type, new_street, time_hm, km AS length_km FROM s2
UNION ALL
SELECT category, day_type, NULL AS new_street, time_hm, sum(km) AS length_km FROM s2 GROUP BY ALL
"""

_PROFILE = _BASE30 + _PERIOD + """,
prof AS (SELECT time_hm, sum(length_km) AS length_km FROM step2 GROUP BY time_hm)
"""

PEAK_BANDS_SQL = _PROFILE + """
SELECT CASE WHEN time_hm BETWEEN '06:00' AND '10:00' THEN 'am'
            WHEN time_hm BETWEEN '15:00' AND '20:00' THEN 'pm' ELSE 'off' END AS band,
       CAST(count(*) AS INTEGER) AS n_slots, avg(length_km) AS mean_km, max(length_km) AS max_km
FROM prof GROUP BY 1
"""

CATEGORY_SHARE_SQL = _BASE30 + _period(categories="('3-4-5', '4-5')", dims="category,") + """,
pc AS (SELECT category, time_hm, sum(length_km) AS length_km FROM step2 GROUP BY ALL)
SELECT a.time_hm, a.length_km AS km_345, coalesce(b.length_km, 0.0) AS km_45,
       CASE WHEN a.length_km = 0 THEN NULL ELSE coalesce(b.length_km, 0.0) / a.length_km END AS share
FROM pc a LEFT JOIN pc b ON a.time_hm = b.time_hm AND b.category = '4-5'
WHERE a.category = '3-4-5'
"""

WEEKDAY_WEEKEND_COMPARE_SQL = _BASE30 + _period(dims="weekday,") + """,
pd_ AS (SELECT weekday, time_hm, sum(length_km) AS length_km FROM step2 GROUP BY ALL),
bd AS (SELECT time_hm, length_km FROM pd_ WHERE weekday = 'BD'),
fd AS (SELECT time_hm, length_km FROM pd_ WHERE weekday = 'FD')
SELECT coalesce(bd.time_hm, fd.time_hm) AS time_hm, bd.length_km AS bd_km, fd.length_km AS fd_km,
       CASE WHEN bd.length_km IS NULL OR fd.length_km IS NULL OR bd.length_km = 0 THEN NULL
            ELSE (fd.length_km - bd.length_km) / bd.length_km END AS rel_change
FROM bd FULL OUTER JOIN fd ON bd.time_hm = fd.time_hm
"""

TOP_STREETS_PEAK_SQL = _BASE30 + _PERIOD + """,
pk AS (
    SELECT new_street, avg(length_km) AS peak_km FROM step2
    WHERE time_hm BETWEEN '06:00' AND '10:00' OR time_hm BETWEEN '15:00' AND '20:00'
    GROUP BY new_street
)
SELECT CAST(row_number() OVER (ORDER BY peak_km DESC, new_street ASC) AS INTEGER) AS rank, new_street, peak_km
FROM pk ORDER BY peak_km DESC, new_street ASC LIMIT 20
"""

_DAY_CURVE = _BASE30 + """,
dc AS (
    SELECT CAST(bucket AS DATE) AS local_date, time_hm, weekday, sum(length_km) AS length_km
    FROM base_cal WHERE category = '3-4-5' AND length_km IS NOT NULL GROUP BY ALL
)
"""

PROFILE_ALL_DAYS_SQL = _DAY_CURVE + """
SELECT local_date, time_hm, weekday, length_km FROM dc
"""

DAILY_PEAK_SQL = _DAY_CURVE + """,
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY local_date ORDER BY length_km DESC, time_hm ASC) AS rn,
           avg(length_km) OVER (PARTITION BY local_date) AS mean_km
    FROM dc
)
SELECT local_date, time_hm AS peak_time_hm, length_km AS peak_km, mean_km, weekday
FROM ranked WHERE rn = 1
"""

# --- indicators and baselines -------------------------------------------------------------

_GLOBAL_STEPS = """,
g1 AS (SELECT bucket, new_street, time_hm, coalesce(sum(length_km), 0.0) AS km
       FROM base_cal WHERE category = '3-4-5' GROUP BY ALL),
g2 AS (SELECT time_hm, new_street, avg(km) AS km FROM g1 GROUP BY ALL)
"""

PERIOD_INDICATOR_SQL = _BASE30 + _PERIOD + _GLOBAL_STEPS + """,
loc AS (SELECT time_hm, sum(length_km) AS v FROM step2 GROUP BY time_hm),
gcurve AS (SELECT time_hm, sum(km) AS v FROM g2 GROUP BY time_hm),
a AS (SELECT round_even(round(avg(v), 9), 2) AS mean_local FROM loc),
b AS (SELECT round_even(round(avg(v), 9), 2) AS mean_global,
             round_even(round(stddev_samp(v), 9), 2) AS std_global FROM gcurve)
SELECT mean_local, mean_global, std_global, mean_global - std_global AS lower,
       mean_global + std_global AS upper,
       CASE WHEN mean_global = 0 THEN NULL ELSE (mean_local - mean_global) / mean_global END AS rel_change
FROM a, b
"""

STREET_PERIOD_INDICATOR_SQL = _BASE30 + _PERIOD + _GLOBAL_STEPS + """,
present AS (
    SELECT DISTINCT new_street FROM base_cal
    WHERE category = '3-4-5'
      AND bucket BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-25 00:00:00'
),
a AS (SELECT new_street, round_even(round(avg(length_km), 9), 2) AS mean_local FROM step2 GROUP BY new_street),
b AS (SELECT new_street, round_even(round(avg(km), 9), 2) AS mean_global,
             round_even(round(stddev_samp(km), 9), 2) AS std_global
      FROM g2 GROUP BY new_street)
SELECT p.new_street, a.mean_local, b.mean_global, b.std_global,
       CASE WHEN b.mean_global = 0 THEN NULL
            ELSE (a.mean_local - b.mean_global) / b.mean_global END AS rel_change
FROM present p LEFT JOIN a USING (new_street) LEFT JOIN b USING (new_street)
"""

_BUILT = _BASE5 + """,
b5 AS (SELECT * FROM base_cal WHERE length_km IS NOT NULL),
s1 AS (SELECT category, bucket, new_street, time_hm, sum(length_km) AS km FROM b5 GROUP BY ALL),
s2 AS (SELECT category, time_hm, new_street, avg(km) AS km FROM s1 GROUP BY ALL),
built AS (
    SELECT category, time_hm, round_even(round(sum(km), 9), 1) AS mean, round_even(round(sum(km) * 0.9, 9), 1) AS mean_m10,
           round_even(round(sum(km) * 1.1, 9), 1) AS mean_p10
    FROM s2 GROUP BY ALL
)
"""

BASELINE_BUILD_SQL = _BUILT + """
SELECT category, time_hm, mean, mean_m10, mean_p10 FROM built
"""

SCAN_BASELINE_SQL = """
SELECT category, substr(time_hm, 1, 5) AS time_hm, mean, mean_m10, mean_p10 FROM baseline_slots
"""

BASELINE_DRIFT_SQL = _BUILT + """,
pub AS (SELECT category, substr(time_hm, 1, 5) AS time_hm, mean FROM baseline_slots)
SELECT coalesce(b.category, p.category) AS category, coalesce(b.time_hm, p.time_hm) AS time_hm,
       b.mean AS built_mean, p.mean AS published_mean, b.mean - p.mean AS diff,
       CASE WHEN p.mean = 0 THEN NULL ELSE (b.mean - p.mean) / p.mean END AS rel_change
FROM built b FULL OUTER JOIN pub p ON b.category = p.category AND b.time_hm = p.time_hm
"""

# --- validation against the observed slowness curve ---------------------------------------

_OBSERVED_CURRENT = """
oc AS (
    SELECT obs_date, slot, km, published_at, n_revisions FROM (
        SELECT *, row_number() OVER (PARTITION BY obs_date, slot ORDER BY published_at DESC) AS rn,
               CAST(count(*) OVER (PARTITION BY obs_date, slot) AS INTEGER) AS n_revisions
        FROM observed_slowness)
    WHERE rn = 1
)"""

OBSERVED_CURVE_UPSERT_SQL = "WITH " + _OBSERVED_CURRENT + """
SELECT obs_date, slot, km, published_at, n_revisions FROM oc
"""

_PAIRS = _DAY_CURVE + "," + _OBSERVED_CURRENT + """,
pairs AS (
    SELECT o.obs_date, o.slot, o.km AS observed, coalesce(d.length_km, 0.0) AS app
    FROM oc o LEFT JOIN dc d ON d.local_date = o.obs_date AND d.time_hm = o.slot
    WHERE o.km IS NOT NULL
)
"""

CURVE_CORR_SQL = _PAIRS + """
SELECT count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(app) > 0 AND stddev_pop(observed) > 0
            THEN corr(app, observed) END AS corr
FROM pairs
"""

DAILY_CURVE_CORR_SQL = _PAIRS + """
SELECT obs_date, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_pop(app) > 0 AND stddev_pop(observed) > 0
            THEN corr(app, observed) END AS corr
FROM pairs GROUP BY obs_date
"""

CURVE_CALIBRATION_SQL = _PAIRS + """
SELECT CASE WHEN count(*) >= 2 AND var_pop(app) > 0 THEN regr_intercept(observed, app) END AS a,
       CASE WHEN count(*) >= 2 AND var_pop(app) > 0 THEN regr_slope(observed, app) END AS b,
       CASE WHEN count(*) >= 2 AND var_pop(app) > 0 THEN regr_r2(observed, app) END AS r2,
       count(*) AS n_pairs
FROM pairs
"""

# --- dimensions and data quality ----------------------------------------------------------

REGION_CENTER_SQL = """
SELECT region, city_la AS lat, city_lo AS lon, mpbx_center AS center_lat FROM region_centers
"""

STREET_OPTION_LIST_SQL = """
SELECT city, street, CAST(row_number() OVER (PARTITION BY city ORDER BY street) AS INTEGER) AS pos
FROM (SELECT DISTINCT city, street FROM street_options)
"""

STREET_OPTIONS_COVERAGE_SQL = """
WITH a AS (SELECT DISTINCT new_street AS street FROM street_aliases),
o AS (SELECT DISTINCT street FROM street_options WHERE city = 'São Paulo, BR')
SELECT street, 'alias_only' AS side FROM a WHERE street NOT IN (SELECT street FROM o)
UNION ALL
SELECT street, 'options_only' AS side FROM o WHERE street NOT IN (SELECT street FROM a)
"""

ALIAS_FANOUT_CHECK_SQL = """
SELECT street, CAST(count(DISTINCT new_street) AS INTEGER) AS n_names,
       list_sort(list(DISTINCT new_street)) AS new_streets
FROM street_aliases GROUP BY street HAVING count(DISTINCT new_street) >= 2
"""

UNKNOWN_STREETS_SQL = """
SELECT street, count(*) AS n_rows, min(pub_utc_date) AS first_seen, max(pub_utc_date) AS last_seen
FROM jams
WHERE level IN (3, 4, 5) AND city = 'São Paulo' AND street IS NOT NULL
  AND street NOT IN (SELECT street FROM street_aliases)
GROUP BY street
"""

LATE_PARTITION_ROWS_SQL = """
SELECT make_date(year, month, day) AS load_date,
       CAST(make_timestamp(epoch_us(pub_utc_date)) AS DATE) AS event_date, count(*) AS n_rows
FROM jams
WHERE make_date(year, month, day) <> CAST(make_timestamp(epoch_us(pub_utc_date)) AS DATE)
GROUP BY ALL
"""

# A usable geometry: a JSON object, type LineString, >= 2 coordinate pairs of two numbers.
_LINE_OK = """(CASE WHEN json_valid({t}) THEN (
    json_type({t}) = 'OBJECT'
    AND coalesce(json_extract_string({t}, '$.type') = 'LineString', FALSE)
    AND coalesce(json_type({t}, '$.coordinates') = 'ARRAY', FALSE)
    AND coalesce(json_array_length({t}, '$.coordinates') >= 2, FALSE)
    AND coalesce(list_bool_and(list_transform(
            CAST(json_extract({t}, '$.coordinates[*]') AS JSON[]),
            lambda c: json_type(c) = 'ARRAY' AND json_array_length(c) = 2
                 AND json_type(c, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND json_type(c, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'))), FALSE))
    ELSE FALSE END)"""

GEOMETRY_QUARANTINE_SQL = f"""
SELECT line_geojson, count(*) AS n_rows FROM jams
WHERE line_geojson IS NOT NULL AND NOT coalesce({_LINE_OK.format(t="line_geojson")}, FALSE)
GROUP BY line_geojson
"""

DUPLICATE_OBSERVATION_REPORT_SQL = """
WITH d AS (SELECT *, count(*) AS copies FROM jams GROUP BY ALL),
p AS (
    SELECT CAST(make_timestamp(epoch_us(pub_utc_date)) AS DATE) AS event_date, pub_utc_date, line_geojson,
           sum(copies) AS n, count(*) AS k
    FROM d GROUP BY ALL
)
SELECT event_date, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - sum(k) AS BIGINT) AS n_repeats,
       count(*) FILTER (WHERE line_geojson IS NOT NULL AND k >= 2) AS n_conflicts
FROM p GROUP BY event_date
"""

JAM_QUALITY_REPORT_SQL = """
WITH r AS (
    SELECT *, CASE
        WHEN level IS NULL OR level NOT IN (3, 4, 5) THEN 'level'
        WHEN city IS NULL OR city <> 'São Paulo' THEN 'city'
        WHEN street IS NULL THEN 'null_street'
        WHEN street NOT IN (SELECT street FROM street_aliases) THEN 'unknown_street'
        WHEN line_geojson IS NULL THEN 'null_geometry'
    END AS reason FROM jams
),
passed AS (SELECT *, count(*) AS copies FROM (SELECT * EXCLUDE (reason) FROM r WHERE reason IS NULL) GROUP BY ALL)
SELECT reason, count(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'repeat' AS reason, CAST(sum(copies) - count(*) AS BIGINT) AS n_rows FROM passed
HAVING sum(copies) - count(*) > 0
UNION ALL
SELECT 'kept' AS reason, count(*) AS n_rows FROM passed HAVING count(*) > 0
"""

# --- map data -----------------------------------------------------------------------------

_SEGMENTS = _BASE30 + _PERIOD + """,
segs AS (SELECT new_street, line_geojson, CAST(count(DISTINCT bucket) AS INTEGER) AS n_buckets
         FROM period GROUP BY ALL)
"""

_POINTS = """,
geoms AS (SELECT DISTINCT line_geojson FROM segs),
parsed AS (
    SELECT line_geojson,
           CAST(json_extract(line_geojson, '$.coordinates') AS DOUBLE[][]) AS coords
    FROM geoms WHERE coalesce(""" + _LINE_OK.format(t="line_geojson") + """, FALSE)
),
pts AS (
    SELECT line_geojson, CAST(generate_subscripts(coords, 1) - 1 AS INTEGER) AS pos, unnest(coords) AS c
    FROM parsed
)
"""

MAP_SEGMENTS_SQL = _SEGMENTS + """
SELECT new_street, line_geojson, n_buckets FROM segs
"""

MAP_POINTS_SQL = _SEGMENTS + _POINTS + """
SELECT line_geojson, pos, c[1] AS lon, c[2] AS lat FROM pts
"""

MAP_CENTER_SQL = _SEGMENTS + _POINTS + """
SELECT s.new_street, avg(p.c[2]) AS center_lat, count(p.c) AS n_points
FROM segs s LEFT JOIN pts p ON s.line_geojson = p.line_geojson
GROUP BY s.new_street
"""

MAP_POLYLINE_EXPORT_SQL = _SEGMENTS + _POINTS + """,
sized AS (
    SELECT s.new_street, s.line_geojson, len(p.coords) + 1 AS n
    FROM segs s JOIN parsed p ON s.line_geojson = p.line_geojson
),
offs AS (
    SELECT *, sum(n) OVER (PARTITION BY new_street ORDER BY line_geojson
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS off
    FROM sized
)
SELECT o.new_street, CAST(o.off + p.pos + 1 AS BIGINT) AS row_no, p.c[2] AS lat, p.c[1] AS lon
FROM offs o JOIN pts p ON o.line_geojson = p.line_geojson
UNION ALL
SELECT new_street, CAST(off + n AS BIGINT) AS row_no, NULL AS lat, NULL AS lon FROM offs
"""

ZONE_TAG_SQL = """
WITH g AS (
    SELECT DISTINCT line_geojson FROM jams
    WHERE coalesce(""" + _LINE_OK.format(t="line_geojson") + """, FALSE)
),
fp AS (
    SELECT line_geojson, CAST(json_extract(line_geojson, '$.coordinates[0][0]') AS DOUBLE) AS lon,
           CAST(json_extract(line_geojson, '$.coordinates[0][1]') AS DOUBLE) AS lat
    FROM g
),
zp AS (
    SELECT name, generate_subscripts(string_split(points, ';'), 1) AS i, unnest(string_split(points, ';')) AS pt
    FROM zones
),
zv AS (SELECT name, i, CAST(split_part(pt, ',', 1) AS DOUBLE) AS x, CAST(split_part(pt, ',', 2) AS DOUBLE) AS y FROM zp),
edges AS (
    SELECT a.name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM zv a JOIN zv b ON a.name = b.name AND b.i = a.i + 1
),
hits AS (
    SELECT f.line_geojson, e.name,
           sum(CASE WHEN (e.y1 > f.lat) <> (e.y2 > f.lat)
                     AND f.lon < (e.x2 - e.x1) * (f.lat - e.y1) / (e.y2 - e.y1) + e.x1
                    THEN 1 ELSE 0 END) AS crossings
    FROM fp f CROSS JOIN edges e GROUP BY ALL
)
SELECT line_geojson, name AS zone FROM hits WHERE crossings % 2 = 1
"""

# --- live feed ----------------------------------------------------------------------------

# First reason a landed document is unusable, or NULL.
_DOC_REASON = r"""CASE
    WHEN NOT json_valid(payload) THEN 'unparseable'
    WHEN json_type(payload) <> 'OBJECT' THEN 'unparseable'
    WHEN NOT coalesce(regexp_full_match(json_extract_string(payload, '$.endTime'),
                                        '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}:\d{3}')
                      AND try_strptime(substr(json_extract_string(payload, '$.endTime'), 1, 19) || '.'
                                       || substr(json_extract_string(payload, '$.endTime'), 21, 3),
                                       '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL, FALSE) THEN 'no_end_time'
    WHEN coalesce(json_type(payload, '$.jams') <> 'ARRAY', TRUE) THEN 'no_jams'
END"""

_JAM_LIST = ('[{"uuid":"BIGINT","city":"VARCHAR","street":"VARCHAR","level":"INTEGER","length":"DOUBLE",'
             '"speed":"DOUBLE","delay":"INTEGER","roadType":"INTEGER","line":[{"x":"DOUBLE","y":"DOUBLE"}]}]')

_FEED = f"""
docs AS (SELECT DISTINCT doc_id, zone, received_at, payload FROM feed_docs),
checked AS (SELECT *, {_DOC_REASON} AS reason FROM docs),
valid AS (
    SELECT doc_id, zone, received_at, json_extract_string(payload, '$.endTime') AS end_text,
           from_json(json_extract(payload, '$.jams'), '{_JAM_LIST}') AS jams
    FROM checked WHERE reason IS NULL
),
timed AS (
    SELECT *, strptime(substr(end_text, 1, 19), '%Y-%m-%d %H:%M:%S') AS end_wall,
           strptime(substr(end_text, 1, 19) || '.' || substr(end_text, 21, 3), '%Y-%m-%d %H:%M:%S.%g') AS end_ms_wall
    FROM valid
),
flat AS (
    SELECT doc_id, zone, received_at, end_wall, end_ms_wall,
           CAST(generate_subscripts(jams, 1) - 1 AS INTEGER) AS idx, unnest(jams) AS j
    FROM timed
),
kept AS (
    SELECT doc_id, idx, zone, received_at, end_wall, end_ms_wall, end_wall - INTERVAL 3 HOUR AS ts_local,
           j.uuid AS jam_uuid, j.street AS street, j.level AS level, j.length AS length, j.line AS line
    FROM flat
    WHERE j.city = 'São Paulo' AND j.level >= 3 AND j.street IN (SELECT street FROM street_aliases)
)"""


def _live_dedup(source: str) -> str:
    return f""",
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ts_local, street, line
                                 ORDER BY level DESC NULLS LAST, length DESC NULLS LAST) AS rn
    FROM {source}
),
live AS (
    SELECT ts_local, street, line, level, length,
           make_timestamp({_round_us("epoch_us(ts_local)", 300_000_000)}) AS bucket5
    FROM ranked WHERE rn = 1
)"""


_LIVE = "WITH " + _FEED + _live_dedup("kept")
_LIVE_ON_TIME = "WITH " + _FEED + """,
on_time AS (SELECT * FROM kept WHERE epoch_us(received_at) <= epoch_us(end_ms_wall) + 900000000)""" \
    + _live_dedup("on_time")

STREAM_FEED_SQL = "WITH " + _FEED + """
SELECT doc_id, idx, zone, ts_local, street, level, length, line FROM kept
"""

STREAM_DEDUP_SQL = _LIVE + """
SELECT ts_local, street, line, level, length FROM live
"""

LIVE_FEED_RECORDER_SQL = _LIVE + """
SELECT ts_local, street, level, length, bucket5, strftime(bucket5, '%H:%M') AS time_hm, line FROM live
"""

_SUMS = """,
sums AS (
    SELECT bucket5, street, strftime(bucket5, '%H:%M') AS time_hm, sum(length) / 1000.0 AS length_km,
           count(*) AS n_jams
    FROM live GROUP BY ALL
)"""

STREAM_5MIN_SQL = _LIVE + _SUMS + """
SELECT bucket5, street, time_hm, length_km, n_jams FROM sums
"""

STREAM_ON_TIME_5MIN_SQL = _LIVE_ON_TIME + _SUMS + """
SELECT bucket5, street, time_hm, length_km, n_jams FROM sums
"""

STREAM_STREET_LATEST_SQL = _LIVE + _SUMS + """
SELECT street, max(bucket5) AS last_bucket5, arg_max(length_km, bucket5) AS length_km,
       arg_max(n_jams, bucket5) AS n_jams
FROM sums GROUP BY street
"""

FEED_QUARANTINE_SQL = "WITH " + _FEED + """
SELECT doc_id, zone, received_at, reason FROM checked WHERE reason IS NOT NULL
"""

# Slots without a document of the zone, numbered so that unbroken runs share a difference.
FEED_GAPS_SQL = "WITH " + _FEED + """,
seen AS (SELECT DISTINCT zone, """ + _round_us("(epoch_us(end_wall) - 10800000000)", 300_000_000) + """ AS slot FROM timed),
recording AS (SELECT unnest(range(min(slot), max(slot) + 1, 300000000)) AS slot FROM seen),
missing AS (SELECT name AS zone, slot FROM (SELECT DISTINCT name FROM zones), recording WHERE (name, slot) NOT IN (SELECT (zone, slot) FROM seen)),
runs AS (SELECT *, slot // 300000000 - row_number() OVER (PARTITION BY zone ORDER BY slot) AS run FROM missing)
SELECT zone, make_timestamp(min(slot)) AS start_slot, make_timestamp(max(slot)) AS end_slot, count(*) AS n_slots,
       count(*) FILTER (slot IN (SELECT slot FROM seen)) AS n_partial
FROM runs GROUP BY zone, run
"""

_ALL_ENTRIES = "WITH " + _FEED + """,
entries AS (
    SELECT doc_id, zone, end_wall, end_ms_wall, idx, j.uuid AS jam_uuid, j.city AS city, j.street AS street,
           j.level AS level, j.length AS length, j.speed AS speed, j.delay AS delay,
           j.roadType AS road_type, j.line AS line
    FROM flat
),
uz AS (
    SELECT end_wall AS end_time_utc, zone, jam_uuid, max(street) AS street, max(level) AS level,
           max(length) AS length
    FROM entries GROUP BY ALL
)"""

UNION_ZONES_SQL = _ALL_ENTRIES + """
SELECT end_time_utc, zone, jam_uuid, street, level, length FROM uz
"""

STREAM_ZONE_OVERLAP_SQL = _ALL_ENTRIES + """
SELECT end_time_utc, jam_uuid, CAST(count(DISTINCT zone) AS INTEGER) AS n_zones,
       list_sort(list(DISTINCT zone)) AS zones
FROM uz GROUP BY ALL HAVING count(DISTINCT zone) >= 2
"""

FEED_TO_JAMS_SQL = _ALL_ENTRIES + """,
one AS (
    SELECT end_ms_wall AS pub_utc_date, jam_uuid, max(city) AS city, max(street) AS street,
           max(level) AS level, max(length) AS length, max(speed) AS speed_kmh, max(delay) AS delay_s,
           max(road_type) AS road_type, max(line) AS line
    FROM entries GROUP BY ALL
)
SELECT pub_utc_date, jam_uuid, city, street, level, length, speed_kmh, delay_s, road_type,
       '{"type":"LineString","coordinates":['
       || array_to_string(list_transform(list_transform(line, lambda p: [CAST(p.x AS VARCHAR), CAST(p.y AS VARCHAR)]),
            lambda p: '[' || array_to_string(list_transform(p, lambda n: split_part(n, '.', 1) || '.' || rpad(
                split_part(n, '.', 2), greatest(6, length(split_part(n, '.', 2)))::INTEGER, '0')), ',') || ']'), ',')
       || ']}' AS line_geojson,
       CAST(year(pub_utc_date) AS INTEGER) AS year, CAST(month(pub_utc_date) AS INTEGER) AS month,
       CAST(day(pub_utc_date) AS INTEGER) AS day
FROM one
"""

_SNAPSHOT = "WITH " + _FEED + """,
newest AS (SELECT max(end_wall) AS end_wall FROM timed),
snap AS (
    SELECT k.jam_uuid, max(k.level) AS level, max(k.line) AS line, max(k.ts_local) AS ts_local
    FROM kept k JOIN newest n ON k.end_wall = n.end_wall GROUP BY k.jam_uuid
)"""

LIVE_MAP_SNAPSHOT_SQL = _SNAPSHOT + """
SELECT ts_local, jam_uuid, CAST(generate_subscripts(line, 1) - 1 AS INTEGER) AS pos,
       unnest(line).y AS lat, unnest(line).x AS lon, level
FROM snap
"""

LIVE_MAP_45_SQL = _SNAPSHOT + """,
sized AS (
    SELECT *, (CASE WHEN level = 3 THEN 0 ELSE len(line) END) + 1 AS n FROM snap
),
offs AS (SELECT *, sum(n) OVER (ORDER BY jam_uuid ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n AS off
         FROM sized),
pts AS (
    SELECT off, level, CAST(generate_subscripts(line, 1) - 1 AS INTEGER) AS pos, unnest(line) AS p
    FROM offs WHERE level IS DISTINCT FROM 3
)
SELECT CAST(off + pos + 1 AS BIGINT) AS row_no, p.y AS lat, p.x AS lon, level FROM pts
UNION ALL
SELECT CAST(off + n AS BIGINT) AS row_no, NULL AS lat, NULL AS lon, NULL AS level FROM offs
"""

# Today's (2024-04-22) live rows: bucket5 from 00:00 to the next day's 00:00, both included.
_TODAY = """,
today AS (
    SELECT *, strftime(bucket5, '%H:%M') AS time_hm FROM live
    WHERE bucket5 BETWEEN TIMESTAMP '2024-04-22 00:00:00' AND TIMESTAMP '2024-04-23 00:00:00'
      AND ts_local IS NOT NULL AND street IS NOT NULL AND level IS NOT NULL AND length IS NOT NULL
      AND line IS NOT NULL
),
cats AS (
    SELECT '3-4-5' AS category, * FROM today UNION ALL SELECT '4-5' AS category, * FROM today WHERE level >= 4
),
l1 AS (SELECT category, bucket5, street, time_hm, sum(length / 1000.0) AS km FROM cats GROUP BY ALL),
l2 AS (SELECT category, time_hm, street, avg(km) AS km FROM l1 GROUP BY ALL),
l3 AS (SELECT category, time_hm, sum(km) AS length_km FROM l2 GROUP BY ALL),
pub AS (SELECT category, substr(time_hm, 1, 5) AS time_hm, mean, mean_m10, mean_p10 FROM baseline_slots)
"""

LIVE_PROFILE_SQL = _LIVE + _TODAY + """
SELECT time_hm, length_km FROM l3 WHERE category = '3-4-5'
"""

LIVE_VS_BASELINE_SQL = _LIVE + _TODAY + """
SELECT p.time_hm, l.length_km AS live_km, p.mean, p.mean_m10, p.mean_p10
FROM pub p LEFT JOIN l3 l ON l.time_hm = p.time_hm AND l.category = '3-4-5'
WHERE p.category = '3-4-5'
"""

LIVE_CATEGORY_VIEW_SQL = _LIVE + _TODAY + """
SELECT p.category, p.time_hm, l.length_km AS live_km, p.mean, p.mean_m10, p.mean_p10
FROM pub p LEFT JOIN l3 l ON l.time_hm = p.time_hm AND l.category = p.category
"""

LIVE_INDICATOR_SQL = _LIVE + _TODAY + """,
latest AS (SELECT time_hm, length_km FROM l3 WHERE category = '3-4-5' ORDER BY time_hm DESC LIMIT 1)
SELECT l.time_hm, l.length_km, p.mean,
       CASE WHEN p.mean IS NULL OR p.mean = 0 THEN NULL ELSE (l.length_km - p.mean) / p.mean END AS rel_change
FROM latest l LEFT JOIN pub p ON p.time_hm = l.time_hm AND p.category = '3-4-5'
"""

# Rank-closest member per slot: rank = number of daily values at most it.
SLOT_KM_QUANTILES_SQL = _DAY_CURVE + """,
r AS (
    SELECT time_hm, length_km,
           count(*) OVER (PARTITION BY time_hm ORDER BY length_km
                          RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS le,
           count(*) OVER (PARTITION BY time_hm) AS n
    FROM dc
)
SELECT time_hm, max(n) AS n_days,
       arg_min(length_km, {'e': abs(le - n * 0.1), 'v': length_km}) AS p10,
       arg_min(length_km, {'e': abs(le - n * 0.5), 'v': length_km}) AS p50,
       arg_min(length_km, {'e': abs(le - n * 0.9), 'v': length_km}) AS p90
FROM r GROUP BY time_hm
"""

# Zone of a segment: every feed polygon containing its first point (even-odd rule).
ZONE_PROFILE_SQL = _BASE30 + _PERIOD + """,
g AS (SELECT DISTINCT line_geojson FROM period),
fp AS (
    SELECT line_geojson, CAST(json_extract(line_geojson, '$.coordinates[0][0]') AS DOUBLE) AS lon,
           CAST(json_extract(line_geojson, '$.coordinates[0][1]') AS DOUBLE) AS lat
    FROM g WHERE coalesce(""" + _LINE_OK.format(t="line_geojson") + """, FALSE)
),
zp AS (
    SELECT name, generate_subscripts(string_split(points, ';'), 1) AS i, unnest(string_split(points, ';')) AS pt
    FROM zones
),
zv AS (SELECT name, i, CAST(split_part(pt, ',', 1) AS DOUBLE) AS x, CAST(split_part(pt, ',', 2) AS DOUBLE) AS y FROM zp),
edges AS (SELECT a.name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2 FROM zv a JOIN zv b ON a.name = b.name AND b.i = a.i + 1),
tags AS (
    SELECT f.line_geojson, e.name AS zone FROM fp f CROSS JOIN edges e GROUP BY ALL
    HAVING sum(CASE WHEN (e.y1 > f.lat) <> (e.y2 > f.lat)
                     AND f.lon < (e.x2 - e.x1) * (f.lat - e.y1) / (e.y2 - e.y1) + e.x1
                    THEN 1 ELSE 0 END) % 2 = 1
),
z1 AS (SELECT t.zone, p.bucket, p.new_street, p.time_hm, sum(p.length_km) AS km
       FROM period p JOIN tags t ON p.line_geojson = t.line_geojson GROUP BY ALL),
z2 AS (SELECT zone, time_hm, new_street, avg(km) AS km FROM z1 GROUP BY ALL)
SELECT zone, time_hm, sum(km) AS length_km FROM z2 GROUP BY ALL
"""

# Gaps and islands over the distinct congested buckets of each segment-day.
SEGMENT_PERSISTENCE_SQL = _BASE30 + _PERIOD + """,
k AS (SELECT DISTINCT new_street, line_geojson, bucket_us FROM period),
s AS (
    SELECT *, CAST(make_timestamp(bucket_us) AS DATE) AS local_date, bucket_us // 1800000000 AS slot FROM k
),
isl AS (
    SELECT *, slot - row_number() OVER (PARTITION BY new_street, line_geojson, local_date ORDER BY slot) AS island
    FROM s
),
runs AS (
    SELECT new_street, line_geojson, local_date, island, count(*) AS run_len, min(bucket_us) AS run_from
    FROM isl GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY new_street, line_geojson, local_date
                                 ORDER BY run_len DESC, run_from ASC) AS rn,
           sum(run_len) OVER (PARTITION BY new_street, line_geojson, local_date) AS n_buckets
    FROM runs
)
SELECT new_street, line_geojson, local_date, CAST(n_buckets AS INTEGER) AS n_buckets,
       CAST(run_len AS INTEGER) AS longest_run, strftime(make_timestamp(run_from), '%H:%M') AS run_start
FROM ranked WHERE rn = 1
"""

# History: 5-minute base rows of earlier Mondays (2024-04-22 is a Monday), three-step profile.
LIVE_VS_HISTORY_DAY_SQL = "WITH " + _CLEAN + "," + _bucketed(300_000_000) + "," + _FEED + _live_dedup("kept") \
    + _TODAY + """,
h0 AS (
    SELECT * FROM base_cal
    WHERE category = '3-4-5' AND length_km IS NOT NULL AND week = 0
      AND bucket < TIMESTAMP '2024-04-22 00:00:00'
),
h1 AS (SELECT bucket, new_street, time_hm, sum(length_km) AS km FROM h0 GROUP BY ALL),
h2 AS (SELECT time_hm, new_street, avg(km) AS km FROM h1 GROUP BY ALL),
hist AS (SELECT time_hm, sum(km) AS hist_km FROM h2 GROUP BY ALL),
lv AS (SELECT time_hm, length_km AS live_km FROM l3 WHERE category = '3-4-5')
SELECT coalesce(lv.time_hm, hist.time_hm) AS time_hm, lv.live_km, hist.hist_km,
       CASE WHEN hist.hist_km IS NULL OR lv.live_km IS NULL OR hist.hist_km = 0 THEN NULL
            ELSE (lv.live_km - hist.hist_km) / hist.hist_km END AS rel_change
FROM lv FULL OUTER JOIN hist ON lv.time_hm = hist.time_hm
"""

# 5-minute baselines per category and day class (BD / FD of the rounded bucket).
BASELINE_BY_DAYTYPE_SQL = _BASE5 + """,
b5 AS (SELECT * FROM base_cal WHERE length_km IS NOT NULL),
s1 AS (SELECT category, weekday, bucket, new_street, time_hm, sum(length_km) AS km FROM b5 GROUP BY ALL),
s2 AS (SELECT category, weekday, time_hm, new_street, avg(km) AS km FROM s1 GROUP BY ALL),
s3 AS (SELECT category, weekday, time_hm, sum(km) AS v FROM s2 GROUP BY ALL)
SELECT category, weekday, time_hm, round_even(round(v, 9), 1) AS mean,
       round_even(round(v * 0.9, 9), 1) AS mean_m10, round_even(round(v * 1.1, 9), 1) AS mean_p10
FROM s3
"""

# Weekly peak-band typical km per street (weeks start on Monday) and the change from the week before.
STREET_WEEK_TREND_SQL = _BASE30 + """,
b AS (SELECT *, CAST(bucket AS DATE) - CAST(week AS INTEGER) AS week_start FROM base_cal
      WHERE category = '3-4-5' AND length_km IS NOT NULL),
s1 AS (SELECT week_start, bucket, new_street, time_hm, sum(length_km) AS km FROM b GROUP BY ALL),
s2 AS (SELECT week_start, time_hm, new_street, avg(km) AS km FROM s1 GROUP BY ALL),
w AS (SELECT new_street, week_start, avg(km) AS peak_km FROM s2
      WHERE time_hm BETWEEN '06:00' AND '10:00' OR time_hm BETWEEN '15:00' AND '20:00' GROUP BY ALL)
SELECT w.new_street, w.week_start, w.peak_km, p.peak_km AS prev_peak_km,
       CASE WHEN p.peak_km IS NULL OR p.peak_km = 0 THEN NULL
            ELSE (w.peak_km - p.peak_km) / p.peak_km END AS rel_change
FROM w LEFT JOIN w p ON p.new_street = w.new_street AND p.week_start = w.week_start - 7
"""

CORRIDOR_PROFILE_SQL = _BASE30 + _period() + """
SELECT c.corridor, s.time_hm, sum(s.length_km) AS length_km
FROM step2 s JOIN (SELECT DISTINCT new_street, corridor FROM corridors) c ON c.new_street = s.new_street GROUP BY ALL
"""

# Publications of a jam at most 300 s apart belong to one stretch.
JAM_DURATION_SQL = """WITH seen AS (SELECT DISTINCT jam_uuid, epoch_us(pub_utc_date) AS us FROM jams),
marked AS (SELECT *, us - lag(us) OVER (PARTITION BY jam_uuid ORDER BY us) > 300000000 AS gap FROM seen),
numbered AS (SELECT *, sum(CASE WHEN gap THEN 1 ELSE 0 END) OVER (PARTITION BY jam_uuid ORDER BY us) AS stretch FROM marked),
stretches AS (SELECT jam_uuid, stretch, max(us) - min(us) AS us FROM numbered GROUP BY ALL)
SELECT s.jam_uuid, make_timestamptz(min(s.us)) AS first_seen, make_timestamptz(max(s.us)) AS last_seen, count(*) AS n_publications,
       (max(s.us) - min(s.us)) / 1e6 AS duration_s, (SELECT max(us) FROM stretches t WHERE t.jam_uuid = s.jam_uuid) / 1e6 AS longest_stretch_s
FROM seen s GROUP BY s.jam_uuid
"""

ALIAS_REPAIR_SQL = """WITH unknown AS (
    SELECT street, count(*) AS n_rows FROM jams
    WHERE level IN (3, 4, 5) AND city = 'São Paulo' AND street IS NOT NULL AND street NOT IN (SELECT street FROM street_aliases) GROUP BY street),
keyed AS (SELECT *, trim(regexp_replace(lower(strip_accents(street)), '\\s+', ' ', 'g')) AS name FROM unknown),
lines AS (SELECT *, trim(regexp_replace(lower(strip_accents(street)), '\\s+', ' ', 'g')) AS name FROM street_aliases)
SELECT k.street, any_value(k.n_rows) AS n_rows, arg_min(l.new_street, l.line_no) AS new_street, min(l.line_no) AS line_no, count(DISTINCT l.new_street) AS n_names
FROM keyed k LEFT JOIN lines l ON l.name = k.name GROUP BY k.street
"""

CITY_ROLLOUT_SQL = """WITH known AS (
    SELECT trim(lower(strip_accents(city))) AS city_key, epoch_us(pub_utc_date) - 10800000000 AS ts_us, street, level, length, line_geojson FROM jams
    WHERE level IN (3, 4, 5) AND city IS NOT NULL AND street IS NOT NULL AND line_geojson IS NOT NULL),
one AS (SELECT * FROM known QUALIFY row_number() OVER (
    PARTITION BY city_key, ts_us, line_geojson ORDER BY street DESC, level DESC, length DESC NULLS LAST) = 1),
base AS (SELECT city_key, """ + _round_us("ts_us", 1_800_000_000) + """ AS us, street, line_geojson, avg(length) / 1000 AS km
         FROM one GROUP BY ALL HAVING avg(length) IS NOT NULL),
l1 AS (SELECT city_key, us, street, strftime(make_timestamp(us), '%H:%M') AS hm, sum(km) AS km FROM base GROUP BY ALL),
l2 AS (SELECT city_key, hm, street, avg(km) AS km FROM l1 GROUP BY ALL),
l3 AS (SELECT city_key, hm, sum(km) AS km FROM l2 GROUP BY ALL),
days AS (SELECT city_key, count(DISTINCT us // 86400000000) AS n_days, count(DISTINCT street) AS n_streets FROM base GROUP BY ALL)
SELECT city_key, any_value(n_days) AS n_days, any_value(n_streets) AS n_streets, avg(km) AS mean_km, max(km) AS peak_km,
       first(hm ORDER BY km DESC, hm) AS peak_time_hm
FROM l3 JOIN days USING (city_key) GROUP BY city_key
"""

ALIAS_DRAFT_SQL = """WITH severe AS (
    SELECT trim(lower(strip_accents(city))) AS city_key, street, count(*) AS n_rows FROM jams
    WHERE level IN (3, 4, 5) AND city IS NOT NULL AND street IS NOT NULL GROUP BY ALL),
named AS (SELECT *, upper(split_part(trim(regexp_replace(replace(strip_accents(street), '.', ''), '\\s+', ' ', 'g')), ' - ', 1)) AS new_street FROM severe),
listed AS (SELECT street, arg_min(new_street, line_no) AS listed_name FROM street_aliases GROUP BY street)
SELECT city_key, n.street, new_street, n_rows, listed_name
FROM named n LEFT JOIN listed l ON n.street = l.street AND city_key = 'sao paulo' WHERE new_street <> ''
"""

_ALL_SELECTIONS = """(SELECT category, day_type, street, hm, km FROM {steps}
    UNION ALL SELECT category, day_type, NULL, hm, sum(km) FROM {steps} GROUP BY ALL)"""

DASHBOARD_PUBLISH_SQL = _BASE30 + """,
typed AS (SELECT *, unnest(['ALL', weekday]) AS day_type FROM base_cal),
timed AS (SELECT *, unnest(CASE WHEN bucket = TIMESTAMP '2024-03-11 00:00:00' OR bucket BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-11 23:59:59'
                                THEN ['range', 'day'] ELSE ['range'] END) AS period
          FROM typed WHERE length_km IS NOT NULL AND bucket BETWEEN TIMESTAMP '2024-03-11 00:00:00' AND TIMESTAMP '2024-03-25 00:00:00'),
g1 AS (SELECT category, day_type, new_street, bucket, time_hm AS hm, coalesce(sum(length_km), 0) AS km FROM typed GROUP BY ALL),
g2 AS (SELECT category, day_type, new_street AS street, hm, avg(km) AS km FROM g1 GROUP BY ALL),
baseline AS (SELECT category, day_type, street, avg(km) AS m, stddev_samp(km) AS s FROM """ + _ALL_SELECTIONS.format(steps="g2") + """ GROUP BY ALL),
p1 AS (SELECT period, category, day_type, new_street, bucket, time_hm AS hm, sum(length_km) AS km FROM timed GROUP BY ALL),
p2 AS (SELECT period, category, day_type, new_street AS street, hm, avg(km) AS km FROM p1 GROUP BY ALL),
local AS (SELECT period, category, day_type, street, avg(km) AS m FROM (
    SELECT * FROM p2 UNION ALL SELECT period, category, day_type, NULL, hm, sum(km) FROM p2 GROUP BY ALL) GROUP BY ALL),
shown AS (SELECT DISTINCT period, category, day_type, unnest([new_street, NULL]) AS street, line_geojson FROM timed),
lines AS (SELECT DISTINCT line_geojson, CASE WHEN json_valid(line_geojson) THEN line_geojson::JSON END AS j FROM timed),
points AS (SELECT line_geojson, unnest((j -> '$.coordinates')::DOUBLE[][])[2] AS lat FROM lines
           WHERE j ->> '$.type' = 'LineString' AND json_array_length(j, '$.coordinates') >= 2),
sums AS (SELECT line_geojson, sum(lat) AS lat, count(*) AS n FROM points GROUP BY ALL),
maps AS (SELECT period, category, day_type, street, count(*) AS n_segments, sum(lat) / sum(n) AS center_lat FROM shown LEFT JOIN sums USING (line_geojson) GROUP BY ALL),
rounded AS (SELECT l.period, l.category, l.day_type, l.street, round_even(round_even(l.m, 9), 2) AS mean_local, round_even(round_even(b.m, 9), 2) AS mean_global,
                   round_even(round_even(b.s, 9), 2) AS std_global, m.n_segments, m.center_lat
            FROM local l JOIN baseline b ON (b.category, b.day_type) = (l.category, l.day_type) AND b.street IS NOT DISTINCT FROM l.street
            JOIN maps m ON (m.period, m.category, m.day_type) = (l.period, l.category, l.day_type) AND m.street IS NOT DISTINCT FROM l.street)
SELECT period, category, day_type, street AS new_street, mean_local, mean_global, std_global, mean_global - std_global AS lower, mean_global + std_global AS upper,
       CASE WHEN mean_global <> 0 THEN (mean_local - mean_global) / mean_global END AS rel_change, n_segments,
       CASE WHEN street IS NULL THEN (SELECT mpbx_center FROM region_centers WHERE region = 'São Paulo, BR') ELSE center_lat END AS center_lat
FROM rounded
"""

STREET_ALERTS_SQL = "WITH feed_jams AS (" + FEED_TO_JAMS_SQL + "), live_base AS (" + _BASE30.replace("FROM jams j", "FROM feed_jams j") + """
    SELECT * FROM base_cal), base_cal AS (""" + _BASE30 + """ SELECT * FROM base_cal),
live AS (SELECT bucket, new_street, weekday, time_hm, sum(length_km) AS km FROM live_base WHERE category = '3-4-5' AND length_km IS NOT NULL GROUP BY ALL),
past AS (SELECT bucket, new_street, weekday, time_hm, sum(length_km) AS km FROM base_cal
         WHERE category = '3-4-5' AND length_km IS NOT NULL AND bucket < TIMESTAMP '2024-04-22 00:00:00' GROUP BY ALL),
usual AS (SELECT new_street, weekday, time_hm, avg(km) AS mean_km, stddev_samp(km) AS std_km FROM past GROUP BY ALL)
SELECT bucket, new_street, km, mean_km, std_km FROM live JOIN usual USING (new_street, weekday, time_hm) WHERE km > mean_km + std_km
"""

HISTORY_ROLLOVER_SQL = "WITH feed_jams AS (" + FEED_TO_JAMS_SQL + """),
both_jams AS (SELECT pub_utc_date, city, street, level, length, line_geojson FROM jams
              UNION ALL SELECT pub_utc_date, city, street, level, length, line_geojson FROM feed_jams),
released AS (""" + BASELINE_BUILD_SQL.replace("FROM jams j", "FROM both_jams j") + "), before AS (" + BASELINE_BUILD_SQL + """)
SELECT r.category, r.time_hm, r.mean, r.mean_m10, r.mean_p10, b.mean AS old_mean
FROM released r LEFT JOIN before b ON b.category = r.category AND b.time_hm = r.time_hm
"""

LIVE_DASHBOARD_SQL = _SNAPSHOT + """,
best AS (SELECT ts_local, street, line, max({'level': level, 'length': length}) AS m FROM kept GROUP BY ALL),
live AS (SELECT ts_local, street, line, m.level AS level, m.length AS length FROM best),
today AS (SELECT *, make_timestamp(""" + _round_us("epoch_us(ts_local)", 300_000_000) + """) AS bucket5 FROM live
          WHERE length IS NOT NULL AND line IS NOT NULL),
cats AS (SELECT '3-4-5' AS category, 3 AS least UNION ALL SELECT '4-5', 4),
day AS (SELECT CAST(end_wall - INTERVAL 3 HOURS AS DATE)::TIMESTAMP AS d FROM newest),
l1 AS (SELECT category, bucket5, street, sum(length) / 1000 AS km FROM today JOIN cats ON level >= least, day
       WHERE bucket5 BETWEEN d AND d + INTERVAL 1 DAY GROUP BY ALL),
l2 AS (SELECT category, strftime(bucket5, '%H:%M') AS hm, street, avg(km) AS km FROM l1 GROUP BY ALL),
l3 AS (SELECT category, hm, sum(km) AS km FROM l2 GROUP BY ALL),
slots AS (SELECT category, max(hm) AS time_hm, arg_max(km, hm) AS length_km FROM l3 GROUP BY ALL),
points AS (SELECT level, unnest(line).y AS lat FROM snap),
centres AS (SELECT category, avg(lat) AS center_lat, count(lat) AS n_points FROM cats LEFT JOIN points ON category = '3-4-5' OR level <> 3 GROUP BY ALL)
SELECT c.category, s.time_hm, s.length_km, b.mean, CASE WHEN b.mean <> 0 THEN (s.length_km - b.mean) / b.mean END AS rel_change, c.center_lat, c.n_points
FROM centres c LEFT JOIN slots s USING (category) LEFT JOIN baseline_slots b ON b.category = c.category AND left(b.time_hm, 5) = s.time_hm
"""
