"""DuckDB reference queries for the temperature jobs."""

from lakestage.functions.duckdb_sql import (
    parse_day_first_timestamp,
    lower_ascii,
    parse_number,
    null_if_missing,
    strip,
)

_SIDE = lower_ascii(strip("in_out"))

_READINGS = f"""(
    SELECT DISTINCT *, {_SIDE} AS side
    FROM warehouse_temperature
    WHERE room_id IS NOT NULL AND noted_date IS NOT NULL AND isfinite(temp)
      AND side IN ('in', 'out')
)"""

_MAX_TEMPS = f"(SELECT room_id, side, noted_date, max(temp) AS temp FROM {_READINGS} GROUP BY ALL)"

ACCEPTED_RAW_READINGS = f"""
SELECT source_file, line_no, received_at, {null_if_missing(strip("id"))} AS id,
       {null_if_missing("room_id")} AS room_id, {parse_day_first_timestamp("noted_date")} AS noted_date,
       {parse_number("temp")} AS temp, {null_if_missing("in_out")} AS in_out
FROM temperature_rows
WHERE {null_if_missing("temp")} IS NULL OR {parse_number("temp")} IS NOT NULL
"""

RAW_SENSOR_READINGS = f"""
SELECT *, {_SIDE} AS side
FROM ({ACCEPTED_RAW_READINGS})
WHERE room_id IS NOT NULL AND temp IS NOT NULL AND side IN ('in', 'out')
"""

STRUCTURE_TEMPERATURES = f"""
SELECT source_file, line_no, {strip(null_if_missing("id"))} AS id, {null_if_missing("room_id")} AS room_id,
       {parse_day_first_timestamp("noted_date")} AS noted_date, {null_if_missing("temp")} AS temp,
       {null_if_missing("in_out")} AS in_out
FROM temperature_rows
"""

TEMPERATURE_FILE_QUALITY = f"""
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER ({null_if_missing(strip("id"))} IS NULL) AS missing_ids,
       count(*) FILTER ({null_if_missing("noted_date")} IS NULL) AS missing_times,
       count({null_if_missing("noted_date")}) FILTER (noted IS NULL) AS bad_times,
       count({null_if_missing("temp")}) FILTER ({parse_number("temp")} IS NULL) AS bad_temps,
       count(*) - count(DISTINCT [id, room_id, noted_date, temp, in_out]) AS repeated_rows,
       count(*) FILTER (noted < received_at - INTERVAL 48 HOUR) AS late_rows,
       min(noted) AS first_noted, max(noted) AS last_noted
FROM (SELECT *, {parse_day_first_timestamp("noted_date")} AS noted FROM temperature_rows)
GROUP BY source_file
"""

REPAIR_RESET_CLOCKS = f"""
WITH timed AS (
    SELECT source_file, line_no, room_id, noted_date, {parse_day_first_timestamp("noted_date")} AS noted,
           coalesce(noted >= received_at - INTERVAL 365 DAY, false) AS is_believable
    FROM temperature_rows
    WHERE {null_if_missing("room_id")} IS NOT NULL
),
anchors AS (FROM timed WHERE is_believable)
SELECT t.source_file, t.line_no, t.room_id, t.noted_date,
       CASE WHEN date_diff('minute', b.noted, a.noted) BETWEEN 0 AND 120 THEN b.noted + to_minutes(
           date_diff('minute', b.noted, a.noted) * (t.line_no - b.line_no)
           // (a.line_no - b.line_no)
       ) END AS estimated_at
FROM timed t
ASOF LEFT JOIN anchors b
  ON b.source_file = t.source_file AND b.room_id = t.room_id AND t.line_no > b.line_no
ASOF LEFT JOIN anchors a
  ON a.source_file = t.source_file AND a.room_id = t.room_id AND t.line_no < a.line_no
WHERE NOT t.is_believable
"""

MERGE_CORRECTED_READINGS = f"""
WITH winners AS (
    SELECT id, room_id, noted_date, temp, in_out
    FROM ({ACCEPTED_RAW_READINGS})
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY received_at DESC, source_file DESC, line_no DESC
    ) = 1
)
FROM warehouse_temperature ANTI JOIN winners USING (id) UNION ALL FROM winners
"""

CONFLICTING_READING_IDS = """
SELECT id, count(DISTINCT (room_id, noted_date, temp, in_out)) AS n_versions, count(*) AS n_rows,
       concat_ws(',',
           CASE WHEN count(DISTINCT [room_id]) > 1 THEN 'room_id' END,
           CASE WHEN count(DISTINCT [noted_date]) > 1 THEN 'noted_date' END,
           CASE WHEN count(DISTINCT [temp]) > 1 THEN 'temp' END,
           CASE WHEN count(DISTINCT [in_out]) > 1 THEN 'in_out' END
       ) AS differing
FROM warehouse_temperature
WHERE id IS NOT NULL
GROUP BY id
HAVING n_versions > 1
"""

ROOM_DAILY_TEMPERATURE = f"""
SELECT room_id, side, noted_date::DATE AS noted_day, count(*) AS n_readings, min(temp) AS min_temp,
       max(temp) AS max_temp, avg(temp) AS mean_temp, median(temp) AS median_temp
FROM {_READINGS}
GROUP BY ALL
"""

INSIDE_OUTSIDE_GAP = f"""
WITH highest AS {_MAX_TEMPS}
SELECT i.room_id, i.noted_date, i.temp AS inside_temp, max(o.noted_date) AS outside_at,
       arg_max(o.temp, o.noted_date) AS outside_temp, i.temp - outside_temp AS gap
FROM highest i LEFT JOIN highest o
  ON o.room_id = i.room_id AND o.side = 'out'
 AND o.noted_date BETWEEN i.noted_date - INTERVAL 60 MINUTE AND i.noted_date
WHERE i.side = 'in'
GROUP BY i.room_id, i.noted_date, i.temp
"""

HEAT_EXCURSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        lag(temp) OVER in_order <= 30
        OR noted_date > lag(noted_date) OVER in_order + INTERVAL 60 MINUTE, true
    ) AS starts
    FROM {_MAX_TEMPS}
    WHERE side = 'in'
    WINDOW in_order AS (PARTITION BY room_id ORDER BY noted_date)
),
runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY room_id ORDER BY noted_date) AS run
    FROM marked WHERE temp > 30
)
SELECT room_id, min(noted_date) AS started_at, max(noted_date) AS ended_at, count(*) AS n_times,
       max(temp) AS peak_temp
FROM runs
GROUP BY room_id, run
"""

SENSOR_SILENCES = """
SELECT room_id, lag(noted_date) OVER (PARTITION BY room_id ORDER BY noted_date) AS silent_from,
       noted_date AS silent_to, date_sub('minute', silent_from, noted_date) AS silent_minutes
FROM warehouse_temperature
WHERE room_id IS NOT NULL AND noted_date IS NOT NULL
QUALIFY noted_date > silent_from + INTERVAL 120 MINUTE
"""

TEMPERATURE_SPIKES = f"""
SELECT *, median(temp) OVER before AS baseline, temp - baseline AS deviation
FROM (SELECT DISTINCT room_id, side, noted_date, temp FROM {_READINGS})
WINDOW before AS (
    PARTITION BY room_id, side ORDER BY noted_date, temp ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
)
QUALIFY count(*) OVER before = 5 AND abs(deviation) > 10
"""

HOURLY_TEMPERATURE_GRID = f"""
SELECT room_id, side, date_trunc('hour', noted_date) + to_hours(hours_carried) AS hour_start,
       temp, noted_date, hours_carried
FROM (SELECT *, unnest([0, 1, 2, 3]) AS hours_carried FROM {_MAX_TEMPS})
QUALIFY row_number() OVER (PARTITION BY room_id, side, hour_start ORDER BY noted_date DESC) = 1
"""

HELD_OUT_HOURS = f"""
WITH readings AS (SELECT *, noted_date >= TIMESTAMP '2026-02-23' AS held_out FROM {_READINGS})
FROM (
    SELECT room_id, side, date_trunc('hour', noted_date) AS hour_start, avg(temp) AS actual_temp
    FROM readings WHERE held_out GROUP BY ALL
) JOIN (
    SELECT room_id, side, avg(temp) AS baseline_temp FROM readings WHERE NOT held_out GROUP BY ALL
) USING (room_id, side)
"""

READINGS_TO_CLASSIFY = f"""
SELECT DISTINCT *, CASE WHEN {_SIDE} IN ('in', 'out') THEN {_SIDE} END AS side,
       noted_date >= TIMESTAMP '2026-02-23' AS held_out
FROM warehouse_temperature
WHERE room_id IS NOT NULL AND noted_date IS NOT NULL AND isfinite(temp)
"""

ROOM_CLIMATES = f"""
SELECT room_id, median(temp) FILTER (hour(noted_date) BETWEEN 6 AND 17) AS day_temp,
       median(temp) FILTER (hour(noted_date) NOT BETWEEN 6 AND 17) AS night_temp
FROM {_READINGS}
WHERE side = 'in'
GROUP BY room_id
HAVING day_temp IS NOT NULL AND night_temp IS NOT NULL
"""
