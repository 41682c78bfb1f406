"""DuckDB SQL equivalents of the rank history queries, written for simplicity rather than scale."""

VALID_SAMPLES = """
SELECT * FROM video_stats
WHERE video_id IS NOT NULL AND current_position IS NOT NULL AND updated_at IS NOT NULL
"""

UNTITLED_CHANGES = f"""
WITH run_starts AS (
    SELECT * FROM ({VALID_SAMPLES})
    QUALIFY current_position IS DISTINCT FROM
        lag(current_position) OVER (PARTITION BY video_id ORDER BY updated_at, seq)
), changes AS (
    SELECT seq, video_id, updated_at AS change_timestamp, current_position AS new_position,
           lag(current_position) OVER history AS previous_position,
           lag(updated_at) OVER history AS previous_timestamp
    FROM run_starts
    WINDOW history AS (PARTITION BY video_id ORDER BY updated_at, seq)
)
SELECT *,
       round_even((epoch_us(change_timestamp) - epoch_us(previous_timestamp)) / 36e6, 0) / 100
           AS hours_since_last_change
FROM changes WHERE previous_position IS NOT NULL
"""

POSITION_CHANGES = f"""
SELECT seq, video_id, coalesce(title, 'Başlık Yok') AS title, changes.* EXCLUDE (seq, video_id)
FROM ({UNTITLED_CHANGES}) AS changes LEFT JOIN videos USING (video_id)
"""

RANK_HISTORY = """
SELECT seq, video_id, title, current_position, updated_at,
       CASE WHEN video_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY video_id ORDER BY updated_at NULLS FIRST, seq) END AS history_number
FROM video_stats LEFT JOIN videos USING (video_id)
"""

TREND_SERIES = rf"""
SELECT video_id, row_number() OVER (PARTITION BY video_id ORDER BY updated_at, seq) AS point_number,
       updated_at, current_position,
       CASE WHEN length(title) > 80 THEN left(title, 80) || '...' ELSE coalesce(title, 'Başlık Yok') END AS caption,
       regexp_replace(video_id, '[^\pL\pN]', '_', 'g') || '_trend.png' AS chart_name
FROM ({VALID_SAMPLES}) LEFT JOIN videos USING (video_id)
QUALIFY count(*) OVER (PARTITION BY video_id) > 1
"""

MOVING_VIDEOS = f"""
SELECT video_id,
       first(current_position ORDER BY updated_at, seq) AS start_position,
       last(current_position ORDER BY updated_at, seq) AS end_position,
       min(current_position) AS peak_position,
       (min(current_position) <= 10)::INT AS label
FROM ({VALID_SAMPLES}) GROUP BY video_id HAVING count(DISTINCT current_position) > 1
"""

TREND_OUTCOMES = f"""
WITH timing AS (
    SELECT video_id, count(DISTINCT previous_timestamp) AS trend_duration,
           epoch_us(first(previous_timestamp ORDER BY new_position, previous_timestamp))
               - epoch_us(min(previous_timestamp)) AS micros_to_peak
    FROM ({UNTITLED_CHANGES}) GROUP BY video_id
)
SELECT video_id, start_position, end_position, peak_position, trend_duration,
       (micros_to_peak // 86400000000)::INT AS time_to_peak, label AS did_it_reach_the_top10
FROM ({MOVING_VIDEOS}) JOIN timing USING (video_id)
"""

TREND_DYNAMICS = f"""
WITH moves AS (
    SELECT video_id, previous_position::BIGINT - new_position AS rise,
           epoch_us(change_timestamp) - epoch_us(previous_timestamp) AS micros
    FROM ({UNTITLED_CHANGES})
)
SELECT video_id, start_position, end_position,
       sum(rise)::BIGINT AS net_change,
       sum(micros) / 3.6e9 AS total_hours,
       net_change / nullif(total_hours, 0) AS avg_hourly_change,
       coalesce(sum(rise) FILTER (rise > 0), 0)::BIGINT AS total_rise_steps,
       coalesce(sum(-rise) FILTER (rise < 0), 0)::BIGINT AS total_fall_steps,
       count(*) FILTER (rise > 0) AS rise_count,
       count(*) FILTER (rise < 0) AS fall_count,
       total_rise_steps / nullif(sum(micros) FILTER (rise > 0) / 3.6e9, 0) AS avg_rise_speed,
       total_fall_steps / nullif(sum(micros) FILTER (rise < 0) / 3.6e9, 0) AS avg_fall_speed
FROM moves JOIN ({MOVING_VIDEOS}) USING (video_id)
GROUP BY video_id, start_position, end_position
"""

PEAK_FROM_SAMPLES = f"""
SELECT video_id, count(*) AS sample_count, min(current_position) AS peak_position,
       first(updated_at ORDER BY current_position, updated_at) AS peak_at,
       min(updated_at) AS first_seen, max(updated_at) AS last_seen,
       (peak_position <= 10)::INT AS did_it_reach_the_top10,
       count(DISTINCT current_position) > 1 AS has_changes
FROM ({VALID_SAMPLES}) GROUP BY video_id
"""

CURRENT_LABELS = f"""
SELECT video_id, min(updated_at) AS first_seen,
       last(current_position ORDER BY updated_at, seq) AS latest_position,
       min(current_position) AS peak_position, (peak_position <= 10)::INT AS did_it_reach_the_top10,
       min(updated_at) FILTER (current_position <= 10) AS first_top_ten_at
FROM ({VALID_SAMPLES}) GROUP BY video_id
"""
