"""The channel and category queries in DuckDB SQL."""

from trendspark.plans.history_sql import MOVING_VIDEOS, TREND_DYNAMICS, TREND_OUTCOMES

LATEST_CHANNEL_STATS = """
SELECT channel_id, seq, logged_at, view_count, subscriber_count, video_count,
       count(*) OVER (PARTITION BY channel_id, logged_at) AS tied_rows
FROM channel_statistics_log WHERE channel_id IS NOT NULL AND logged_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY logged_at DESC, seq DESC) = 1
"""

CHANNEL_FEATURES = r"""
WITH latest AS (
    SELECT * FROM channel_statistics_log QUALIFY logged_at = max(logged_at) OVER (PARTITION BY channel_id)
), parsed AS (
    SELECT *, regexp_extract(
        trim(published_at, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?)?$',
        ['day', 'clock', 'zone']
    ) AS parts
    FROM channels
), aged AS (
    SELECT *, epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00Z') - epoch_us(try_cast(
        parts.day || ' ' || coalesce(nullif(parts.clock, ''), '00:00:00') || coalesce(nullif(parts.zone, ''), 'Z')
        AS TIMESTAMPTZ
    )) AS age_micros
    FROM parsed
)
SELECT channel_id, seq AS stats_seq, title AS channel_main_title, published_at AS channel_published_at,
       country AS channel_country, view_count AS channel_total_view_count,
       subscriber_count AS channel_subscriber_count, video_count AS channel_total_video_count,
       logged_at AS channel_stats_timestamp,
       (CASE WHEN age_micros >= 0 THEN age_micros // 86400000000 END)::INT AS channel_age_days,
       view_count / nullif(subscriber_count, 0) AS channel_views_per_subscriber,
       video_count / nullif(subscriber_count, 0) AS channel_videos_per_subscriber
FROM aged LEFT JOIN latest USING (channel_id)
"""

CURRENT_CHANNEL_FEATURES = f"""
SELECT * EXCLUDE (channel_published_at, channel_age_days) FROM ({CHANNEL_FEATURES})
QUALIFY stats_seq = max(stats_seq) OVER (PARTITION BY channel_id)
"""

_VIDEO_METRICS = f"""
SELECT video_id, channel_id, category_id, peak_position, time_to_peak, net_change, total_hours,
       did_it_reach_the_top10 AS label
FROM ({TREND_OUTCOMES}) JOIN ({TREND_DYNAMICS}) USING (video_id) LEFT JOIN videos USING (video_id)
"""

CHANNEL_TREND_SUMMARY = f"""
SELECT channel_id, subscriber_count, count(video_id) AS video_count, count(*) FILTER (label = 1) AS top_ten_videos,
       min(peak_position) AS best_position, first(video_id ORDER BY peak_position, video_id) AS best_video_id,
       coalesce(sum(total_hours), 0) AS total_hours
FROM channels LEFT JOIN ({LATEST_CHANNEL_STATS}) USING (channel_id) LEFT JOIN ({_VIDEO_METRICS}) USING (channel_id)
GROUP BY channel_id, subscriber_count
"""

SUCCESS_BY_CHANNEL_SIZE = f"""
SELECT CASE WHEN subscriber_count IS NULL THEN 'unknown'
            WHEN subscriber_count < 10000 THEN 'under_10k'
            WHEN subscriber_count < 100000 THEN 'under_100k'
            WHEN subscriber_count < 1000000 THEN 'under_1m'
            WHEN subscriber_count < 10000000 THEN 'under_10m'
            ELSE '10m_or_more' END AS size_class,
       count(DISTINCT channel_id) AS channel_count, count(*) AS video_count, sum(label)::BIGINT AS top_ten_videos,
       avg(label) AS top_ten_rate, median(peak_position::DOUBLE) AS median_peak_position
FROM ({MOVING_VIDEOS}) LEFT JOIN videos USING (video_id) LEFT JOIN ({LATEST_CHANNEL_STATS}) USING (channel_id)
GROUP BY size_class
"""

CATEGORY_TREND_REPORT = f"""
SELECT CASE grouping(category_id) WHEN 1 THEN 'overall' ELSE 'category' END AS scope, category_id,
       count(*) AS video_count, count(*) FILTER (label = 1) AS top_ten_videos, avg(label) AS top_ten_rate,
       avg(peak_position) AS mean_peak_position, avg(time_to_peak) AS mean_time_to_peak,
       avg(net_change) AS mean_net_change, avg(total_hours) AS mean_total_hours
FROM ({_VIDEO_METRICS})
GROUP BY ROLLUP (category_id) HAVING grouping(category_id) = 1 OR category_id IS NOT NULL
"""

STATS_AT_PUBLICATION = """
SELECT video_id, videos.channel_id, published_at AS video_published_at, seq AS stats_seq,
       logged_at AS channel_stats_timestamp, view_count AS channel_total_view_count,
       subscriber_count AS channel_subscriber_count, video_count AS channel_total_video_count
FROM videos LEFT JOIN channel_statistics_log AS log ON log.channel_id = videos.channel_id AND logged_at <= published_at
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY logged_at DESC, seq DESC) = 1
"""

FIRST_CHANNEL_FEATURES = (
    f"FROM ({CHANNEL_FEATURES}) ORDER BY channel_id, stats_seq NULLS FIRST LIMIT 5"
)
