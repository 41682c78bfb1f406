"""The dataset queries in DuckDB SQL."""

from trendspark.plans.channels_sql import CHANNEL_FEATURES, LATEST_CHANNEL_STATS
from trendspark.plans.history_sql import (
    MOVING_VIDEOS,
    VALID_SAMPLES,
    TREND_OUTCOMES,
    UNTITLED_CHANGES,
)

FEATURE_TABLE = f"""
SELECT video_id, stats_seq, coalesce(title, 'Başlık Yok') AS title, start_position, end_position,
       image_emb, title_emb, channel_id, category_id, published_at AS video_published_at,
       described.* EXCLUDE (channel_id, stats_seq)
FROM ({MOVING_VIDEOS})
JOIN image_vectors USING (video_id) JOIN title_vectors USING (video_id) JOIN videos USING (video_id)
LEFT JOIN ({CHANNEL_FEATURES}) AS described USING (channel_id)
"""

LABELLED_DATASET = f"""
SELECT features.*, peak_position, trend_duration, time_to_peak, did_it_reach_the_top10
FROM ({FEATURE_TABLE}) AS features JOIN ({TREND_OUTCOMES}) USING (video_id)
"""

TRAINING_ROWS = f"""
WITH described AS (SELECT * FROM channels LEFT JOIN ({LATEST_CHANNEL_STATS}) USING (channel_id))
SELECT video_id, label, start_position, end_position, view_count AS channel_total_view_count,
       subscriber_count AS channel_subscriber_count, video_count AS channel_total_video_count,
       category_id, country AS channel_country, title_emb, image_emb
FROM ({MOVING_VIDEOS})
JOIN image_vectors USING (video_id) JOIN title_vectors USING (video_id) JOIN videos USING (video_id)
LEFT JOIN described USING (channel_id)
"""

DATASET_FUNNEL = f"""
WITH changed AS ({UNTITLED_CHANGES}),
     with_image AS (SELECT DISTINCT video_id FROM changed JOIN image_vectors USING (video_id)),
     with_title AS (SELECT video_id FROM with_image JOIN title_vectors USING (video_id)),
     with_metadata AS (SELECT video_id FROM with_title JOIN videos USING (video_id))
SELECT 1 AS stage_number, 'charted' AS stage, count(*) AS row_count, count(DISTINCT video_id) AS video_count
FROM video_stats
UNION ALL SELECT 2, 'sampled', count(*), count(DISTINCT video_id) FROM ({VALID_SAMPLES})
UNION ALL SELECT 3, 'changed', count(*), count(DISTINCT video_id) FROM changed
UNION ALL SELECT 4, 'with_image', count(*), count(DISTINCT video_id) FROM with_image
UNION ALL SELECT 5, 'with_title', count(*), count(DISTINCT video_id) FROM with_title
UNION ALL SELECT 6, 'with_metadata', count(*), count(DISTINCT video_id) FROM with_metadata
UNION ALL SELECT 7, 'with_channel', count(*), count(DISTINCT video_id) FROM ({FEATURE_TABLE})
"""

NULL_PROFILE = f"""
WITH totals AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ({FEATURE_TABLE}))
SELECT column_name, row_count, row_count - filled AS null_count, null_count / nullif(row_count, 0) AS null_share
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE row_count) INTO NAME column_name VALUE filled)
"""

LABEL_DISTRIBUTION = f"""
WITH shares AS (
    SELECT did_it_reach_the_top10 AS label, count(*) AS row_count, count(DISTINCT video_id) AS video_count,
           count(*) / sum(count(*)) OVER () AS share
    FROM ({LABELLED_DATASET}) GROUP BY label
)
SELECT *, count(*) OVER () = 2 AS trainable, trainable AND min(share) OVER () > 0.05 AS stratifiable FROM shares
"""
