"""DuckDB SQL equivalents of the incremental queries, computed by diffing two full rebuilds."""

from trendspark.plans.datasets_sql import TRAINING_ROWS
from trendspark.plans.history_sql import UNTITLED_CHANGES

_CUTOFF = "TIMESTAMPTZ '2025-02-01 00:00:00Z'"
_COMPARED_COLUMNS = "* EXCLUDE (category_id, channel_country, title_emb, image_emb)"

CHANGE_LOG_MERGE = f"""
WITH first_delivery AS (
    SELECT * FROM video_stats
    QUALIFY count(*) FILTER (updated_at >= {_CUTOFF}) OVER (ORDER BY seq) = 0
), earlier AS ({UNTITLED_CHANGES.replace("video_stats", "first_delivery")}), later AS ({UNTITLED_CHANGES})
SELECT later.*,
       CASE WHEN earlier.seq IS NULL THEN 'inserted' WHEN earlier = later THEN 'unchanged' ELSE 'updated' END AS action
FROM later LEFT JOIN earlier ON earlier.seq = later.seq
UNION ALL
SELECT earlier.*, 'deleted' FROM earlier ANTI JOIN later USING (seq)
"""

_INITIAL_TRAINING_ROWS = TRAINING_ROWS.replace("video_stats", "first_samples").replace(
    "channel_statistics_log", "first_snapshots"
)
TRAINING_UPSERT = f"""
WITH first_samples AS (SELECT * FROM video_stats WHERE updated_at < {_CUTOFF}),
     first_snapshots AS (SELECT * FROM channel_statistics_log WHERE logged_at < {_CUTOFF}),
     earlier AS (SELECT {_COMPARED_COLUMNS} FROM ({_INITIAL_TRAINING_ROWS})),
     later AS (SELECT {_COMPARED_COLUMNS} FROM ({TRAINING_ROWS}))
SELECT later.*, earlier.label AS previous_label,
       CASE WHEN earlier.video_id IS NULL THEN 'inserted'
            WHEN earlier IS NOT DISTINCT FROM later THEN 'unchanged' ELSE 'updated' END AS action
FROM later LEFT JOIN earlier ON earlier.video_id = later.video_id
"""
