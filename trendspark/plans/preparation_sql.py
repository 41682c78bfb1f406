"""DuckDB SQL equivalents of the feature preprocessing queries, excluding PCA."""

from trendspark.plans.datasets_sql import TRAINING_ROWS

SPLIT_ROWS = f"""
SELECT *,
       CASE WHEN row_number() OVER (PARTITION BY label ORDER BY md5('42:' || video_id), video_id)
                 <= round(count(*) OVER (PARTITION BY label) / 5)
            THEN 'test' ELSE 'train' END AS split
FROM ({TRAINING_ROWS})
"""

STRATIFIED_SPLIT = f"SELECT video_id, label, split FROM ({SPLIT_ROWS})"

CLASS_WEIGHTS = f"""
WITH train AS (
    SELECT video_id, label, sum(label) OVER () AS positives, sum(1 - label) OVER () AS negatives
    FROM ({SPLIT_ROWS}) WHERE split = 'train'
)
SELECT video_id, label,
       CASE WHEN label = 1 AND negatives > 0 THEN negatives / positives ELSE 1 END AS boosting_weight,
       (positives + negatives) / (2 * count(*) OVER (PARTITION BY label)) AS balanced_weight
FROM train
"""

# One row per video and feature, plus per-feature statistics computed on the training split.
_INPUT_CTES = f"""
split_rows AS ({SPLIT_ROWS}),
numbers AS (
    SELECT video_id, split, label, unnest(names) AS feature, unnest(raw) AS x, unnest(range(len(raw))) AS slot
    FROM (
        SELECT *,
               ['start_position', 'end_position', 'channel_total_view_count', 'channel_subscriber_count',
                'channel_total_video_count']
                   || ['title_emb_' || i FOR i IN range(len(title_emb))]
                   || ['image_emb_' || i FOR i IN range(len(image_emb))] AS names,
               [start_position, end_position, channel_total_view_count, channel_subscriber_count,
                channel_total_video_count]::DOUBLE[] || title_emb::DOUBLE[] || image_emb::DOUBLE[] AS raw
        FROM split_rows
    )
),
categories AS (
    SELECT video_id, split, unnest(['category_id', 'channel_country']) AS feature,
           unnest([category_id, channel_country]) AS x
    FROM split_rows
),
medians AS (
    SELECT feature, median(x) AS middle, count(*) - count(x) AS null_count
    FROM numbers WHERE split = 'train' GROUP BY feature
),
vocabularies AS (
    SELECT feature, first(x ORDER BY n DESC, x) FILTER (x IS NOT NULL) AS commonest,
           coalesce(list(x ORDER BY x) FILTER (x IS NOT NULL), []) AS entries,
           coalesce(sum(n) FILTER (x IS NULL), 0)::BIGINT AS null_count
    FROM (SELECT feature, x, count(*) AS n FROM categories WHERE split = 'train' GROUP BY ALL) GROUP BY feature
),
standardized AS (
    SELECT video_id, split, label, list(z ORDER BY slot) AS features
    FROM (
        SELECT *,
               CASE WHEN min(learnt) OVER input = max(learnt) OVER input THEN 0
                    ELSE (filled - avg(learnt) OVER input) / stddev_pop(learnt) OVER input END AS z
        FROM (
            SELECT *, coalesce(x, middle, 0) AS filled, CASE WHEN split = 'train' THEN filled END AS learnt
            FROM numbers JOIN medians USING (feature) WHERE slot >= 2
        )
        WINDOW input AS (PARTITION BY feature)
    )
    GROUP BY ALL
),
encoded AS (
    SELECT video_id, feature, category, coalesce(list_contains(entries, category), false) AS known,
           [(entry IS NOT DISTINCT FROM category)::INT FOR entry IN entries[2:]] AS indicators
    FROM (SELECT *, coalesce(x, commonest) AS category FROM categories JOIN vocabularies USING (feature))
)
"""

FEATURE_DEFAULTS = f"""
WITH {_INPUT_CTES}
SELECT feature, 'numeric' AS role, middle AS numeric_default, NULL::VARCHAR AS category_default, null_count
FROM medians
UNION ALL
SELECT feature, 'categorical', NULL, commonest, null_count FROM vocabularies
"""

IMPUTED_FEATURES = f"""
WITH {_INPUT_CTES},
counters AS (
    SELECT video_id, split, list(coalesce(x, middle, 0) ORDER BY slot) AS n, count(*) - count(x) AS number_gaps
    FROM numbers JOIN medians USING (feature) WHERE slot BETWEEN 2 AND 4 GROUP BY ALL
),
words AS (
    SELECT video_id, list(coalesce(x, commonest) ORDER BY feature) AS w, count(*) - count(x) AS word_gaps
    FROM categories JOIN vocabularies USING (feature) GROUP BY ALL
)
SELECT video_id, split, n[1] AS channel_total_view_count, n[2] AS channel_subscriber_count,
       n[3] AS channel_total_video_count, w[1] AS category_id, w[2] AS channel_country,
       (number_gaps + word_gaps)::INT AS missing_count
FROM counters JOIN words USING (video_id)
"""

STANDARDIZED_FEATURES = f"WITH {_INPUT_CTES} SELECT * FROM standardized"

ONE_HOT_CATEGORIES = f"WITH {_INPUT_CTES} SELECT * FROM encoded"

ASSEMBLED_FEATURES = f"""
WITH {_INPUT_CTES},
flags AS (
    SELECT video_id, flatten(list(indicators ORDER BY feature))::DOUBLE[] AS indicators,
           list('cat__' || feature || '_' || category ORDER BY feature) FILTER (1 IN indicators) AS active
    FROM encoded GROUP BY video_id
)
SELECT video_id, split, label, len(features || indicators)::INT AS width, features || indicators AS features,
       coalesce(active, []) AS active_categories
FROM standardized JOIN flags USING (video_id)
"""
