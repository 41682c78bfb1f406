"""DuckDB SQL equivalents of the feature importance report queries."""

_TRIM_PATTERN = r"^[\pZ\x09-\x0d\x1c-\x1f\x{85}]+|[\pZ\x09-\x0d\x1c-\x1f\x{85}]+$"

IMPORTANCE_SCORES = rf"""
WITH lines AS (
    SELECT file_name, unnest(all_lines) AS line, generate_subscripts(all_lines, 1)::INT AS line_number
    FROM (SELECT file_name, regexp_split_to_array(content, '\r\n|\r|\n') AS all_lines FROM importance_reports)
), parsed AS (
    SELECT *, string_split(regexp_replace(line, '{_TRIM_PATTERN}', '', 'g'), ': ') AS parts,
           regexp_replace(parts[2], '{_TRIM_PATTERN}', '', 'g') AS score_text,
           try_cast(score_text AS DOUBLE) AS score
    FROM lines WHERE line_number > 2
)
SELECT file_name, parts[1] AS feature, score, line_number
FROM parsed
WHERE len(parts) = 2 AND isfinite(score) AND regexp_full_match(score_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
QUALIFY line_number = max(line_number) OVER (PARTITION BY file_name, parts[1])
"""

TOP_FEATURES = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY abs(score) DESC, feature)::INT AS importance_rank,
       feature, score
FROM ({IMPORTANCE_SCORES}) QUALIFY importance_rank <= 50
"""

KEPT_FEATURES = f"""
WITH available AS (
    SELECT file_name, unnest(
        ['num__total_hours', 'num__total_rise_steps', 'num__total_fall_steps', 'num__pca1', 'num__pca2',
         'num__channel_total_view_count', 'num__channel_subscriber_count', 'num__channel_total_video_count']
        || ['num__title_emb_' || i FOR i IN range(64)] || ['cat__thumbnail_cluster_' || i FOR i IN range(1, 10)]
    ) AS feature
    FROM importance_reports
)
SELECT file_name, feature, row_number() OVER (PARTITION BY file_name ORDER BY feature)::INT AS feature_number, score
FROM available LEFT JOIN ({IMPORTANCE_SCORES}) USING (file_name, feature)
WHERE score > 0 OR feature IN ('num__pca1', 'num__pca2')
"""

MODALITY_IMPORTANCE = f"""
SELECT file_name,
       CASE WHEN contains(feature, 'title_emb') THEN 'title'
            WHEN contains(feature, 'image_emb') OR contains(feature, 'thumbnail_cluster')
                 OR feature IN ('num__pca1', 'num__pca2') THEN 'thumbnail'
            WHEN contains(feature, 'channel_') THEN 'channel'
            ELSE 'other' END AS modality,
       count(*) AS feature_count, count(*) FILTER (score <> 0) AS used_features, sum(abs(score)) AS total_importance,
       sum(abs(score)) / nullif(sum(sum(abs(score))) OVER (PARTITION BY file_name), 0) AS importance_share
FROM ({IMPORTANCE_SCORES}) GROUP BY file_name, modality
"""
