"""DuckDB SQL equivalents of the exact (non-approximate) evaluation queries."""

from trendspark.plans.history_sql import VALID_SAMPLES

LABELLED_PREDICTIONS = f"""
WITH outcomes AS (SELECT video_id, bool_or(current_position <= 10)::INT AS actual FROM ({VALID_SAMPLES}) GROUP BY video_id)
SELECT model_name, probability, actual, (probability > 0.5)::INT AS predicted
FROM prediction_log JOIN outcomes USING (video_id)
WHERE NOT isnan(probability) AND probability BETWEEN 0 AND 1
"""

MODEL_SCORECARD = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY probability)
              + (count(*) OVER (PARTITION BY model_name, probability) - 1) / 2 AS mean_rank
    FROM ({LABELLED_PREDICTIONS})
)
SELECT model_name, count(*) AS scored_rows, sum(actual)::BIGINT AS positives,
       avg((actual = predicted)::INT) AS accuracy,
       (sum(actual * mean_rank) - positives * (positives + 1) / 2)
           / nullif(positives * (scored_rows - positives), 0) AS roc_auc
FROM ranked GROUP BY model_name
"""

CONFUSION_MATRIX = f"""
SELECT model_name, cell // 2 AS actual, cell % 2 AS predicted, count(*) FILTER (cell = own_cell) AS row_count
FROM (SELECT model_name, 2 * actual + predicted AS own_cell, unnest([0, 1, 2, 3]) AS cell FROM ({LABELLED_PREDICTIONS}))
GROUP BY model_name, cell
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, label, count(*) FILTER (actual = label) AS n,
           count(*) FILTER (actual = label AND predicted = label) AS hits,
           coalesce(hits / nullif(count(*) FILTER (predicted = label), 0), 0) AS p,
           coalesce(hits / nullif(n, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS label FROM ({LABELLED_PREDICTIONS})) GROUP BY model_name, label
)
SELECT model_name, label::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, n AS support
FROM classes
UNION ALL
SELECT model_name, 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)::BIGINT
FROM classes GROUP BY model_name
"""

ROC_CURVE = f"""
WITH points AS (
    SELECT DISTINCT model_name, dense_rank() OVER from_top AS point_number, probability AS threshold,
           sum(1 - actual) OVER from_top / sum(1 - actual) OVER model AS fpr,
           sum(actual) OVER from_top / sum(actual) OVER model AS tpr
    FROM ({LABELLED_PREDICTIONS})
    WINDOW model AS (PARTITION BY model_name), from_top AS (PARTITION BY model_name ORDER BY probability DESC)
    QUALIFY min(actual) OVER model < max(actual) OVER model
)
SELECT * FROM points UNION ALL SELECT DISTINCT model_name, 0, NULL, 0, 0 FROM points
"""

POTENTIAL_BAND_OUTCOMES = f"""
SELECT model_name,
       CASE WHEN probability > 0.65 THEN 'high' WHEN probability > 0.40 THEN 'medium' ELSE 'low' END AS band,
       count(*) AS scored_rows, sum(actual)::BIGINT AS positives, avg(actual) AS top_ten_rate,
       avg(probability) AS mean_probability
FROM ({LABELLED_PREDICTIONS}) GROUP BY model_name, band
"""
