"""DuckDB SQL equivalents of the title and embedding queries."""

from trendspark.plans.history_sql import TREND_OUTCOMES

CLEAN_TITLES = r"""
WITH unlinked AS (
    SELECT video_id, regexp_replace(
        regexp_replace(lower(coalesce(title, '')), '(http|www)[^\pZ\x09-\x0d\x1c-\x1f\x{85}]+', '', 'g'),
        '[\x09-\x0d\x1c-\x1f]', ' ', 'g'
    ) AS words
    FROM videos
)
SELECT video_id,
       trim(regexp_replace(regexp_replace(words, '[^a-z0-9 ]', '', 'g'), ' +', ' ', 'g')) AS clean_title,
       trim(regexp_replace(regexp_replace(words, '[^a-z0-9çğıöşü ]', '', 'g'), ' +', ' ', 'g')) AS clean_title_turkish
FROM unlinked
"""

TITLE_FEATURES = f"""
WITH hashed AS (
    SELECT video_id, clean_title, [sha256(word) FOR word IN string_split(clean_title, ' ')[:512] IF word <> ''] AS hex
    FROM ({CLEAN_TITLES})
)
SELECT video_id, clean_title, len(hex)::INT AS token_count,
       [coalesce(list_avg([('0x' || substr(digest, 2 * i + 1, 2))::INT FOR digest IN hex]) / 255, 0)
        FOR i IN range(32)] AS title_emb
FROM hashed
"""

TITLE_WORD_REPORT = f"""
WITH taken AS (
    SELECT *, did_it_reach_the_top10 AS label, count(*) OVER () AS n, sum(label) OVER () AS hits
    FROM ({TREND_OUTCOMES}) JOIN ({CLEAN_TITLES}) USING (video_id)
), cells AS (
    SELECT word, n, sum(label) AS a, sum(1 - label) AS b, hits - a AS c, n - hits - b AS d, avg(peak_position) AS peak
    FROM (SELECT *, unnest(list_distinct(string_split(clean_title_turkish, ' '))) AS word FROM taken)
    WHERE word <> '' GROUP BY word, n, hits
)
SELECT word, (a + b)::BIGINT AS video_count, a::BIGINT AS top_ten_videos, a / (a + b) AS top_ten_rate,
       top_ten_rate / nullif((a + c) / n, 0) AS lift,
       n * (a * d - b * c) ** 2 / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
       peak AS mean_peak_position
FROM cells
"""

ALL_VECTORS = """
SELECT 'title' AS modality, video_id, len(title_emb)::INT AS width, title_emb AS embedding FROM title_vectors
UNION ALL
SELECT 'image', video_id, len(image_emb)::INT, image_emb FROM image_vectors
"""
