"""DuckDB SQL equivalents of the thumbnail queries that do not require image decoding."""

IMAGE_FILES = """
SELECT file_name, split_part(file_name, '.', 1) AS video_id, octet_length(content) AS byte_count
FROM thumbnail_files WHERE ends_with(file_name, '.jpg')
"""

THUMBNAIL_RECONCILIATION = f"""
WITH charted AS (SELECT video_id FROM video_stats WHERE video_id IS NOT NULL),
     filed AS (SELECT video_id FROM ({IMAGE_FILES}))
SELECT video_id, 'missing' AS problem FROM (FROM charted EXCEPT FROM filed)
UNION ALL
SELECT video_id, 'orphan' FROM (FROM filed EXCEPT FROM charted)
"""

THUMBNAIL_DOWNLOAD = r"""
WITH answers AS (
    SELECT video_id, status_code, coalesce(content, ''::BLOB) AS body,
           CASE WHEN regexp_full_match(coalesce(thumbnail_maxres, ''), '[\pZ\x09-\x0d\x{85}]*') THEN 'skipped'
                WHEN status_code IS NULL THEN 'no_connection'
                WHEN elapsed_ms > 10000 THEN 'timeout'
                WHEN status_code <> 200 THEN 'http_error'
                ELSE 'saved' END AS outcome
    FROM videos LEFT JOIN thumbnail_responses ON url = thumbnail_maxres
)
SELECT video_id, outcome,
       CASE WHEN outcome IN ('http_error', 'saved') THEN status_code END AS status_code,
       CASE WHEN outcome = 'saved' THEN video_id || '.jpg' END AS file_name,
       CASE WHEN outcome = 'saved' THEN octet_length(body) END AS byte_count,
       CASE WHEN outcome = 'saved' THEN md5(body) END AS content_md5
FROM answers
"""
