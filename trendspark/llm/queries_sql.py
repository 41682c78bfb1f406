"""DuckDB equivalents of the :mod:`queries` that can be expressed in SQL. Document ids must be unique."""

LICENSE_PHRASES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
phrases(label, phrase) AS (VALUES
    ('mit', 'under the mit license '), ('apache-2', 'apache license version 2 '), ('cc-by-nc', 'cc by nc ')),
ahead AS (
    SELECT doc_id, generate_subscripts(words, 1) - 1 AS place,
           unnest([array_to_string(words[i:i + 3], ' ') || ' ' FOR i IN range(1, len(words) + 1)]) AS following
    FROM worded),
found AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(ahead.following, phrase))
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""

KEPT_WORDS_SQL = r"""
WITH worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents),
windows AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word,
           unnest([CASE WHEN i + 12 <= len(words) THEN array_to_string(words[i:i + 12], ' ') END
                   FOR i IN range(1, len(words) + 1)]) AS passage
    FROM worded),
judged AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM windows),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM documents),
sizes AS (SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang),
occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 6) AS lengths(size)),
counts AS (SELECT lang, words, count(*) AS a FROM occurrences GROUP BY ALL HAVING a >= 100),
contained AS (
    SELECT lang, a, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM counts JOIN range(2, 5) AS lengths(size) ON size < len(words)),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM counts
    WHERE NOT EXISTS (FROM contained c WHERE (c.lang, c.words) = (counts.lang, counts.words) AND c.a >= counts.a)),
weakest AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.a, head.a AS l, tail.a AS r, n::BIGINT AS n,
           (1000 * n * cuts.a // (head.a::HUGEINT * tail.a))::BIGINT AS score
    FROM cuts JOIN sizes USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest QUALIFY rank <= 2000
"""

TOP_DOCUMENTS_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark UNION SELECT false, doc_id, text FROM documents),
terms AS (
    SELECT is_item, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts),
postings AS (SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE NOT is_item GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS total FROM postings),
parts AS (
    SELECT doc_id, term, tf, 75 + 25 * sum(tf) OVER (PARTITION BY doc_id) * docs // total AS m,
           floor(1000 * ln((2 * docs + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT AS weight
    FROM postings, corpus),
scores AS (
    SELECT id AS item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM terms JOIN parts USING (term) WHERE is_item GROUP BY ALL HAVING score > 0)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores QUALIFY rank <= 20
"""
