"""DuckDB reference queries for the corpus jobs expressible in SQL. The tests validate the Spark jobs against them."""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, line, place, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, place)
),
sites AS (SELECT source, count(*) AS pages FROM documents GROUP BY source),
frequencies AS (SELECT source, content, count(DISTINCT doc_id) AS pages FROM lines GROUP BY source, content),
judged AS (
    SELECT lines.*, lines.content <> '' AND frequencies.pages >= 3 AND frequencies.pages / sites.pages > 0.02 AS dropped
    FROM lines
    JOIN frequencies ON lines.source IS NOT DISTINCT FROM frequencies.source AND lines.content = frequencies.content
    JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT
    doc_id,
    documents.source,
    CASE WHEN text IS NOT NULL THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END
        AS text,
    count(line) AS n_lines,
    count(line) FILTER (dropped) AS n_dropped
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.source, documents.text
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item, text FROM documents UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
worded AS (
    SELECT doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT item, least(len(words), 10) AS length, unnest([
        array_to_string(words[start:start + 9], ' ') FOR start IN generate_series(1, greatest(len(words) - 9, 1))
    ]) AS wording
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
),
places AS (
    SELECT doc_id, length, unnest(range(len(words) - length + 1)) AS first_word, unnest([
        array_to_string(words[start + 1:start + length], ' ') FOR start IN range(len(words) - length + 1)
    ]) AS wording
    FROM worded JOIN (SELECT DISTINCT length FROM windows) ON len(words) >= length
    WHERE doc_id IS NOT NULL
),
hits AS (
    SELECT doc_id, item, unnest(range(first_word, first_word + length)) AS word
    FROM places JOIN windows USING (length, wording)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""
