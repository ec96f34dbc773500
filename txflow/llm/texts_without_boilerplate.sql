-- Each document's text without the lines that five or more sources have.
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), judged AS (
    SELECT doc_id, line, place,
           content <> '' AND count(DISTINCT [source]) OVER (PARTITION BY content) >= 5 AS is_removed
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_removed) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS rest
    FROM judged GROUP BY doc_id
)
SELECT doc_id, coalesce(rest, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
