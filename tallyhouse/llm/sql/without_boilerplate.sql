WITH pages AS (
    SELECT doc_id, source, string_split(text, chr(10)) AS lines, count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT doc_id, source, site_pages, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM pages)
), judged AS (
    SELECT *, count(DISTINCT doc_id) OVER (PARTITION BY source, bare) AS n_pages,
        bare <> '' AND n_pages >= 3 AND n_pages / site_pages > 0.02 AS dropped
    FROM lines
)
SELECT doc_id, pages.source,
    CASE WHEN count(line) > 0
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS text,
    count(line)::INT AS n_lines, (count(line) FILTER (dropped))::INT AS n_dropped_lines
FROM pages LEFT JOIN judged USING (doc_id) GROUP BY doc_id, pages.source
