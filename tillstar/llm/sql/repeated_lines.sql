-- Different texts under one id are taken to share no run of lines, so their order does not matter.
WITH numbered AS (
    SELECT doc_id, coalesce(text, '') AS text,
           dense_rank() OVER (ORDER BY doc_id NULLS LAST, coalesce(text, '')) AS document
    FROM documents
), all_lines AS (
    SELECT document, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS place
    FROM (SELECT DISTINCT document, string_split(text, chr(10)) AS parts FROM numbered)
), runs AS (
    SELECT *, line || chr(10) || lead(line) OVER own || chr(10) || lead(line, 2) OVER own AS run
    FROM all_lines
    WINDOW own AS (PARTITION BY document ORDER BY place)
), repeats AS (
    SELECT *, coalesce(regexp_matches(run, '[^\x20\x09-\x0D]'), false)
              AND row_number() OVER (PARTITION BY run ORDER BY document, place) > 1 AS is_repeat
    FROM runs
), covered AS (
    SELECT *, bool_or(is_repeat) OVER (PARTITION BY document ORDER BY place ROWS 2 PRECEDING) AS cut
    FROM repeats
), edges AS (
    SELECT *, cut AND NOT lag(cut, 1, false) OVER own AS opens,
              cut AND NOT lead(cut, 1, false) OVER own AS closes
    FROM covered
    WINDOW own AS (PARTITION BY document ORDER BY place)
), cleaned AS (
    SELECT document, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT cut), '') AS text,
           count(*) AS lines, count(*) FILTER (cut) AS removed_lines,
           rtrim(string_agg(if(opens, place || ':', '') || if(closes, (place + 1) || ',', ''), ''
                            ORDER BY place), ',') AS removed
    FROM edges GROUP BY document
)
SELECT doc_id, cleaned.text, lines, removed_lines, removed
FROM numbered JOIN cleaned USING (document)
