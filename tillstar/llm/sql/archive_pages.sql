WITH ranked AS (
    SELECT page_id, coalesce(html, '') AS payload,
           strlen(payload) >= 100 AND row_number() OVER alike > 1 AS is_revisit,
           first_value(page_id) OVER alike AS original
    FROM pages
    WINDOW alike AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       CASE WHEN is_revisit THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN is_revisit THEN original END AS refers_to
FROM ranked
