WITH records AS (
    SELECT * EXCLUDE (article_key) FROM articles
    UNION ALL BY NAME
    SELECT * EXCLUDE (update_id) FROM article_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY article_id, changed_at)
), changes AS (
    SELECT *
    FROM (SELECT *, row(product_code, product_type_no, product_group_name, graphical_appearance_no,
                        colour_group_name, garment_group_name) AS state
          FROM records)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY article_id ORDER BY changed_at NULLS FIRST)
)
SELECT article_id, (row_number() OVER versions)::INTEGER AS version_no,
       product_code, product_type_no, product_group_name, graphical_appearance_no,
       colour_group_name, garment_group_name, changed_at AS valid_from,
       lead(changed_at) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW versions AS (PARTITION BY article_id ORDER BY changed_at NULLS FIRST)
