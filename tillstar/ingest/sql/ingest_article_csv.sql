SELECT file_name,
       try_cast(max(field) FILTER (column_name = 'article_id') AS BIGINT) AS article_id,
       try_cast(max(field) FILTER (column_name = 'product_code') AS INTEGER) AS product_code,
       try_cast(max(field) FILTER (column_name = 'product_type_no') AS INTEGER) AS product_type_no,
       nullif(max(field) FILTER (column_name = 'product_group_name'), '') AS product_group_name,
       try_cast(max(field) FILTER (column_name = 'graphical_appearance_no') AS INTEGER)
           AS graphical_appearance_no,
       nullif(max(field) FILTER (column_name = 'colour_group_name'), '') AS colour_group_name,
       nullif(max(field) FILTER (column_name = 'garment_group_name'), '') AS garment_group_name
FROM (SELECT *, regexp_full_match(field, '-?\d+(\.0)?') AS whole FROM export_fields)
WHERE dataset = 'articles' AND record_no > 1
  AND CASE
          WHEN column_name IN ('product_group_name', 'colour_group_name', 'garment_group_name')
              THEN true
          WHEN column_name IN ('product_code', 'product_type_no', 'graphical_appearance_no')
              THEN field = '' OR whole AND try_cast(field AS INTEGER) IS NOT NULL
          WHEN column_name = 'article_id'
              THEN field = '' OR whole AND try_cast(field AS BIGINT) IS NOT NULL
      END
GROUP BY file_name, record_no
HAVING count(*) = 7
