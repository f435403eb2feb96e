SELECT dataset, column_name,
       CASE WHEN bool_and(regexp_full_match(field, '-?\d+')
                          AND try_cast(field AS BIGINT) IS NOT NULL) FILTER (is_value) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                 FILTER (is_value) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(DISTINCT file_name) AS files,
       count(*) FILTER (is_value) AS filled,
       count(*) FILTER (record_no > 1 AND field = '') AS missing,
       count(*) FILTER (is_value AND regexp_full_match(field, '0\d+')) AS zero_padded
FROM (SELECT *, record_no > 1 AND field <> '' AS is_value FROM export_fields)
GROUP BY dataset, column_name
