WITH months AS (
    SELECT coalesce(strftime(t_dat, '%Y-%m'), 'undated') AS month_key, count(*) AS rows_read
    FROM raw_transactions GROUP BY ALL
    UNION ALL
    SELECT 'total', count(*) FROM raw_transactions
)
SELECT month_key, rows_read, rows_loaded, rows_read - rows_loaded AS rows_dropped,
       if(month_key IN ('undated', 'total'), NULL, so_far) AS loaded_so_far
FROM (SELECT *,
             (SELECT count(*) FROM facts f WHERE m.month_key IN (f.month_key, 'total'))
                 AS rows_loaded,
             (SELECT count(*) FROM facts f WHERE f.month_key <= m.month_key) AS so_far
      FROM months m)
