SELECT file_name, nullif(id, '') AS customer_id, try_cast(stated AS INTEGER) AS age,
       nullif(code, '') AS postal_code
FROM (SELECT file_name,
             max(field) FILTER (column_name = 'customer_id') AS id,
             max(field) FILTER (column_name = 'age') AS stated,
             max(field) FILTER (column_name = 'postal_code') AS code
      FROM export_fields WHERE dataset = 'customers' AND record_no > 1
      GROUP BY file_name, record_no)
WHERE id IS NOT NULL AND code IS NOT NULL
  AND (stated = '' OR age IS NOT NULL AND regexp_full_match(stated, '-?\d+(\.0)?'))
