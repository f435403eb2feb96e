SELECT file_name, try_cast(sold[:10] AS DATE) AS t_dat, nullif(buyer, '') AS customer_id,
       try_cast(article AS BIGINT) AS article_id, try_cast(paid AS DOUBLE) AS price,
       try_cast(channel AS INTEGER) AS sales_channel_id
FROM (SELECT file_name,
             max(field) FILTER (column_name = 't_dat') AS sold,
             max(field) FILTER (column_name = 'customer_id') AS buyer,
             max(field) FILTER (column_name = 'article_id') AS article,
             max(field) FILTER (column_name = 'price') AS paid,
             max(field) FILTER (column_name = 'sales_channel_id') AS channel
      FROM export_fields WHERE dataset = 'transactions' AND record_no > 1
      GROUP BY file_name, record_no)
WHERE buyer IS NOT NULL
  AND (sold = '' OR year(t_dat) > 0
       AND regexp_full_match(sold, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?'))
  AND (article = '' OR article_id IS NOT NULL AND regexp_full_match(article, '-?\d+'))
  AND (paid = '' OR isfinite(price)
       AND regexp_full_match(paid, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
  AND (channel = '' OR sales_channel_id IS NOT NULL AND regexp_full_match(channel, '-?\d+'))
