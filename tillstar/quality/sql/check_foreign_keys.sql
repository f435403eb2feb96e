SELECT column_name, orphan_value, count(*) AS row_count
FROM (SELECT 't_dat' AS column_name, t_dat::VARCHAR AS orphan_value
      FROM raw_transactions WHERE t_dat NOT BETWEEN DATE '2018-09-20' AND DATE '2020-09-22'
      UNION ALL
      SELECT 'article_id', article_id::VARCHAR
      FROM raw_transactions ANTI JOIN raw_articles USING (article_id)
      UNION ALL
      SELECT 'customer_id', customer_id
      FROM raw_transactions ANTI JOIN raw_customers USING (customer_id)
      UNION ALL
      SELECT 'sales_channel_id', sales_channel_id::VARCHAR
      FROM raw_transactions WHERE sales_channel_id NOT IN (1, 2))
WHERE orphan_value IS NOT NULL
GROUP BY ALL
