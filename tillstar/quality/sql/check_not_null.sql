SELECT *, missing = 0 AS passed
FROM (SELECT 'raw_transactions' AS table_name, 't_dat' AS column_name, count(*) AS row_count,
             count(*) - count(t_dat) AS missing
      FROM raw_transactions
      UNION ALL
      SELECT 'raw_transactions', 'customer_id', count(*), count(*) - count(customer_id)
      FROM raw_transactions
      UNION ALL
      SELECT 'raw_transactions', 'article_id', count(*), count(*) - count(article_id)
      FROM raw_transactions
      UNION ALL
      SELECT 'raw_transactions', 'price', count(*), count(*) FILTER (isnan(price) IS NOT FALSE)
      FROM raw_transactions
      UNION ALL
      SELECT 'raw_transactions', 'sales_channel_id', count(*), count(*) - count(sales_channel_id)
      FROM raw_transactions
      UNION ALL
      SELECT 'raw_articles', 'article_id', count(*), count(*) - count(article_id)
      FROM raw_articles
      UNION ALL
      SELECT 'raw_customers', 'customer_id', count(*), count(*) - count(customer_id)
      FROM raw_customers)
