SELECT table_name, key_value,
       CASE WHEN key_value IS NULL THEN 'null' ELSE 'repeated' END AS violation,
       count(*) AS row_count
FROM (SELECT 'raw_articles' AS table_name, article_id::VARCHAR AS key_value FROM raw_articles
      UNION ALL SELECT 'raw_customers', customer_id FROM raw_customers
      UNION ALL SELECT 'transaction_feed', message_id::VARCHAR FROM transaction_feed
      UNION ALL SELECT 'customer_updates', update_id::VARCHAR FROM customer_updates)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
