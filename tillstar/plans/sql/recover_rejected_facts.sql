SELECT t.*,
       CASE WHEN customer_key IS NOT NULL THEN 'article'
            WHEN article_key IS NOT NULL THEN 'customer'
            ELSE 'both' END AS waited_for
FROM raw_transactions t
LEFT JOIN articles USING (article_id)
LEFT JOIN customers USING (customer_id)
WHERE t_dat IS NOT NULL AND isfinite(price) AND sales_channel_id IN (1, 2)
  AND (article_key IS NULL OR customer_key IS NULL)
  AND (article_key IS NOT NULL OR t.article_id IN (SELECT article_id FROM article_updates))
  AND (customer_key IS NOT NULL OR t.customer_id IN (SELECT customer_id FROM customer_updates))
