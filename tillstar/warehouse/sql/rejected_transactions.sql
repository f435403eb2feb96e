SELECT t.*,
       CASE WHEN t_dat IS NULL THEN 'missing_date'
            WHEN article_key IS NULL THEN 'unknown_article'
            WHEN customer_key IS NULL THEN 'unknown_customer'
            WHEN channel_name IS NULL THEN 'unknown_channel'
            WHEN isfinite(price) IS NOT TRUE THEN 'missing_price' END AS reason
FROM raw_transactions t
LEFT JOIN articles USING (article_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN channels USING (sales_channel_id)
WHERE reason IS NOT NULL
