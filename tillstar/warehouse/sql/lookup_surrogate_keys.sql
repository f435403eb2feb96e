SELECT t.*, article_key, customer_key, channels.sales_channel_id AS channel_key
FROM raw_transactions t
LEFT JOIN articles USING (article_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN channels USING (sales_channel_id)
