WITH final_articles AS (
    SELECT * FROM (SELECT * FROM articles UNION ALL BY NAME SELECT * FROM article_updates)
    QUALIFY row_number() OVER (PARTITION BY article_id
                               ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
), final_customers AS (
    SELECT * FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id
                               ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT strftime(t_dat, '%Y-%m') AS month_key, product_group_name,
       (floor(age / 10) * 10)::INTEGER AS age_band,
       sum(price) AS total_sales, count(*) AS units, count(DISTINCT customer_id) AS customers
FROM (SELECT * FROM raw_transactions UNION ALL BY NAME SELECT DISTINCT * FROM transaction_feed)
JOIN final_articles USING (article_id)
JOIN final_customers USING (customer_id)
WHERE t_dat IS NOT NULL AND isfinite(price) AND sales_channel_id IN (1, 2)
GROUP BY ALL
