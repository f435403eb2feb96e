SELECT strftime(t_dat, '%Y-%m') AS month_key, count(*) AS row_count,
       count(DISTINCT article_id) AS articles, count(DISTINCT customer_id) AS customers,
       sum(price) FILTER (isfinite(price)) AS price_total
FROM raw_transactions
WHERE t_dat IS NOT NULL
GROUP BY ALL
