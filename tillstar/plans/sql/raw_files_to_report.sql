SELECT year(t_dat)::INTEGER AS year, month(t_dat)::INTEGER AS month, channel_name,
       sum(price) AS total_sales, count(*) AS units, avg(price) AS avg_price,
       count(DISTINCT customer_id) AS customers
FROM default_sample
JOIN channels USING (sales_channel_id)
SEMI JOIN article_rows USING (article_id)
SEMI JOIN customer_rows USING (customer_id)
WHERE isfinite(price)
GROUP BY ALL
