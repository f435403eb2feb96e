SELECT grouping(year, channel_name, product_group_name)::INTEGER AS total_level,
       year, channel_name, product_group_name, sum(price) AS total_sales, count(*) AS units,
       avg(price) AS avg_price, count(DISTINCT customer_id) AS customers
FROM facts
GROUP BY CUBE (year, channel_name, product_group_name)
HAVING count(*) > 0
