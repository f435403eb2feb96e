SELECT year, month, monthname(t_dat) AS month_name, sum(price) AS total_sales, count(*) AS units,
       avg(price) AS avg_price, count(DISTINCT customer_id) AS customers
FROM facts
GROUP BY ALL
