SELECT year, month, channel_name,
       sum(price) AS total_sales, count(*) AS units, avg(price) AS avg_price
FROM facts
GROUP BY ALL
