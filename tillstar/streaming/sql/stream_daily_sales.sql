SELECT t_dat AS full_date, channel_name, sum(price) AS total_sales, count(*) AS units,
       avg(price) AS avg_price, count(*) FILTER (sent_at::DATE > t_dat) AS late_units
FROM feed_facts
GROUP BY ALL
