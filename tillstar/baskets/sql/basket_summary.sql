SELECT month_key, channel_name, count(*) AS baskets, avg(units) AS mean_size,
       max(units) AS max_size, avg(sales) AS mean_value, median(sales) AS median_value,
       count(*) FILTER (units = 1) / count(*) AS single_unit_share
FROM (SELECT month_key, channel_name, customer_id, t_dat, count(*) AS units, sum(price) AS sales
      FROM facts GROUP BY ALL)
GROUP BY ALL
