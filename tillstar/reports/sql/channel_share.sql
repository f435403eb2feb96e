SELECT year, channel_name, sum(price) AS total_sales, count(*) AS units,
       sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY year), 0) AS sales_share,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS unit_share
FROM facts
GROUP BY channel_name, ROLLUP (year)
