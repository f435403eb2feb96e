WITH months AS (
    SELECT year, month, coalesce(channel_name, 'All') AS channel_name, sum(price) AS sales
    FROM facts GROUP BY year, month, ROLLUP (facts.channel_name)
)
SELECT year, month, channel_name, now.sales AS total_sales, earlier.sales AS sales_prior_year,
       now.sales - earlier.sales AS sales_change,
       (now.sales - earlier.sales) / nullif(earlier.sales, 0) AS growth_rate
FROM months now
FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM months) earlier
    USING (year, month, channel_name)
WHERE year <= (SELECT max(year) FROM facts)
