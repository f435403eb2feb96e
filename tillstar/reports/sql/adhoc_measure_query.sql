SELECT 2020 AS year, month, channel_name, product_group_name,
       sum(price) FILTER (selected) AS total_sales,
       count(*) FILTER (selected) AS units,
       avg(price) FILTER (selected) AS avg_price,
       count(DISTINCT customer_id) FILTER (selected) AS customers,
       sum(price) FILTER (NOT selected) AS sales_prior_year,
       count(DISTINCT customer_id) FILTER (selected AND month_start = first_month) AS new_customers,
       customers - new_customers AS returning_customers,
       returning_customers / nullif(customers, 0) AS retention_rate
FROM (SELECT *, year = 2020 AS selected,
             min(month_start) OVER (PARTITION BY customer_id) AS first_month
      FROM facts)
WHERE year IN (2019, 2020) AND age BETWEEN 20 AND 39
GROUP BY month, channel_name, product_group_name
