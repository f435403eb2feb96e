SELECT year, channel_name, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (year = first_year) AS new_customers,
       customers - new_customers AS returning_customers,
       returning_customers / customers AS retention_rate
FROM (SELECT *, min(year) OVER (PARTITION BY customer_id) AS first_year FROM facts)
GROUP BY year, channel_name
