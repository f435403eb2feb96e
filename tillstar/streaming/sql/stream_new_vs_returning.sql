SELECT year(t_dat)::INTEGER AS year, month(t_dat)::INTEGER AS month,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (t_dat = first_date) AS new_customers,
       customers - new_customers AS returning_customers,
       returning_customers / customers AS retention_rate
FROM (SELECT *, min(t_dat) OVER (PARTITION BY customer_id) AS first_date
      FROM (SELECT customer_id, t_dat FROM facts UNION SELECT customer_id, t_dat FROM feed_facts))
GROUP BY year, month
