SELECT customer_id, min(t_dat) AS first_date, min(month_start) AS first_month
FROM facts
GROUP BY ALL
