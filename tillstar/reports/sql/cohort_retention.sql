WITH members AS (
    SELECT customer_id, min(month_start) AS cohort_month,
           count(*) OVER (PARTITION BY min(month_start)) AS cohort_size
    FROM facts GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS active_share
FROM facts JOIN members USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
