WITH members AS (
    SELECT customer_id, min(month_start) AS cohort_month FROM facts GROUP BY ALL
), cells AS (
    SELECT *, unnest(generate_series(cohort_month, (SELECT max(month_start) FROM facts),
                                     INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY ALL)
), sold AS (
    SELECT cohort_month, month_start, sum(price) AS sales
    FROM facts JOIN members USING (customer_id) GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since,
       cohort_size, coalesce(sales, 0) AS month_sales,
       sum(sales) OVER (PARTITION BY cohort_month ORDER BY month_start) AS cumulative_sales,
       cumulative_sales / cohort_size AS value_per_customer
FROM cells LEFT JOIN sold USING (cohort_month, month_start)
