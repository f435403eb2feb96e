WITH active AS (
    SELECT DISTINCT customer_id, month_start,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_new
    FROM facts
), last_month AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM facts
)
SELECT strftime(month_start, '%Y-%m') AS month_key, count(is_new) AS customers,
       count(*) FILTER (is_new) AS new_customers,
       count(is_new) FILTER (was_active) AS retained,
       count(*) FILTER (NOT is_new AND was_active IS NULL) AS reactivated,
       count(was_active) FILTER (is_new IS NULL) AS lapsed
FROM months
LEFT JOIN (SELECT * FROM active FULL JOIN last_month USING (customer_id, month_start))
    USING (month_start)
GROUP BY ALL
