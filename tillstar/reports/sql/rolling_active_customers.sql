SELECT full_date,
       count(DISTINCT customer_id) FILTER (days_back < 1) AS customers_1d,
       count(DISTINCT customer_id) FILTER (days_back < 7) AS customers_7d,
       count(DISTINCT customer_id) AS customers_28d,
       coalesce(sum(price), 0) AS sales_28d
FROM (SELECT full_date, unnest(range(28))::INTEGER AS days_back
      FROM (SELECT unnest(generate_series(min(t_dat), max(t_dat), INTERVAL 1 DAY))::DATE
                AS full_date
            FROM facts))
LEFT JOIN facts ON t_dat = full_date - days_back
GROUP BY ALL
