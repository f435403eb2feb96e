SELECT month_key,
       if(row_number() OVER (ORDER BY month_key) <= count(*) OVER () // 2, 1, 2) AS run_no,
       sum(price) AS total_sales, count(*) AS units
FROM facts
GROUP BY month_key
