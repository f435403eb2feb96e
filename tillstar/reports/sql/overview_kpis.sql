SELECT sum(price) AS total_sales, count(*) AS units, avg(price) AS avg_price,
       count(DISTINCT customer_id) AS customers,
       (SELECT count(DISTINCT customer_id) FROM raw_customers) AS registered_customers
FROM facts
