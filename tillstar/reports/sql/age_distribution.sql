SELECT (floor(age / 10) * 10)::INTEGER AS age_band, count(DISTINCT customer_id) AS customers,
       customers / (SELECT count(DISTINCT customer_id) FROM facts) AS customer_share,
       sum(price) AS total_sales, count(*) AS units
FROM facts
GROUP BY age_band
