SELECT full_date, product_group_name,
       sum(price) FILTER (NOT is_prior) AS total_sales,
       sum(price) FILTER (is_prior) AS sales_prior_year
FROM (SELECT d::DATE AS full_date, unnest([false, true]) AS is_prior,
             unnest([d, d - INTERVAL 1 YEAR])::DATE AS t_dat
      FROM generate_series(DATE '2020-01-01', DATE '2020-12-31', INTERVAL 1 DAY) AS days (d))
JOIN facts USING (t_dat)
GROUP BY ALL
