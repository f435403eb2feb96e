SELECT *, mean_sales / nullif(avg(mean_sales) OVER (), 0) AS seasonal_index
FROM (SELECT weekofyear(t_dat)::INTEGER AS week, count(DISTINCT isoyear(t_dat)) AS year_count,
             sum(price) / year_count AS mean_sales
      FROM facts GROUP BY week)
