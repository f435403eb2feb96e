SELECT *, mean_sales / nullif(avg(mean_sales) OVER (), 0) AS seasonal_index
FROM (SELECT month, count(DISTINCT year) AS year_count, sum(price) / year_count AS mean_sales
      FROM facts GROUP BY month)
