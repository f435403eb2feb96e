WITH sold AS (
    SELECT article_id, month_start, sum(price) AS sales, count(*) AS units FROM facts GROUP BY ALL
), earlier AS (
    SELECT article_id, (month_start + INTERVAL 1 YEAR)::DATE AS month_start,
           sales AS prior_sales, units AS prior_units
    FROM sold
), months AS (
    SELECT unnest(generate_series(min(month_start) + INTERVAL 1 YEAR, max(month_start),
                                  INTERVAL 1 MONTH))::DATE AS month_start
    FROM sold
)
SELECT strftime(month_start, '%Y-%m') AS month_key,
       coalesce(sum(prior_sales), 0) AS sales_prior_year,
       coalesce(-sum(prior_sales) FILTER (units IS NULL), 0) AS dropped_articles,
       coalesce(sum((units - prior_units) * prior_sales / prior_units), 0) AS volume_effect,
       coalesce(sum((sales / units - prior_sales / prior_units) * units), 0) AS price_effect,
       coalesce(sum(sales) FILTER (prior_units IS NULL), 0) AS added_articles,
       coalesce(sum(sales), 0) AS total_sales
FROM months
LEFT JOIN (SELECT * FROM sold FULL JOIN earlier USING (article_id, month_start)) USING (month_start)
GROUP BY ALL
