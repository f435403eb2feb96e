WITH marked AS (
    SELECT *, t_dat BETWEEN DATE '2020-03-01' AND DATE '2020-09-01' AS kept FROM facts
)
SELECT product_group_name, channel_name,
       count(*) AS full_units, count(*) FILTER (kept) AS subset_units,
       full_units / (SELECT count(*) FROM marked) AS full_share,
       subset_units / (SELECT nullif(count(*), 0) FROM marked WHERE kept) AS subset_share,
       count(DISTINCT article_id) FILTER (kept) / count(DISTINCT article_id) AS article_coverage,
       count(DISTINCT customer_id) FILTER (kept) / count(DISTINCT customer_id) AS customer_coverage
FROM marked
GROUP BY product_group_name, channel_name
