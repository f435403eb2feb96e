SELECT month_key, product_group_name,
       row_number() OVER (cell ORDER BY count(*) DESC, article_id)::INTEGER AS unit_rank,
       article_id, count(*) AS units, sum(price) AS total_sales,
       count(*) / sum(count(*)) OVER cell AS unit_share
FROM facts
GROUP BY month_key, product_group_name, article_id
WINDOW cell AS (PARTITION BY month_key, product_group_name)
QUALIFY unit_rank <= 3
