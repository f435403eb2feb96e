SELECT row_number() OVER (ORDER BY round(sum(price), 4) DESC, colour_group_name NULLS LAST
       )::INTEGER AS sales_rank,
       colour_group_name, sum(price) AS total_sales, count(*) AS units,
       sum(price) / nullif(sum(sum(price)) OVER (), 0) AS sales_share
FROM facts
GROUP BY colour_group_name
QUALIFY sales_rank <= 10
