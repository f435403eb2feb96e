WITH daily_updates AS (
    SELECT *, changed_at::DATE AS changed_on FROM article_updates
    QUALIFY row_number() OVER (PARTITION BY article_id, changed_on
                               ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT month_key, historic AS product_group_name, sum(price) AS total_sales, count(*) AS units,
       count(*) FILTER (historic IS DISTINCT FROM listed) AS regrouped_units
FROM (SELECT month_key, price, f.product_group_name AS listed,
             if(update_id IS NULL, f.product_group_name, u.product_group_name) AS historic
      FROM facts f
      ASOF LEFT JOIN daily_updates u ON f.article_id = u.article_id AND t_dat >= changed_on)
GROUP BY ALL
