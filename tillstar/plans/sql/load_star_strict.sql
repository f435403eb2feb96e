WITH candidates AS (
    SELECT * FROM default_sample
    SEMI JOIN article_rows USING (article_id)
    SEMI JOIN customer_rows USING (customer_id)
    WHERE sales_channel_id IN (1, 2)
), rules AS (
    SELECT 'article_id_unique' AS rule_name, count(*) AS violations
    FROM (SELECT article_id
          FROM (SELECT DISTINCT * FROM article_rows SEMI JOIN default_sample USING (article_id))
          GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'customer_id_unique', count(*)
    FROM (SELECT customer_id
          FROM (SELECT DISTINCT * FROM customer_rows SEMI JOIN default_sample USING (customer_id))
          GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'date_in_calendar', count(*)
    FROM candidates WHERE t_dat NOT BETWEEN DATE '2020-03-01' AND DATE '2020-09-01'
    UNION ALL
    SELECT 'price_not_null', count(*) FROM candidates WHERE isnan(price) IS NOT FALSE
)
SELECT *, violations = 0 AS passed, sum(violations) OVER () = 0 AS published FROM rules
