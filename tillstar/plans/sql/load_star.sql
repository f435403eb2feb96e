WITH article_keys AS (
    SELECT article_id, row_number() OVER (ORDER BY
               article_id, product_code NULLS FIRST, product_type_no NULLS FIRST,
               product_group_name NULLS FIRST, graphical_appearance_no NULLS FIRST,
               colour_group_name NULLS FIRST, garment_group_name NULLS FIRST)::INTEGER AS n
    FROM (SELECT DISTINCT * FROM article_rows SEMI JOIN working_set USING (article_id))
), customer_keys AS (
    SELECT customer_id, row_number() OVER (ORDER BY
               customer_id, age NULLS FIRST, postal_code NULLS FIRST)::INTEGER AS n
    FROM (SELECT DISTINCT * FROM customer_rows SEMI JOIN working_set USING (customer_id))
)
SELECT strftime(t_dat, '%Y%m%d')::INTEGER AS date_key, article_key, customer_key,
       sales_channel_id AS channel_key, price, 1 AS quantity
FROM working_set
JOIN (SELECT article_id, max(n) AS article_key FROM article_keys GROUP BY 1) USING (article_id)
JOIN (SELECT customer_id, max(n) AS customer_key FROM customer_keys GROUP BY 1) USING (customer_id)
WHERE isfinite(price) AND sales_channel_id IN (1, 2)
