SELECT 'd_channel' AS table_name, 2::BIGINT AS row_count
UNION ALL
SELECT 'd_date',
       coalesce(make_date(year(max(t_dat)), 12, 31) - make_date(year(min(t_dat)), 1, 1) + 1, 0)
FROM default_sample
UNION ALL
SELECT 'd_article', count(*)
FROM (SELECT DISTINCT * FROM article_rows SEMI JOIN default_sample USING (article_id))
UNION ALL
SELECT 'd_customer', count(*)
FROM (SELECT DISTINCT * FROM customer_rows SEMI JOIN default_sample USING (customer_id))
UNION ALL
SELECT 'f_transactions', count(*)
FROM default_sample
SEMI JOIN article_rows USING (article_id)
SEMI JOIN customer_rows USING (customer_id)
WHERE isfinite(price) AND sales_channel_id IN (1, 2)
