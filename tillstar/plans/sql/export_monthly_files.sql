WITH dated AS (SELECT * FROM purchase_rows WHERE t_dat IS NOT NULL)
SELECT strftime(t_dat, 'transactions_sample_month=%Y-%m.parquet') AS entry_name,
       count(*) AS row_count, 't_dat,customer_id,article_id,price,sales_channel_id' AS column_names,
       count(DISTINCT article_id) AS articles, count(DISTINCT customer_id) AS customers,
       sum(price) FILTER (isfinite(price)) AS price_total
FROM dated GROUP BY entry_name
UNION ALL
SELECT 'articles_filtered.parquet', count(*),
       'article_id,product_code,product_type_no,product_group_name,graphical_appearance_no,'
           || 'colour_group_name,garment_group_name,article_name,description',
       count(DISTINCT article_id), NULL, NULL
FROM article_rows SEMI JOIN dated USING (article_id)
UNION ALL
SELECT 'customers_filtered.csv', count(*), 'customer_id,age,postal_code,member_tier,newsletter',
       NULL, count(DISTINCT customer_id), NULL
FROM customer_rows SEMI JOIN dated USING (customer_id)
