SELECT article_id, product_code, product_type_no,
       nullif(product_group_name, '') AS product_group_name, graphical_appearance_no,
       nullif(colour_group_name, '') AS colour_group_name,
       nullif(garment_group_name, '') AS garment_group_name,
       nullif(article_name, '') AS article_name, nullif(description, '') AS description
FROM raw_articles
WHERE article_id IN (SELECT article_id FROM raw_transactions WHERE t_dat >= DATE '2020-03-01')
