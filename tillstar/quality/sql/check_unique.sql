SELECT 'raw_articles' AS table_name, article_id::VARCHAR AS business_key,
       count(DISTINCT row(product_code, product_type_no, product_group_name,
                          graphical_appearance_no, colour_group_name, garment_group_name))
           AS versions,
       count(*) AS row_count,
       concat_ws(',',
           if(count(DISTINCT [product_code]) > 1, 'product_code', NULL),
           if(count(DISTINCT [product_type_no]) > 1, 'product_type_no', NULL),
           if(count(DISTINCT [product_group_name]) > 1, 'product_group_name', NULL),
           if(count(DISTINCT [graphical_appearance_no]) > 1, 'graphical_appearance_no', NULL),
           if(count(DISTINCT [colour_group_name]) > 1, 'colour_group_name', NULL),
           if(count(DISTINCT [garment_group_name]) > 1, 'garment_group_name', NULL)
       ) AS differing_columns
FROM raw_articles WHERE article_id IS NOT NULL GROUP BY article_id HAVING versions > 1
UNION ALL
SELECT 'raw_customers', customer_id, count(DISTINCT row(age, postal_code)) AS versions, count(*),
       concat_ws(',',
           if(count(DISTINCT [age]) > 1, 'age', NULL),
           if(count(DISTINCT [postal_code]) > 1, 'postal_code', NULL))
FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING versions > 1
