SELECT t_dat AS full_date, monthname(t_dat) AS month_name, weekofyear(t_dat)::INTEGER AS week,
       channel_name, customer_id, age, postal_code, article_id, product_group_name,
       colour_group_name, garment_group_name, price, 1 AS quantity
FROM facts
WHERE year = 2020 AND channel_name = 'Online' AND age BETWEEN 20 AND 39
  AND product_group_name IN ('Tops', 'Legwear', 'Knits')
