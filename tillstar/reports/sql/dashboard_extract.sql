SELECT breakdown, label, sum(price) AS total_sales, count(*) AS units, avg(price) AS avg_price,
       count(DISTINCT customer_id) AS customers
FROM (SELECT price, customer_id,
             unnest(['all', 'month', 'channel', 'product_group', 'colour', 'garment_group',
                     'age_band']) AS breakdown,
             unnest(['all', month_key, channel_name, product_group_name, colour_group_name,
                     garment_group_name, (floor(age / 10) * 10)::BIGINT::VARCHAR]) AS label
      FROM facts)
GROUP BY ALL
