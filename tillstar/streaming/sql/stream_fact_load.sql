SELECT message_id, strftime(t_dat, '%Y%m%d')::INTEGER AS date_key, article_key, customer_key,
       sales_channel_id AS channel_key, price, 1 AS quantity
FROM feed_facts
