WITH winners AS (
    SELECT * FROM purchase_corrections SEMI JOIN transaction_feed USING (message_id)
    WHERE action IN ('correct', 'return')
    QUALIFY row_number() OVER (PARTITION BY message_id
                               ORDER BY changed_at DESC, correction_id DESC) = 1
), purchases AS (
    SELECT * FROM raw_transactions
    UNION ALL BY NAME SELECT DISTINCT * FROM transaction_feed ANTI JOIN winners USING (message_id)
    UNION ALL BY NAME SELECT * FROM winners WHERE action = 'correct'
)
SELECT message_id, t_dat, customer_id, article_id, price, sales_channel_id,
       strftime(t_dat, '%Y-%m') AS month_key
FROM purchases SEMI JOIN articles USING (article_id) SEMI JOIN customers USING (customer_id)
WHERE t_dat IS NOT NULL AND isfinite(price) AND sales_channel_id IN (1, 2)
