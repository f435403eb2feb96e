WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY message_id
                                 ORDER BY changed_at DESC, correction_id DESC) AS newness
    FROM purchase_corrections SEMI JOIN transaction_feed USING (message_id)
    WHERE action IN ('correct', 'return')
), corrected AS (
    SELECT * FROM ranked WHERE action = 'correct'
    QUALIFY newness = min(newness) OVER (PARTITION BY message_id)
), returned AS (
    SELECT message_id, changed_at::DATE AS returned_on
    FROM ranked WHERE newness = 1 AND action = 'return'
)
SELECT product_group_name, channel_name, count(*) AS units, count(returned_on) AS returned_units,
       count(returned_on) / count(*) AS return_rate, sum(price) AS gross_sales,
       coalesce(sum(price) FILTER (returned_on IS NULL), 0) AS net_sales,
       avg(returned_on - t_dat) AS mean_days_to_return
FROM (SELECT DISTINCT * FROM transaction_feed ANTI JOIN corrected USING (message_id)
      UNION ALL BY NAME SELECT * FROM corrected)
JOIN articles USING (article_id)
JOIN customers USING (customer_id)
JOIN channels USING (sales_channel_id)
LEFT JOIN returned USING (message_id)
WHERE t_dat IS NOT NULL AND isfinite(price)
GROUP BY ALL
