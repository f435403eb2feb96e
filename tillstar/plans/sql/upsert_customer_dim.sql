WITH latest AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT row_number() OVER (ORDER BY c.customer_id IS NULL, customer_id)::INTEGER AS customer_key,
       customer_id,
       if(update_id IS NULL, c.age, latest.age) AS age,
       if(update_id IS NULL, c.postal_code, latest.postal_code) AS postal_code,
       CASE WHEN c.customer_id IS NULL THEN 'inserted'
            WHEN update_id IS NULL THEN 'unchanged'
            WHEN c.age IS DISTINCT FROM latest.age
                 OR c.postal_code IS DISTINCT FROM latest.postal_code THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM customers c
FULL JOIN latest USING (customer_id)
