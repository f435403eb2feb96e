WITH unlisted AS (
    SELECT customer_id, count(*) AS row_count
    FROM raw_transactions ANTI JOIN customers USING (customer_id)
    GROUP BY customer_id
)
SELECT u.customer_id, min(c.customer_id) AS listed_id, row_count
FROM unlisted u
JOIN customers c ON regexp_replace(lower(trim(u.customer_id, ' ')), '^0+([0-9]+)$', '\1')
                  = regexp_replace(lower(trim(c.customer_id, ' ')), '^0+([0-9]+)$', '\1')
GROUP BY ALL
HAVING count(*) = 1
