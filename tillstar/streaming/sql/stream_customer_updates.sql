SELECT customer_id, age, postal_code, changed_at, count(update_id) OVER customer AS updates_seen
FROM (SELECT * FROM customers UNION ALL BY NAME SELECT * FROM customer_updates)
WINDOW customer AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (customer ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
