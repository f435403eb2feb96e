WITH records AS (
    SELECT customer_id, age, postal_code, NULL::TIMESTAMP AS valid_from FROM customers
    UNION ALL
    SELECT customer_id, age, postal_code, changed_at FROM customer_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
), versions AS (
    SELECT * FROM records
    QUALIFY (age, postal_code) IS DISTINCT FROM
            lag((age, postal_code)) OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
SELECT customer_id, (row_number() OVER in_order)::INTEGER AS version_no, age, postal_code,
       valid_from, lead(valid_from) OVER in_order AS valid_to,
       lead(valid_from) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
