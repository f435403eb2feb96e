WITH RECURSIVE types AS (
    SELECT DISTINCT customer_id, t_dat, product_type_no FROM order_lines
), total AS (
    SELECT count(DISTINCT (customer_id, t_dat)) AS n FROM types
), contained (customer_id, t_dat, members) AS (
    SELECT DISTINCT customer_id, t_dat, []::INTEGER[] FROM types
    UNION ALL
    SELECT customer_id, t_dat, list_append(members, product_type_no)
    FROM contained JOIN types USING (customer_id, t_dat)
    WHERE coalesce(product_type_no > members[-1], product_type_no IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY members, product_type_no)
            >= (SELECT greatest(5, n / 500) FROM total)
)
SELECT array_to_string(members, ',') AS type_set, len(members)::INTEGER AS set_size,
       count(*) AS order_count, count(*) / (SELECT n FROM total) AS support
FROM contained
WHERE len(members) > 0
GROUP BY members
