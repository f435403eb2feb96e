SELECT month_key,
       count(*) FILTER (is_stored) AS stored_units, sum(price) FILTER (is_stored) AS stored_sales,
       count(*) AS source_units, sum(price) AS source_sales, bool_and(is_stored) AS in_step
FROM (SELECT month_key, price, true AS is_stored FROM facts
      UNION ALL
      SELECT month_key, price, false FROM feed_facts)
GROUP BY month_key
