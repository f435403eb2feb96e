SELECT month_key, count(*) FILTER (sent_at IS NULL) AS base_units,
       count(*) FILTER (sent_at < TIMESTAMP '2020-12-01') AS first_added,
       count(*) FILTER (sent_at >= TIMESTAMP '2020-12-01') AS second_added,
       sum(price) AS total_sales
FROM (SELECT month_key, price, sent_at FROM feed_facts
      UNION ALL SELECT month_key, price, NULL FROM facts)
GROUP BY ALL
