SELECT month_key, channel_name, sum(price) AS total_sales, count(*) AS units
FROM (SELECT month_key, channel_name, price FROM facts
      UNION ALL SELECT month_key, channel_name, price FROM feed_facts WHERE month_key = '2020-09')
GROUP BY ALL
