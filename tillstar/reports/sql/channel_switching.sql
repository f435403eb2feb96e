WITH habits AS (
    SELECT customer_id, month_key,
           if(count(DISTINCT channel_name) = 2, 'Both', min(channel_name)) AS to_habit
    FROM facts GROUP BY ALL
)
SELECT month_key, from_habit, to_habit, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY month_key, from_habit) AS move_share
FROM (SELECT *, lag(to_habit) OVER (PARTITION BY customer_id ORDER BY month_key) AS from_habit
      FROM habits)
WHERE from_habit IS NOT NULL
GROUP BY month_key, from_habit, to_habit
