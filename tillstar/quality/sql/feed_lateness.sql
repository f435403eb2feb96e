WITH delays AS (
    SELECT (sent_at::DATE - t_dat)::INTEGER AS days_late, count(DISTINCT message_id) AS messages,
           count(*) - count(DISTINCT message_id) AS redeliveries
    FROM transaction_feed GROUP BY ALL
)
SELECT *, (SELECT sum(messages) FROM delays earlier WHERE earlier.days_late <= delays.days_late)
          / (SELECT sum(messages) FROM delays WHERE days_late IS NOT NULL) AS share_so_far
FROM delays
