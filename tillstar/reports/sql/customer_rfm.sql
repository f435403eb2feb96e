WITH buyers AS (
    SELECT customer_id, (max(max(t_dat)) OVER () - max(t_dat))::INTEGER AS recency_days,
           count(DISTINCT t_dat) AS frequency, round(sum(price), 4) AS monetary,
           count(*) OVER () AS n
    FROM facts GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM buyers
